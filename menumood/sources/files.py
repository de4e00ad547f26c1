"""File utilities for any Hadoop-compatible file system that the session can access."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directory, unless the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file that Spark listed for ``df``, including empty files.

    The file listing stays in the JVM and never passes through Python.
    """
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (status.getPath().getName() for status in fs.globStatus(hadoop_path) or ())


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first entry that matches a glob pattern, or ``None``."""
    return next(glob_names(spark, pattern), None)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
