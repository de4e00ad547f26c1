"""Helpers for reading, materializing and joining corpus tables."""

import functools
import pickle
from collections.abc import Callable
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menumood.operators.skew import checkpoint_with_size
from menumood.sources.tables import get_table_path
from menumood.workspace import new_scratch_path, get_shuffle_partitions

# Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
VALID_TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"
MAX_BROADCAST_BYTES = 16 * 2**20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text coerced to non-null, valid UTF-8."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{VALID_TEXT_EXPR} AS text"
    )


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, for compression and column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    uri = quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    return FileSystem.from_uri(path if path.startswith("/") else uri)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to measure its size, and add a broadcast hint if it is small enough."""
    df, size_bytes = checkpoint_with_size(df)
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow lookup table with one row per ``doc_id``.

    If the lookup table is small enough to broadcast, no text is shuffled.
    """
    return docs.join(broadcast_if_small(lookup_df), "doc_id", how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    sizes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table with one row per ``key``; ``how`` is ``inner`` or ``left``.

    ``sizes`` holds the row ``count`` of each key. Hot keys are salted in proportion to their count,
    so that no salt bucket exceeds the mean load of a task. This needs at most one hot key per
    shuffle partition, and only those keys are broadcast, regardless of the size of the tables.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = (
        sizes.select(key, "count").orderBy(F.desc("count"), key).limit(num_partitions)
    )
    salt_counts = hot_keys.selectExpr(
        key, f"ceil({num_partitions} * count / sum(count) OVER ()) AS _salts"
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(F.broadcast(salt_counts), key, "left").fillna(
            1, "_salts"
        )
        return with_salt_counts.selectExpr("* EXCEPT (_salts)", f"{salt_expr} AS _salt")

    # Unlike a random salt, a row hash is deterministic across task retries.
    salted_rows = add_salt(rows, "pmod(xxhash64(*), _salts)")
    replicated_lookup = add_salt(lookup_df, "explode(sequence(0, _salts - 1))")
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def per_worker(
    spark: SparkSession, build: Callable, *arguments: Any
) -> Callable[[], Any]:
    """Return a getter that lazily calls ``build(*arguments)`` and caches it per Python worker.

    The arguments are broadcast, so their size must be bounded.
    """
    pickled_factory = cloudpickle.dumps(functools.partial(build, *arguments))
    broadcast_state = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get_or_build() -> Any:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_build
