"""Write a job's result tables concurrently."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from menumood.sources import files
from menumood.sources.tables import write_table
from menumood.workspace import run_concurrently

log = logging.getLogger(__name__)

FAILURE_MARKER = "_FAILED"


def write_results(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    optional: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite ``folder/name`` for each named table and return the stored tables.

    A table that triggers Spark jobs while its plan is built may be passed as a callable. If an
    ``optional`` table fails, the error is logged and an empty table is written, with a
    ``FAILURE_MARKER`` in its folder. This lets the job continue, clears stale results from earlier
    runs, and distinguishes the failure from a legitimately empty result.
    """

    def write(name: str) -> DataFrame:
        table, path = tables[name], f"{folder}/{name}"
        try:
            table = table() if callable(table) else table
            return write_table(table, path)
        except (PySparkException, Py4JJavaError):
            if name not in optional:
                raise
            log.exception("Could not compute %s; storing it empty", name)
            empty = write_table(
                (spark.range(0) if callable(table) else table).limit(0), path
            )
            files.touch(spark, f"{path}/{FAILURE_MARKER}")
            return empty

    return dict(
        zip(tables, run_concurrently(spark, *(partial(write, name) for name in tables)))
    )
