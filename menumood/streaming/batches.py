"""Helpers for reading file streams and writing micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from menumood.schemas import TABLE_SCHEMAS, to_ddl
from menumood.sources import files
from menumood.sources.merged import MergedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, using the declared schema of ``table``.

    Partition directories such as ``date=2024-01-01`` are only recognized if at least one exists
    when this function is called.
    """
    # If a file name looks like a glob pattern, Spark reads the other files in the batch twice,
    # unless the directory is partitioned or recursive lookup is enabled.
    is_unpartitioned = files.find_first_match(spark, f"{folder}/*=*") is None
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=is_unpartitioned
    )
    return reader.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(folder)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    ``write_batch`` must be idempotent. With a trigger ``interval`` such as ``"1 minute"``, the query
    keeps running. Without one, it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


def start_stateful(
    updates_df: DataFrame,
    table: MergedTable,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation that applies each micro-batch to ``table`` as one run.

    State is stored off-heap in RocksDB unless the session configures another state store provider.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.needs(batch_id):
            apply_batch(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated, or Spark would not commit its state.
            batch_df.write.format("noop").mode("overwrite").save()

    conf = updates_df.sparkSession.conf
    configured_provider = conf.get(_STATE_STORE_PROVIDER_KEY, None)
    conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        return start(updates_df, write_batch, table.folder, interval)
    finally:
        if not configured_provider:
            conf.unset(_STATE_STORE_PROVIDER_KEY)
