"""A partitioned Parquet table with exactly-once updates, tracked by run ID."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from menumood.operators.grouping import Keys, aggregate_by
from menumood.operators.skew import find_hot_keys, salt_hot_keys
from menumood.sources import files
from menumood.sources.tables import write_table
from menumood.workspace import observe_metrics, get_shuffle_partitions

_LOADING = "_loading"
_READY_MARKER_PREFIX = "_ready-"


class MergedTable:
    """Manage the table in ``folder/data``, a plain Parquet table that any tool can read.

    Partition overwrites are not atomic, so a failure mid-write would lose the rows needed for
    recovery. Each run therefore writes the updated partitions to ``folder/staged`` first and then
    copies them into the table, which is idempotent. A commit marker in ``folder/runs`` records
    that the run is complete. Concurrent writers are not supported.

    Set ``records`` for record-level tables, which unlike aggregate tables may be heavily skewed.
    Rows are then counted before each write, and hot partitions are written by multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_column: str,
        records: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.partition = partition_column
        self.records = records
        self.path = f"{folder}/data"
        self._changes = f"{folder}/changes"
        self._staged = f"{folder}/staged"
        self._runs = f"{folder}/runs"

    def read(self) -> DataFrame:
        """Read the table. Requires at least one committed run, even an empty one."""
        if self._has_rows():
            return self.spark.read.parquet(self.path)
        return self.spark.read.parquet(self._staged).limit(0)

    def needs(self, run_id: int) -> bool:
        """Recover any interrupted run, then return whether ``run_id`` still has to be applied."""
        ready_marker = files.find_first_match(
            self.spark, f"{self._staged}/{_READY_MARKER_PREFIX}*"
        )
        if ready_marker and not self._finished(
            staged_run_id := int(ready_marker.removeprefix(_READY_MARKER_PREFIX))
        ):
            self._publish(staged_run_id, self.spark.read.parquet(self._staged))
        return not self._finished(run_id)

    def rewrite(
        self,
        run_id: int,
        partitions: Sequence[object],
        new_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``partitions`` with ``merge_fn`` applied to their existing rows plus ``new_df``.

        Call this only if ``needs(run_id)`` is true.
        """
        if self._is_new():
            self._load(run_id, merge_fn(new_df))
            return
        combined_df = new_df
        partition_glob = (
            f"{self.path}/{self.partition}={{{','.join(map(str, partitions))}}}"
        )
        if partitions and files.find_first_match(self.spark, partition_glob):
            existing_df = self.spark.read.option("basePath", self.path).parquet(
                partition_glob
            )
            combined_df = existing_df.unionByName(new_df, allowMissingColumns=True)
        staged_df = write_table(merge_fn(combined_df), self._staged)
        files.touch(self.spark, f"{self._staged}/{_READY_MARKER_PREFIX}{run_id:d}")
        self._publish(run_id, staged_df)

    def merge(
        self, run_id: int, changes_df: DataFrame, keys: Keys, *aggregates: str
    ) -> None:
        """Upsert ``changes_df`` by aggregating on ``keys``, unless ``run_id`` is already committed."""
        if not self.needs(run_id):
            return
        changes_df, observation = observe_metrics(
            changes_df, f"collect_set({self.partition}) AS touched"
        )
        changes_df.write.parquet(self._changes, mode="overwrite")
        self.rewrite(
            run_id,
            observation.get["touched"],
            self.spark.read.schema(changes_df.schema).parquet(self._changes),
            lambda df: aggregate_by(df, [*keys, self.partition], *aggregates),
        )

    def _is_new(self) -> bool:
        """Return whether the table is uninitialized or holds only an interrupted initial load."""
        if files.exists(self.spark, self._runs):
            return False
        return (
            files.exists(self.spark, f"{self._staged}/{_LOADING}")
            or not self._has_rows()
        )

    def _load(self, run_id: int, df: DataFrame) -> None:
        """Run the initial load, which skips staging because there are no existing rows to lose."""
        files.touch(self.spark, f"{self._staged}/{_LOADING}")
        self._publish(run_id, df, "static")
        if not self._has_rows():
            # With no partitions written, readers can only get the schema from this empty file.
            write_table(df, self._staged)

    def _has_rows(self) -> bool:
        return bool(
            files.find_first_match(self.spark, f"{self.path}/{self.partition}=*")
        )

    def _finished(self, run_id: int) -> bool:
        return files.exists(self.spark, f"{self._runs}/{run_id:d}")

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to keep the number of output files per partition low."""
        keys = [self.partition]
        if not self.records:
            return df.hint("rebalance", *keys)
        # Salt hot keys instead: rebalancing uses shuffle size, which underestimates duplicate rows.
        salted_df = salt_hot_keys(df, keys, find_hot_keys(df, keys))
        return salted_df.repartition(
            get_shuffle_partitions(self.spark), *keys, "_salt"
        ).drop("_salt")

    def _publish(
        self, run_id: int, df: DataFrame, overwrite_mode: str = "dynamic"
    ) -> None:
        writer = self._dealt_out(df).write.partitionBy(self.partition)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )
        files.touch(self.spark, f"{self._runs}/{run_id:d}")
