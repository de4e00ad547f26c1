"""Streaming ingestion of sales CSV files, with one audit row per file.

Spark's file source skips zero-byte files and does not revisit them once they have content. These
files are detected by reconciling the landing directory with the job's output tables:

- ``records`` and ``audit`` have one partition per batch, which is overwritten on retry.
- ``pending`` lists the files that have been seen empty.
- ``claims`` lists the files ingested outside the stream's micro-batches. It is written before their
  records, so that an interrupted batch can be recovered and the stream skips these files.
"""

import uuid
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from menumood.functions.dates import parse_date
from menumood.jobs.ingestion import ingest
from menumood.operators.grouping import aggregate_by, sums
from menumood.operators.quality import row_null_count_expr
from menumood.schemas import SALE_FIELDS
from menumood.session import with_settings
from menumood.sources import files
from menumood.sources.raw_csv import file_name
from menumood.streaming.batches import start
from menumood.workspace import checkpoint

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ERROR_COLUMNS = ("rejected", "undated", "null_cells")
_COUNT_COLUMNS = ("records", *_ERROR_COLUMNS)
_TABLE_SCHEMAS = {
    "audit": f"file_name string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, batch string",
    "pending": "file_name string",
    "claims": "file_name string, path string, batch string",
}
# Unlike a URI, the ``path`` column of a file listing is not URL-encoded.
_FILE_NAME_EXPR = "substring_index(path, '/', -1) AS file_name"
# Spark's default open cost of 4 MB would pack only a few dozen small files into each task.
_OPEN_COST_BYTES = 128 * 2**10


def _create_bulk_read_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned to list and read many files per task.

    Given a list of paths, Spark would otherwise launch one task per path, adding driver overhead.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    return with_settings(spark, settings)


def _compute_record_counts(records: DataFrame) -> DataFrame:
    """Compute each ingested sales record's contribution to its file's audit counts."""
    null_count_expr = row_null_count_expr(records.drop("file_name", "rejected_record"))
    return records.selectExpr(
        "file_name",
        "int(rejected_record IS NULL) AS records",
        "int(rejected_record IS NOT NULL) AS rejected",
        f"int(rejected_record IS NULL AND {parse_date('date')} IS NULL) AS undated",
        f"IF(rejected_record IS NULL, {null_count_expr}, 0) AS null_cells",
    )


def _aggregate_audit_counts(counts_df: DataFrame) -> DataFrame:
    audit_df = aggregate_by(counts_df, ["file_name"], *sums(*_COUNT_COLUMNS))
    return audit_df.selectExpr("*", f"{' + '.join(_ERROR_COLUMNS)} = 0 AS passed")


def _build_zero_counts(names: DataFrame) -> DataFrame:
    return names.selectExpr(
        "file_name", *(f"0L AS {column}" for column in _COUNT_COLUMNS)
    )


def _read_output_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{output}/{name}")


def _exclude_files_in_table(files_df: DataFrame, output: str, table: str) -> DataFrame:
    return files_df.join(
        _read_output_table(files_df.sparkSession, output, table),
        "file_name",
        "left_anti",
    )


def _named(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Build a single-partition DataFrame of ``file_name`` and ``path`` for a batch of files."""
    paths_df = spark.sql(
        "SELECT explode(CAST(:paths AS array<string>)) AS path", {"paths": paths}
    )
    return paths_df.selectExpr(_FILE_NAME_EXPR, "path")


def _ingest_batch(
    spark: SparkSession, paths: list[str], output: str, batch: int | str
) -> None:
    """Overwrite the batch's records partition, then its audit partition with one row per path."""
    escaped_paths = sorted(map(files.escape_glob, paths))
    records_dir = f"{output}/records/batch={batch}"
    counts_df = _build_zero_counts(_named(spark, paths))
    if paths:
        records = ingest(spark, escaped_paths, SALE_FIELDS, records_dir)
        counts_df = counts_df.unionByName(_compute_record_counts(records))
    _aggregate_audit_counts(counts_df).write.parquet(
        f"{output}/audit/batch={batch}", mode="overwrite"
    )


def _find_unaudited_files(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Return the files in ``landing`` that have no audit row. Empty files have a null ``path``."""
    listing_df = spark.read.format("binaryFile").load(landing)
    all_files_df = files.list_input_files(listing_df).selectExpr(
        file_name("uri"), "NULL AS path"
    )
    # File contents are not read, so the task count does not need to scale with the directory size.
    non_empty_df = listing_df.selectExpr(_FILE_NAME_EXPR, "path")
    combined_df = non_empty_df.coalesce(spark.sparkContext.defaultParallelism).union(
        all_files_df
    )
    return checkpoint(
        _exclude_files_in_table(
            aggregate_by(combined_df, ["file_name"], "max(path) AS path"),
            output,
            "audit",
        )
    )


def _ingest_missed_files(
    unaudited_df: DataFrame, backlog_df: DataFrame, output: str, files_per_batch: int
) -> None:
    """Mark empty unaudited files as pending and ingest the rest, except those in ``backlog_df``."""
    spark = unaudited_df.sparkSession
    new_empty_df = _exclude_files_in_table(
        unaudited_df.filter("path IS NULL"), output, "pending"
    ).select("file_name")
    if not new_empty_df.isEmpty():
        new_empty_df.write.parquet(f"{output}/pending", mode="append")
    missed_df = unaudited_df.filter("path IS NOT NULL").join(
        backlog_df, "file_name", "left_anti"
    )
    remaining_paths = (row.path for row in missed_df.toLocalIterator())
    while paths := list(islice(remaining_paths, files_per_batch)):
        batch = f"late-{uuid.uuid4().hex}"
        claims_df = _named(spark, paths).selectExpr("*", f"'{batch}' AS batch")
        claims_df.write.parquet(f"{output}/claims", mode="append")
        _ingest_batch(spark, paths, output, batch)


def _recover_incomplete_batch(spark: SparkSession, output: str) -> None:
    """Retry any claimed batch that was interrupted before all its audit rows were written."""
    claims_df = _read_output_table(spark, output, "claims")
    incomplete_df = claims_df.join(
        _exclude_files_in_table(claims_df, output, "audit").select("batch"),
        "batch",
        "left_semi",
    )
    for batch, paths in aggregate_by(
        incomplete_df, ["batch"], "collect_list(path)"
    ).collect():
        _ingest_batch(spark, paths, output, batch)


def start_file_audit(
    spark: SparkSession,
    landing: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Ingest each CSV file in ``landing`` exactly once into ``output/records`` and ``output/audit``.

    Accepted records are stored even if their file fails the audit, and rejected records are
    quarantined by ``ingest``. The stream carries only paths, at most ``files_per_batch`` per batch.
    Empty files are marked as pending. Once they have content, they are ingested at the next startup
    or after the next batch that is not full; both require an extra listing of the landing directory.

    Spark tracks the names of all files within ``max_file_age`` of the newest file and ignores older
    ones. Lower it only if files never arrive with old modification times.
    """
    caller_session, spark = spark, _create_bulk_read_session(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: if a file name looks like a glob pattern, Spark returns the others twice.
        batch_files_df = _named(spark, list({row.path for row in batch.collect()}))
        # Leave files once seen empty to _ingest_missed_files, even if the stream delivers them later.
        eligible_df = _exclude_files_in_table(
            _exclude_files_in_table(batch_files_df, output, "claims"), output, "pending"
        )
        paths = [row.path for row in eligible_df.collect()]
        _ingest_batch(spark, paths, output, batch_id)
        # A full batch cannot have skipped any files.
        if len(paths) < files_per_batch:
            _ingest_missed_files(
                _find_unaudited_files(spark, landing, output),
                backlog_df,
                output,
                files_per_batch,
            )

    for table in _TABLE_SCHEMAS:
        files.touch(spark, f"{output}/{table}/_created")
    _recover_incomplete_batch(spark, output)
    unaudited_df = _find_unaudited_files(spark, landing, output)
    # The stream will pick up files that have content now and were never seen empty.
    new_files_df = _exclude_files_in_table(
        unaudited_df.filter("path IS NOT NULL"), output, "pending"
    )
    backlog_df = checkpoint(new_files_df.select("file_name"))
    _ingest_missed_files(unaudited_df, backlog_df, output, files_per_batch)
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=max_file_age)
    # A join inherits the session of its left side, so this registers the query in the caller's session.
    file_stream = (
        caller_session.range(1).hint("broadcast").crossJoin(reader.load(landing))
    )
    return start(file_stream.select("path"), write_batch, output, interval)


def read_file_audit(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per file seen by ``start_file_audit``, with zero counts for empty files."""
    audit_df = _read_output_table(spark, output, "audit").drop("batch")
    return _aggregate_audit_counts(
        audit_df.unionByName(
            _build_zero_counts(_read_output_table(spark, output, "pending"))
        )
    )
