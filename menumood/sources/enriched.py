"""Read and write the enriched table, the intermediate dataset passed between jobs."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menumood.functions.dates import to_date_strict
from menumood.functions.fields import nullify_markers, cast_field
from menumood.functions.numbers import total
from menumood.functions.sql import quoted
from menumood.operators.quality import row_null_count_expr, log_null_audit
from menumood.schemas import ENRICHED_FIELDS, FLAG_COLUMNS, require_columns
from menumood.sources import files
from menumood.sources.tables import write_table
from menumood.sources.versions import Version, VersionStore
from menumood.workspace import new_scratch_path, observe_metrics

# A published table is Parquet snapshots in a ``VersionStore``, clustered for dashboard filters.
FORMATS = ("csv", "parquet", "published")
# Multiline CSV is not splittable, so each file is read by a single task.
MAX_RECORDS_PER_CSV_FILE = 1_000_000

# Standard quoting and no trimming, so that any text round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Sidecar file for CSV output, recording column types that differ from the defaults used on read.
TYPES_FILE = "_column_types.json"

# A restaurant nearly always has a single type, so this sort order clusters by both type and ID.
CLUSTERING_COLUMNS = (
    "restaurant_type",
    "restaurant_id",
    "meal_type",
    "has_promotion",
    "date",
)
# Readers skip row groups and pages using min/max statistics. For values within that range, row
# groups are pruned by dictionary; Parquet writes the Bloom filter only where ID cardinality is too
# high for dictionary encoding.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.row.count.limit": 2048,
    "parquet.bloom.filter.enabled#restaurant_id": True,
    "parquet.bloom.filter.expected.ndv#restaurant_id": 200_000,
}


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )


def write_enriched(
    enriched: DataFrame, path: str, file_format: str = "parquet"
) -> dict[str, int]:
    """Overwrite the table at ``path``, auditing nulls in the same pass.

    Nulls are logged as a warning and written like any other value. Returns the ``records`` and
    ``null_cells`` counts. Only the ``published`` format is atomic: the table stays readable during
    the write and intact if the write is interrupted.
    """
    _validate_format(file_format)
    spark = enriched.sparkSession
    if file_format == "parquet":
        return _write_audited(enriched, path, "parquet")
    if file_format == "published":
        store = VersionStore(spark, path)
        draft = store.draft()
        counts = write_version(enriched, draft)
        store.publish(draft)
        return counts
    options = {**CSV_OPTIONS, "maxRecordsPerFile": MAX_RECORDS_PER_CSV_FILE}
    counts = _write_audited(enriched, path, "csv", **options)
    if type_overrides := {
        name: dtype
        for name, dtype in enriched.dtypes
        if dtype != _get_default_type(name)
    }:
        files.write_text(spark, f"{path}/{TYPES_FILE}", json.dumps(type_overrides))
    return counts


def write_version(
    enriched: DataFrame, draft: Version, retained_rows: DataFrame | None = None
) -> dict[str, int]:
    """Audit and write the enriched table to a draft version, clustered for data skipping.

    ``retained_rows`` from an earlier version must have the same columns and are not re-sorted.
    """
    sort_columns = [name for name in CLUSTERING_COLUMNS if name in enriched.columns]
    # The hash acts as a salt, so rows with the same clustering key can be split across files.
    partitioned = enriched.repartitionByRange(
        *sort_columns, F.xxhash64(*map(quoted, enriched.columns))
    )
    clustered = partitioned.sortWithinPartitions(*sort_columns)
    rows = clustered if retained_rows is None else retained_rows.union(clustered)
    path = f"{draft.folder}/rows"
    return _write_audited(
        rows, path, "parquet", compression="zstd", **DATA_SKIPPING_OPTIONS
    )


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read one version's snapshot, which is unaffected by versions published later."""
    return read_enriched(spark, f"{version.folder}/rows")


def _write_audited(
    rows: DataFrame, path: str, file_format: str, **options: object
) -> dict[str, int]:
    observed_df, observation = observe_metrics(
        rows.selectExpr("*", f"{row_null_count_expr(rows)} AS _nulls"),
        "count(*) AS records",
        f"{total('_nulls')} AS null_cells",
    )
    observed_df.drop("_nulls").write.save(
        path, file_format, mode="overwrite", **options
    )
    counts = observation.get
    log_null_audit(**counts)
    return counts


def _get_default_type(name: str) -> str:
    return ENRICHED_FIELDS.get(name, "string")


def _cast_csv_column_expr(name: str, dtype: str) -> str:
    """Build a CSV column's cast. Other tools may write counts as ``2.0`` and flags as ``True``."""
    column = quoted(name)
    if dtype == "string" or name == "date":
        return nullify_markers(column)
    if dtype == "bigint":
        return f"coalesce(try_cast({column} AS {dtype}), {cast_field(column, dtype, name in FLAG_COLUMNS)})"
    return f"CAST({nullify_markers(column)} AS {dtype})"


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.options(multiLine=True, **CSV_OPTIONS).csv(path)
    dtypes = {name: _get_default_type(name) for name in raw_df.columns}
    if files.exists(spark, f"{path}/{TYPES_FILE}"):
        dtypes |= json.loads(files.read_text(spark, f"{path}/{TYPES_FILE}"))
    return raw_df.selectExpr(
        *(
            f"{_cast_csv_column_expr(name, dtypes[name])} AS {quoted(name)}"
            for name in raw_df.columns
        )
    )


def read_enriched(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the enriched table. A missing table fails immediately, an invalid date at execution.

    Columns keep the types they had in ``write_enriched``; unknown columns in CSV from other tools
    remain strings. A ``published`` table is read at its current version. If column names differ
    only in case, use a ``case_sensitive_session``.
    """
    _validate_format(file_format)
    if file_format == "published":
        return read_version(spark, VersionStore(spark, path).get())
    df = _read_csv(spark, path) if file_format == "csv" else spark.read.parquet(path)
    require_columns(df, ["date"])
    date_type = dict(df.dtypes)["date"]
    if date_type == "date":
        # Leave the column untransformed so that date predicates are pushed down to the file scan.
        return df.filter(f"{to_date_strict('date', date_type)} IS NOT NULL")
    return df.withColumn("date", F.expr(to_date_strict("date", date_type)))


def materialize_if_csv(enriched: DataFrame, file_format: str) -> DataFrame:
    """Materialize a CSV-backed ``read_enriched`` result for jobs that scan it several times.

    Each CSV scan would read and parse all the text again, so it is copied to the shared scratch
    directory as Parquet. Parquet input supports column pruning and is read in place.
    """
    if file_format != "csv":
        return enriched
    return write_table(enriched, new_scratch_path(enriched.sparkSession, "parsed"))
