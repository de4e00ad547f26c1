"""Ingest raw input files and quarantine invalid records for inspection."""

import dataclasses
import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from menumood.config import Config
from menumood.jobs.results import write_results
from menumood.operators import column_types, date_order
from menumood.operators.cleaning import filter_invalid_dates, with_iso_dates
from menumood.operators.quality import summarize_invalid_dates
from menumood.schemas import POST_FIELDS, SALE_FIELDS
from menumood.sources import raw_csv
from menumood.sources.raw_csv import OTHER_COLUMNS, Paths
from menumood.sources.tables import write_table
from menumood.workspace import new_scratch_path, observe_metrics, run_concurrently

log = logging.getLogger(__name__)

MAX_LOGGED_FILES = 20


class Source(NamedTuple):
    """An ingested input: its accepted ``records`` and the ``headers`` of its files.

    If ``texts`` names any columns, the records' ``OTHER_COLUMNS`` array holds their raw values.
    """

    records: DataFrame
    headers: DataFrame
    texts: list[str]


def ingest(
    spark: SparkSession, paths: Paths, fields: Mapping[str, str], output: str
) -> DataFrame:
    """Parse CSV files once with ``read_records``, write Parquet to ``output`` and return the table.

    Records with too many fields are quarantined, with their file name, in the partition
    ``status=rejected``; all others are in ``status=accepted``.
    """
    return _write_records(raw_csv.read_records(spark, paths, fields), output)


def _write_records(records: DataFrame, output: str) -> DataFrame:
    with_status, observation = observe_metrics(
        records.selectExpr(
            "*", "IF(rejected_record IS NULL, 'accepted', 'rejected') AS status"
        ),
        "count_if(status = 'accepted') AS accepted",
        "count_if(status = 'rejected') AS rejected",
    )
    with_status.write.option("partitionOverwriteMode", "static").parquet(
        output, mode="overwrite", partitionBy="status"
    )
    counts = observation.get
    log.info("Read %d records into %s", counts["accepted"], output)
    if counts["rejected"]:
        log.warning(
            "Set aside %d records with too many fields in %s",
            counts["rejected"],
            output,
        )
    return (
        records.sparkSession.read.schema(with_status.schema)
        .parquet(output)
        .drop("status")
    )


def get_sales_fields(config: Config) -> dict[str, str]:
    """Return the declared sales columns and their types."""
    return {**SALE_FIELDS, **(config.extra_columns or {})}


def ingest_sources(spark: SparkSession, config: Config) -> dict[str, Source]:
    """Ingest the configured ``sales`` and ``posts``, keeping any raw values the options require.

    Dates remain strings, in a format all operators can parse. Configured formats apply first; with
    ``detect_date_order``, the day/month order of remaining slash dates is then inferred per file.
    """
    output = config.ingested or new_scratch_path(spark, "ingested")
    declared = {"sales": get_sales_fields(config), "posts": POST_FIELDS}

    def ingest_source(name: str) -> Source:
        files = raw_csv.open_files(spark, getattr(config, name), config.multiline)
        raw_columns = []
        if config.infer_types:
            raw_columns = raw_csv.get_column_names(files)
        elif config.keep_all_columns and name == "sales":
            raw_columns = [
                column
                for column in raw_csv.get_column_names(files)
                if column not in declared[name]
            ]
        records = raw_csv.parse_records(files, declared[name], raw_columns)
        records = raw_csv.accepted(_write_records(records, f"{output}/{name}"))
        headers = files.headers.selectExpr(raw_csv.file_name("path"), "header")
        return Source(
            with_iso_dates(records, config.date_formats), headers, raw_columns
        )

    sources = dict(
        zip(
            declared,
            run_concurrently(spark, *(partial(ingest_source, n) for n in declared)),
        )
    )
    if config.detect_date_order:
        return _resolve_date_orders(sources, f"{config.reports}/inputs")
    return sources


def ingest_inputs(spark: SparkSession, config: Config) -> tuple[DataFrame, DataFrame]:
    """Return the sales and posts from ``ingest_sources``, with their declared columns only."""
    config = dataclasses.replace(config, keep_all_columns=False, infer_types=False)
    sales, posts = ingest_sources(spark, config).values()
    return sales.records.drop("file_name"), posts.records.drop("file_name")


def _union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding a ``source`` column with each table's name."""
    tagged = (
        table.selectExpr(f"'{name}' AS source", "*") for name, table in tables.items()
    )
    return reduce(DataFrame.union, tagged)


def _resolve_date_orders(sources: dict[str, Source], output: str) -> dict[str, Source]:
    """Normalize day-first dates; overwrite ``date_orders`` and ``file_days`` under ``output``."""
    inferred_orders = {
        name: date_order.infer_date_orders(source.records)
        for name, source in sources.items()
    }
    orders = write_table(_union_with_source(inferred_orders), f"{output}/date_orders")
    ties = orders.filter("date_order = 'tie'").selectExpr(
        "source || '/' || file_name AS file"
    )
    if sample_files := [
        row.file for row in ties.orderBy("file").take(MAX_LOGGED_FILES)
    ]:
        message = "The date order of %d files is a tie; reading the month first in: %s"
        log.warning(message, ties.count(), ", ".join(sample_files))

    normalized, daily_counts = {}, {}
    for name, source in sources.items():
        source_orders = orders.filter(f"source = '{name}'").drop("source")
        normalized[name] = source._replace(
            records=date_order.month_first(source.records, source_orders)
        )
        daily_counts[name] = date_order.count_records_by_file_and_day(
            normalized[name].records, source_orders
        )
    write_table(_union_with_source(daily_counts), f"{output}/file_days")
    return normalized


def profile_sources(sources: Mapping[str, Source], output: str) -> DataFrame:
    """Overwrite ``output/column_profile`` with the types and statistics of all raw columns."""
    value_counts = {
        name: column_types.count_values(
            records,
            OTHER_COLUMNS if raw_columns else "array(string(NULL))",
            raw_columns,
            headers,
        )
        for name, (records, headers, raw_columns) in sources.items()
    }
    profile = column_types.profile_columns(_union_with_source(value_counts), ["source"])
    return write_table(profile, f"{output}/column_profile")


def quarantine_undated(sales: DataFrame, posts: DataFrame, output: str) -> DataFrame:
    """Write rows with invalid dates, unchanged, to ``output/sales`` and ``output/posts``.

    These are the rows that enrichment drops. Returns their ``summarize_invalid_dates`` summary.
    """
    invalid_rows = {
        "sales": filter_invalid_dates(sales),
        "posts": filter_invalid_dates(posts),
    }
    stored = write_results(sales.sparkSession, output, invalid_rows)
    return summarize_invalid_dates(stored["sales"], stored["posts"])
