"""Enrichment job that builds the enriched table from raw CSV files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menumood.config import Config
from menumood.jobs.analysis import run_analysis
from menumood.jobs.ingestion import (
    Source,
    ingest_sources,
    profile_sources,
    get_sales_fields,
)
from menumood.operators.column_types import COLUMN_TYPES
from menumood.operators.enrichment import enrich
from menumood.operators.quantiles import describe
from menumood.session import case_sensitive_session
from menumood.sources.enriched import read_enriched, write_enriched
from menumood.sources.lexicon import read_lexicon
from menumood.sources.raw_csv import OTHER_COLUMNS
from menumood.sources.tables import write_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
DERIVED_COLUMNS = ("sales", "sentiment", "num_posts")


class _EnrichmentResult(NamedTuple):
    """An enrichment run's inputs, its stored table and the counts from ``write_enriched``."""

    sales: DataFrame
    posts: DataFrame
    stored: DataFrame
    counts: dict[str, int]


def _infer_undeclared_types(
    sources: dict[str, Source], config: Config
) -> dict[str, str]:
    """Return the SQL type of each undeclared sales column to keep."""
    inferred_types = dict.fromkeys(sources["sales"].texts, "text")
    if config.infer_types:
        profile = profile_sources(sources, f"{config.reports}/inputs")
        sales_profile = profile.filter("source = 'sales' AND file_name IS NULL")
        inferred_types.update(
            sales_profile.select("column_name", "column_type").collect()
        )
    declared = {*get_sales_fields(config), *DERIVED_COLUMNS}
    return {
        name: COLUMN_TYPES[type_name][1]
        for name, type_name in inferred_types.items()
        if name not in declared
    }


def _enrich_files(spark: SparkSession, config: Config) -> _EnrichmentResult:
    if config.keeps_undeclared:
        spark = case_sensitive_session(spark)
    sources = ingest_sources(spark, config)
    undeclared_types = _infer_undeclared_types(sources, config)
    log.info(
        "Input columns: %s", ", ".join([*get_sales_fields(config), *undeclared_types])
    )
    sales, posts = (source.records.drop("file_name") for source in sources.values())
    enriched = enrich(
        sales, posts, read_lexicon(spark, config.lexicon), config.match_phrases
    )
    if raw_columns := sources["sales"].texts:
        undeclared_columns = [
            F.col(OTHER_COLUMNS)[index].cast(undeclared_types[name]).alias(name)
            for index, name in enumerate(raw_columns)
            if name in undeclared_types
        ]
        enriched = enriched.select(
            F.expr(f"* EXCEPT ({OTHER_COLUMNS})"), *undeclared_columns
        )
    counts = write_enriched(enriched, config.enriched, config.enriched_format)

    stored = read_enriched(spark, config.enriched, config.enriched_format)
    if config.infer_types:
        write_table(describe(stored), f"{config.reports}/inputs/numeric_summary")
    log.info("Wrote %d rows to %s", counts["records"], config.enriched)
    log.info("Columns: %s", ", ".join(stored.columns))
    log.info("Preview:\n%s", "\n".join(map(str, stored.take(PREVIEW_ROWS))))
    return _EnrichmentResult(sales, posts, stored, counts)


def run_enrichment(spark: SparkSession, config: Config) -> DataFrame:
    """Read both inputs, enrich the sales, audit the result and overwrite the enriched table.

    The table is written only after both inputs have been read, so a missing input leaves the
    existing table intact. With ``keep_all_columns``, every undeclared column of any sales file
    is kept as a string column under its exact name. Returns the stored table.

    Two options also overwrite tables under ``reports/inputs``. ``infer_types`` keeps undeclared
    columns with types inferred across all files, and writes ``column_profile`` and the table's
    ``numeric_summary``. ``detect_date_order`` writes ``date_orders`` and ``file_days``.
    """
    return _enrich_files(spark, config).stored


def run_full_pipeline(spark: SparkSession, config: Config) -> DataFrame:
    """Enrich as in ``run_enrichment``, analyze the stored table and return the saved report.

    The report's ``run`` section has the input and output record counts and the null count.
    """
    result = _enrich_files(spark, config)
    run_metrics = {
        "sales_records": result.sales.count(),
        "post_records": result.posts.count(),
        "enriched_records": result.counts["records"],
        "null_cells": result.counts["null_cells"],
    }
    spark = result.stored.sparkSession
    output = f"{config.reports}/analysis"
    return run_analysis(
        spark, config.enriched, output, config.enriched_format, run_metrics
    )["report"]
