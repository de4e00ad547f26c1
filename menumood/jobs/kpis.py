"""Serve KPIs from a pre-aggregated summary, so queries never rescan the records.

A summary is either rebuilt from the full enriched table or appended to batch by batch. Its cells
are mergeable, so a batch only appends its own and rewrites none, even for late-arriving rows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from menumood.config import Config
from menumood.jobs.ingestion import ingest_inputs
from menumood.operators import kpi_summary
from menumood.operators.cleaning import clean_sales
from menumood.operators.enrichment import join_daily_sentiment
from menumood.operators.grouping import totals
from menumood.operators.selections import MATCHED_COLUMNS, Selection, filtered_view
from menumood.operators.sentiment import (
    compute_daily_post_totals,
    score_posts,
    daily_social_from_totals,
)
from menumood.schemas import MEASURES, require_columns
from menumood.sources import files
from menumood.sources.lexicon import read_lexicon
from menumood.sources.tables import write_table
from menumood.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (*MATCHED_COLUMNS, "menu_item_name", *MEASURES, "sentiment")


def write_summary(enriched: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``item_codes`` and ``summary`` under ``folder``, and return the summary."""
    require_columns(enriched, REQUIRED_COLUMNS)
    if VersionStore(enriched.sparkSession, folder).published():
        raise ValueError(
            f"the summary in {folder} grows by deliveries; use another folder"
        )
    records = enriched.select(*REQUIRED_COLUMNS)
    codes = write_table(kpi_summary.item_codes(records), f"{folder}/item_codes")
    # Sort by date so that date range filters can skip the irrelevant parts of each file.
    cells = kpi_summary.build_summary_cells(records, codes).sortWithinPartitions("date")
    return write_table(cells, f"{folder}/summary")


def append_batch(
    run: int, sales: DataFrame, scored_posts: DataFrame, folder: str
) -> None:
    """Append the sales and scored posts of batch ``run`` to the summary under ``folder``.

    Only the item codes of earlier batches are read. New codes, cells and post totals are
    published atomically, so an interrupted run leaves the KPIs unchanged and can be restarted.
    Resubmitting a completed run is a no-op; a new run must have a higher number.
    """
    spark = sales.sparkSession
    if files.exists(spark, f"{folder}/summary"):
        raise ValueError(
            f"the summary in {folder} is of a whole table; use another folder"
        )
    store = VersionStore(spark, folder)
    published = store.published()
    if any(version.number == run for version in published):
        log.info("Run %d has already been summarised", run)
        return
    draft = store.draft(run)
    records = clean_sales(sales)
    require_columns(records, [*MATCHED_COLUMNS, "menu_item_name"])
    existing_codes = (
        _read_batch_tables(spark, published, "item_codes") if published else None
    )
    write_table(
        kpi_summary.item_codes(records, existing_codes), f"{draft.folder}/item_codes"
    )
    cells = kpi_summary.build_sales_cells(
        records, _read_batch_tables(spark, [*published, draft], "item_codes")
    )
    write_table(cells.sortWithinPartitions("date"), f"{draft.folder}/summary")
    write_table(compute_daily_post_totals(scored_posts), f"{draft.folder}/post_totals")
    store.publish(draft)
    log.info("Added run %d to the summary in %s", run, folder)


def run_kpi_batch(spark: SparkSession, config: Config, run: int, folder: str) -> None:
    """Ingest the configured CSV files and add them to the summary with ``append_batch``."""
    sales, posts = ingest_inputs(spark, config)
    scored_posts = score_posts(
        posts, read_lexicon(spark, config.lexicon), config.match_phrases
    )
    append_batch(run, sales, scored_posts, folder)


def _read_batch_tables(
    spark: SparkSession, batches: Sequence[Version], table_name: str
) -> DataFrame:
    return spark.read.parquet(
        *(f"{version.folder}/{table_name}" for version in batches)
    )


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary under ``folder``; if incremental, join the sentiment of all posts so far."""
    batches = VersionStore(spark, folder).published()
    if not batches:
        return spark.read.parquet(f"{folder}/summary")
    post_totals = _read_batch_tables(spark, batches, "post_totals")
    daily_social = daily_social_from_totals(
        totals(post_totals, ["date"], *post_totals.drop("date").columns)
    )
    return join_daily_sentiment(
        _read_batch_tables(spark, batches, "summary"), daily_social
    ).drop("num_posts")


def query_kpis(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute the KPIs for a selection's date range and filters, reading only the summary."""
    return kpi_summary.compute_summary_kpis(
        filtered_view(read_summary(spark, folder), selection)
    )


def run_trailing_kpis(
    spark: SparkSession,
    folder: str,
    windows: Sequence[int] = kpi_summary.DEFAULT_WINDOWS,
) -> DataFrame:
    """Overwrite and return the ``trailing`` table, reading only the summary.

    It holds the KPIs for each trailing window length, ending on the last day with sales, both
    overall (``scope`` is ``all``) and per restaurant (``scope`` is ``restaurant``).
    """
    cells = read_summary(spark, folder)
    last_day = cells.selectExpr("max(date)").first()[0]
    overall = kpi_summary.compute_trailing_kpis(cells, (), windows, last_day)
    per_restaurant = kpi_summary.compute_trailing_kpis(
        cells, ["restaurant_id"], windows, last_day
    )
    combined = per_restaurant.selectExpr("'restaurant' AS scope", "*").unionByName(
        overall.selectExpr("'all' AS scope", "*"), allowMissingColumns=True
    )
    return write_table(combined, f"{folder}/trailing")
