"""Incremental jobs that apply one batch at a time to stored tables.

Each batch is identified by its ``run`` number. The jobs are idempotent: resubmitting a completed
run is a no-op, and an interrupted run is restarted by resubmitting it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menumood.config import Config
from menumood.functions.dates import month_start
from menumood.jobs.ingestion import ingest_inputs
from menumood.operators.cleaning import clean_sales
from menumood.operators.enrichment import join_daily_sentiment, compute_daily_totals
from menumood.operators.grouping import sums, totals
from menumood.operators.sentiment import (
    compute_daily_post_totals,
    score_posts,
    daily_social_from_totals,
)
from menumood.sources.lexicon import read_lexicon
from menumood.sources.merged import MergedTable
from menumood.sources.tables import write_table

log = logging.getLogger(__name__)


def enriched_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table maintained by ``enrich_batch``, partitioned by day."""
    return MergedTable(spark, f"{folder}/enriched", "date", records=True)


def enrich_batch(
    run: int,
    sales: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    folder: str,
    match_phrases: bool = False,
) -> None:
    """Add a batch of sales and posts to the enriched table, rewriting only affected partitions.

    Posts are stored as daily totals, even for days with no sales yet. A late-arriving post updates
    the sentiment of all stored sales on its date. ``last_run`` is the last run to update that date.
    """
    spark = sales.sparkSession
    enriched = enriched_table(spark, folder)
    if not enriched.needs(run):
        log.info("Run %d has already been applied", run)
        return

    new_sales = clean_sales(sales)
    scored_posts = score_posts(posts, lexicon, match_phrases)
    post_totals = write_table(
        compute_daily_post_totals(scored_posts), f"{folder}/post_totals/run={run:d}"
    )
    all_post_totals = spark.read.schema(post_totals.schema).parquet(
        f"{folder}/post_totals"
    )
    daily_social = daily_social_from_totals(
        totals(all_post_totals, ["date"], *post_totals.drop("date").columns)
    )

    # Safe to collect: there is one row per distinct date, regardless of batch size.
    dates_df = new_sales.select("date").union(post_totals.select("date")).distinct()
    affected_dates = [row.date for row in dates_df.collect()]
    enriched.rewrite(
        run,
        affected_dates,
        new_sales,
        lambda df: join_daily_sentiment(df, daily_social).withColumn(
            "last_run", F.expr(f"{run:d}L")
        ),
    )
    log.info("Run %d touched %d days", run, len(affected_dates))


def daily_totals_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table maintained by ``merge_daily_totals``, partitioned by month."""
    return MergedTable(spark, folder, "month_start")


def merge_daily_totals(run: int, sales: DataFrame, folder: str) -> None:
    """Merge a batch of sales into the stored totals per restaurant and day."""
    updates = compute_daily_totals(clean_sales(sales), ["restaurant_id"]).selectExpr(
        "*",
        f"{run:d}L AS first_run",
        f"{run:d}L AS last_run",
        f"{month_start('date')} AS month_start",
    )
    daily_totals_table(sales.sparkSession, folder).merge(
        run,
        updates,
        ["restaurant_id", "date"],
        *sums("records", "sales", "quantity_sold"),
        "min(first_run) AS first_run",
        "max(last_run) AS last_run",
    )


def run_incremental_batch(
    spark: SparkSession, config: Config, run: int, folder: str
) -> None:
    """Apply the configured CSV files, as batch ``run``, to both tables under ``folder``."""
    sales, posts = ingest_inputs(spark, config)
    lexicon = read_lexicon(spark, config.lexicon)
    enrich_batch(run, sales, posts, lexicon, folder, config.match_phrases)
    merge_daily_totals(run, sales, f"{folder}/daily_totals")
