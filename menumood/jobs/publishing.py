"""Publish the enriched table atomically, as one complete version per batch.

Unlike ``incremental``, which rewrites affected partitions in place, this job writes every version
in full. That costs more, but readers never see a partially applied run. Existing rows are copied in
their current order and only the new batch is sorted, until appended rows exceed
``MAX_APPENDED_FRACTION`` of the table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from menumood.config import Config
from menumood.jobs.ingestion import ingest_inputs
from menumood.operators.cleaning import clean_sales
from menumood.operators.enrichment import join_daily_sentiment
from menumood.operators.grouping import totals
from menumood.operators.sentiment import (
    compute_daily_post_totals,
    score_posts,
    daily_social_from_totals,
)
from menumood.sources import files
from menumood.sources.enriched import read_version, write_version
from menumood.sources.lexicon import read_lexicon
from menumood.sources.tables import write_table
from menumood.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)

# A filtered view may have to scan a small batch in full, so re-sort all rows above this fraction.
MAX_APPENDED_FRACTION = 0.2
# Per-version file holding the number of sales rows appended since the last full sort.
APPENDED_FILE = "_appended"


def _appended(spark: SparkSession, version: Version) -> int:
    path = f"{version.folder}/{APPENDED_FILE}"
    return int(files.read_text(spark, path)) if files.exists(spark, path) else 0


def _write_merged_rows(
    current: Version, rows: DataFrame, daily_social: DataFrame, draft: Version
) -> None:
    """Write the rows of ``current`` plus the new ``rows``, with sentiment from ``daily_social``."""
    spark = daily_social.sparkSession
    existing = read_version(spark, current)
    new_count = rows.count()
    existing_enriched, new_enriched = (
        join_daily_sentiment(
            old_df.unionByName(new_df, allowMissingColumns=True), daily_social
        )
        for old_df, new_df in ((existing, rows.limit(0)), (existing.limit(0), rows))
    )
    appended_count = _appended(spark, current) + new_count
    if appended_count > MAX_APPENDED_FRACTION * (existing.count() + new_count):
        write_version(existing_enriched.union(new_enriched), draft)
    else:
        files.write_text(spark, f"{draft.folder}/{APPENDED_FILE}", str(appended_count))
        write_version(new_enriched, draft, existing_enriched)


def stage_batch(
    run: int, sales: DataFrame, scored_posts: DataFrame, store: VersionStore
) -> Version:
    """Write an unpublished draft of the current version plus a batch of sales and scored posts.

    Each version also stores daily post totals, so late-arriving posts can update the sentiment of
    earlier sales. Drafts build only on published versions, so an interrupted draft has no effect.
    """
    draft = store.draft(run)
    current = max(store.published(), default=None)
    rows = clean_sales(sales)
    post_totals = compute_daily_post_totals(scored_posts)
    if current:
        combined = store.spark.read.parquet(f"{current.folder}/post_totals").union(
            post_totals
        )
        post_totals = totals(combined, ["date"], *combined.drop("date").columns)
    daily_social = daily_social_from_totals(
        write_table(post_totals, f"{draft.folder}/post_totals")
    )
    if current:
        _write_merged_rows(current, rows, daily_social, draft)
    else:
        write_version(join_daily_sentiment(rows, daily_social), draft)
    return draft


def publish_batch(
    run: int, sales: DataFrame, scored_posts: DataFrame, store: VersionStore
) -> Version:
    """Publish all data received up to and including batch ``run`` as version ``run``.

    Resubmitting a completed run is a no-op; resubmitting an interrupted run restarts it.
    """
    if any(version.number == run for version in store.published()):
        log.info("Run %d has already been published", run)
    else:
        store.publish(stage_batch(run, sales, scored_posts, store))
        log.info("Published version %d of %s", run, store.folder)
    return store.get(run)


def run_publication(
    spark: SparkSession, config: Config, run: int, folder: str
) -> Version:
    """Ingest the configured CSV files and publish them to ``folder`` with ``publish_batch``."""
    sales, posts = ingest_inputs(spark, config)
    scored_posts = score_posts(
        posts, read_lexicon(spark, config.lexicon), config.match_phrases
    )
    return publish_batch(run, sales, scored_posts, VersionStore(spark, folder))
