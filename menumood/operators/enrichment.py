"""Enrich sales with daily social media sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.operators.cleaning import clean_sales
from menumood.operators.grouping import Keys, drop_null_keys, aggregate_by, sums
from menumood.operators.sentiment import compute_daily_social, score_posts


def join_daily_sentiment(df: DataFrame, daily_social: DataFrame) -> DataFrame:
    """Left join ``sentiment`` and ``num_posts`` on date, defaulting both to 0 on days without posts.

    ``daily_social`` has one row per day, so it is at most a few megabytes. It is
    broadcast to avoid shuffling ``df``.
    """
    joined = df.drop("sentiment", "num_posts").join(
        F.broadcast(daily_social), "date", "left"
    )
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in ("sentiment", "num_posts")}
    )


def enrich(
    sales: DataFrame, posts: DataFrame, lexicon: DataFrame, match_phrases: bool = False
) -> DataFrame:
    """Return every sale that has a date, with its revenue and daily sentiment.

    ``sales`` only requires ``date``, ``actual_selling_price`` and ``quantity_sold``; other columns
    pass through. If ``match_phrases`` is set, multi-word lexicon terms are also scored.
    """
    return join_daily_sentiment(
        clean_sales(sales),
        compute_daily_social(score_posts(posts, lexicon, match_phrases)),
    )


def compute_daily_totals(
    sales: DataFrame, keys: Keys = (), *extra_aggs: str
) -> DataFrame:
    """Aggregate record count, revenue, units and any ``extra_aggs`` for each day with sales."""
    return aggregate_by(
        drop_null_keys(sales, *keys),
        [*keys, "date"],
        "count(*) AS records",
        *sums("sales", "quantity_sold"),
        *extra_aggs,
    )


def compute_daily_metrics(
    enriched: DataFrame, keys: Keys = (), *extra_aggs: str
) -> DataFrame:
    """Compute daily totals of enriched rows, plus ``sentiment``, which is constant within a day."""
    return compute_daily_totals(
        enriched, keys, "max(sentiment) AS sentiment", *extra_aggs
    )
