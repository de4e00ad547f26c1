"""Running totals. Each micro-batch is aggregated and merged into a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from menumood.operators.cleaning import clean_sales, filter_valid_dates
from menumood.operators.grouping import drop_null_keys, aggregate_by, sums
from menumood.operators.sentiment import (
    EXACT_SCORE_EXPR,
    compute_daily_post_totals,
    mean_score,
    score_posts,
    score_texts,
)
from menumood.schemas import MEASURES
from menumood.sources import files
from menumood.sources.merged import MergedTable
from menumood.streaming import batches
from menumood.workspace import get_shuffle_partitions

# Holds the year for daily tables, or the hash bucket for the restaurant table.
PARTITION_COLUMN = "part"
_BUCKETS_MARKER_PREFIX = "_buckets-"


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read a totals table from ``output``, excluding internal columns and bookkeeping rows."""
    totals_df = MergedTable(spark, output, PARTITION_COLUMN).read()
    if "sale_records" in totals_df.columns:
        totals_df = totals_df.filter("sale_records > 0")
    return totals_df.drop(
        PARTITION_COLUMN, "sale_records", "score_total", "post_records"
    )


def _merge_daily_totals(
    daily_df: DataFrame, batch_id: int, output: str, *sum_columns: str
) -> None:
    MergedTable(daily_df.sparkSession, output, PARTITION_COLUMN).merge(
        batch_id,
        daily_df.selectExpr("*", f"year(date) AS {PARTITION_COLUMN}"),
        ["date"],
        *sums(*sum_columns),
        f"{mean_score('sum(score_total)', 'sum(post_records)')} AS sentiment",
        *sums("num_posts", "score_total", "post_records"),
    )


def start_daily_social(
    posts: DataFrame, lexicon: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Score a stream of posts and incrementally update daily sentiment and post counts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_daily_totals(
            compute_daily_post_totals(score_posts(batch_df, lexicon)), batch_id, output
        )

    return batches.start(
        posts.select("date", "post_text"), write_batch, output, interval
    )


def start_daily_metrics(
    sales: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update daily revenue, units sold and sentiment from two independent streams.

    The streams are unioned and aggregated by date rather than joined. Dates with posts but no sales
    are stored too, so the result does not depend on which stream is ahead.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = aggregate_by(
            score_texts(batch_df, lexicon),
            ["date"],
            "count(is_sale) AS sale_records",
            *sums(*MEASURES),
            f"sum({EXACT_SCORE_EXPR}) FILTER (WHERE is_sale IS NULL) AS score_total",
            "count_if(is_sale IS NULL) AS post_records",
            "count(post_text) AS num_posts",
        )
        _merge_daily_totals(
            daily_df, batch_id, output, "sale_records", "sales", "quantity_sold"
        )

    sales_df = clean_sales(sales).selectExpr("date", "true AS is_sale", *MEASURES)
    combined_df = sales_df.unionByName(
        filter_valid_dates(posts).select("date", "post_text"), allowMissingColumns=True
    )
    return batches.start(combined_df, write_batch, output, interval)


def _get_or_init_bucket_count(
    spark: SparkSession, output: str, requested_count: int | None
) -> int:
    """Return the bucket count, which is fixed at first startup and persisted in a marker file."""
    marker = files.find_first_match(spark, f"{output}/{_BUCKETS_MARKER_PREFIX}*")
    count = (
        int(marker.removeprefix(_BUCKETS_MARKER_PREFIX))
        if marker
        else requested_count or get_shuffle_partitions(spark)
    )
    if requested_count not in (None, count):
        raise ValueError(
            f"the table in {output} has {count} buckets, not {requested_count}"
        )
    files.touch(spark, f"{output}/{_BUCKETS_MARKER_PREFIX}{count:d}")
    return count


def start_restaurant_kpis(
    sales: DataFrame,
    output: str,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Incrementally update each restaurant's totals and exact count of distinct menu items.

    State holds one count per restaurant and item, so even the largest menu is distributed across
    all tasks. Unlike ``dropDuplicates``, counting pre-aggregates hot keys before the shuffle. An
    item is new if its cumulative count equals its count in the current batch. A new table gets
    ``buckets`` partitions, defaulting to the number of shuffle partitions.
    """
    spark = sales.sparkSession
    item_keys = ["restaurant_id", "menu_item_name"]
    table = MergedTable(spark, output, PARTITION_COLUMN)
    bucket_expr = f"pmod(hash(restaurant_id), {_get_or_init_bucket_count(spark, output, buckets)}) AS {PARTITION_COLUMN}"
    sales_df = drop_null_keys(clean_sales(sales), "restaurant_id").selectExpr(
        *item_keys,
        "1 AS records",
        "sales AS total_sales",
        "quantity_sold AS total_quantity",
        "date AS first_date",
        "date AS last_date",
    )
    sum_exprs = sums("records", "total_sales", "total_quantity")
    date_range_exprs = ("min(first_date) AS first_date", "max(last_date) AS last_date")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        items_df = aggregate_by(
            batch_df, item_keys, *sum_exprs, *date_range_exprs, "max(so_far) AS so_far"
        )
        new_items_expr = "count_if(so_far = records) AS unique_items"
        changes_df = aggregate_by(
            items_df,
            ["restaurant_id", bucket_expr],
            *sum_exprs,
            new_items_expr,
            *date_range_exprs,
        )
        table.merge(
            batch_id,
            changes_df,
            ["restaurant_id"],
            *sum_exprs,
            *sums("unique_items"),
            *date_range_exprs,
        )

    running_counts_df = aggregate_by(
        drop_null_keys(sales_df, "menu_item_name"), item_keys, "count(*) AS so_far"
    )
    combined_df = sales_df.unionByName(running_counts_df, allowMissingColumns=True)
    return batches.start_stateful(combined_df, table, apply_batch, interval)
