"""Data quality checks: nulls, dropped rows, duplicates, date coverage and late-arriving data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.numbers import total
from menumood.functions.sql import literal, over, quoted
from menumood.operators.cleaning import with_parsed_date, with_revenue
from menumood.operators.enrichment import compute_daily_totals
from menumood.operators.grouping import drop_null_keys, aggregate_by
from menumood.operators.sentiment import EXACT_SCORE_EXPR, mean_score
from menumood.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

# A row is late if it arrives more than this many days after its event date.
GRACE_DAYS = 1


def _is_missing_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL predicate that is true when its value is null or NaN."""
    return {
        name: (
            f"nanvl({quoted(name)}, NULL) IS NULL"
            if dtype in ("float", "double")
            else f"{quoted(name)} IS NULL"
        )
        for name, dtype in df.dtypes
    }


def row_null_count_expr(df: DataFrame) -> str:
    """Return a SQL expression that counts the missing values in a row of ``df``."""
    return " + ".join(
        f"int({is_missing})" for is_missing in _is_missing_exprs(df).values()
    )


def log_null_audit(records: int, null_cells: int) -> None:
    """Log the result of a null audit. Nulls produce a warning but never fail the job."""
    if null_cells:
        log.warning("Found %d null cells in %d records", null_cells, records)
    else:
        log.info("No null cells in %d records", records)


def validate(df: DataFrame) -> DataFrame:
    """Count and log the null cells, and return one row of ``records, null_cells, passed``."""
    counts = aggregate_by(
        df, (), "count(*) AS records", f"{total(row_null_count_expr(df))} AS null_cells"
    )
    audit, metrics = checkpoint_with_metrics(
        counts.selectExpr("*", "null_cells = 0 AS passed"),
        "max(records) AS records",
        "max(null_cells) AS null_cells",
    )
    log_null_audit(**metrics)
    return audit


def null_counts_expr(df: DataFrame) -> str:
    """Return an aggregate expression that maps each column name of ``df`` to its null count."""
    map_entries = [
        f"{literal(name)}, count_if({is_missing})"
        for name, is_missing in _is_missing_exprs(df).items()
    ]
    return f"map({', '.join(map_entries)})"


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the ``null_count`` of each column that contains nulls."""
    return (
        aggregate_by(df, (), f"{null_counts_expr(df)} AS counts")
        .selectExpr("explode(counts) AS (column_name, null_count)")
        .filter("null_count > 0")
    )


def profile_dataset(df: DataFrame, name: str) -> DataFrame:
    """Return one row with the size and date range of a raw or enriched table."""
    return aggregate_by(
        with_parsed_date(df),
        (),
        f"{literal(name)} AS dataset",
        "count(*) AS records",
        f"{len(df.columns)} AS column_count",
        "count(date) AS dated_records",
        "min(date) AS min_date",
        "max(date) AS max_date",
    )


def preview_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns for a deterministic result."""
    return df.orderBy(*(F.asc_nulls_last(quoted(name)) for name in df.columns)).limit(
        num_rows
    )


def summarize_invalid_dates(
    undated_sales: DataFrame, undated_posts: DataFrame
) -> DataFrame:
    """Summarize the records and revenue dropped by enrichment, per source and unparseable date."""
    raw_date = "coalesce(trim(date), '') AS raw_date"
    sales = aggregate_by(
        with_revenue(undated_sales),
        ["'sales' AS source", raw_date],
        "count(*) AS records",
        f"{total('sales')} AS lost_sales",
    )
    posts = aggregate_by(
        undated_posts, ["'posts' AS source", raw_date], "count(*) AS records"
    )
    return sales.unionByName(posts, allowMissingColumns=True)


def summarize_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Summarize the count and revenue of duplicates among the cleaned records, per restaurant.

    Arrival time is excluded from the deduplication key. Duplicates are counted map-side before
    the shuffle, so a record that was sent millions of times does not cause skew.
    """
    dedup_keys = [
        quoted(name) for name in sales.columns if name not in ("received_at", "sales")
    ]
    deduplicated = aggregate_by(
        drop_null_keys(sales, "restaurant_id"), dedup_keys, "count(*) AS copies"
    )
    return aggregate_by(
        with_revenue(deduplicated),
        ["restaurant_id"],
        "sum(copies) AS records",
        f"{total('sales * copies')} AS sales",
        "sum(copies - 1) AS surplus_records",
        f"{total('sales * (copies - 1)')} AS surplus_sales",
    )


def compute_day_coverage(sales: DataFrame, posts: DataFrame) -> DataFrame:
    """Report whether each day in the data's date range has sales, posts, both or neither."""
    events = sales.selectExpr("date", "true AS is_sale").union(
        posts.selectExpr("date", "false")
    )
    daily_counts = aggregate_by(
        events, ["date"], "count_if(is_sale) AS sold", "count_if(NOT is_sale) AS posted"
    )
    gap_days = f"coalesce(datediff(lead(date) {over((), 'date')}, date), 1)"
    return (
        daily_counts.selectExpr("*", f"{gap_days} AS gap")
        .selectExpr("*", "explode(sequence(0, gap - 1)) AS ahead")
        .selectExpr(
            "date_add(date, ahead) AS date",
            "IF(ahead = 0, sold, 0) AS sale_records",
            "IF(ahead = 0, posted, 0) AS post_records",
            """CASE WHEN ahead > 0 THEN 'neither' WHEN posted = 0 THEN 'sales_only'
                WHEN sold = 0 THEN 'posts_only' ELSE 'both' END AS status""",
        )
    )


def compute_late_data_restatement(
    sales: DataFrame, scored_posts: DataFrame
) -> DataFrame:
    """Compute revenue and sentiment per sales day, with and without late-arriving rows."""
    is_late = f"coalesce(datediff(date(received_at), date) > {GRACE_DAYS}, false)"
    daily_sales = compute_daily_totals(
        sales,
        (),
        f"count_if({is_late}) AS late_records",
        f"{total(f'IF({is_late}, NULL, sales)')} AS on_time_sales",
    )
    on_time_mean = mean_score(
        f"sum(IF({is_late}, NULL, {EXACT_SCORE_EXPR}))", f"count_if(NOT {is_late})"
    )
    daily_sentiment = aggregate_by(
        scored_posts,
        ["date"],
        f"{on_time_mean} AS on_time_sentiment",
        f"{mean_score(f'sum({EXACT_SCORE_EXPR})', 'count(*)')} AS sentiment",
    )
    return daily_sales.join(daily_sentiment, "date", "left").selectExpr(
        "date",
        "records",
        "late_records",
        "on_time_sales",
        "sales",
        "coalesce(on_time_sentiment, 0) AS on_time_sentiment",
        "coalesce(sentiment, 0) AS sentiment",
    )
