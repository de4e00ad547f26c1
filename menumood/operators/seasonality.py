"""Sales seasonality by day, weekday and month.

The revenue operators only sum ``sales``, so they accept either daily totals or individual records.
"""

from pyspark.sql import DataFrame

from menumood.functions.dates import (
    MONTHS,
    WEEKDAYS,
    iso_weekday,
    month_name,
    month_start,
    weekday_name,
)
from menumood.functions.numbers import exact_mean
from menumood.functions.sql import over
from menumood.operators.grouping import (
    Keys,
    drop_null_keys,
    with_rank,
    aggregate_by,
    sums,
)


def summarize_daily_units(daily: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute the mean, standard deviation, peak and trough of daily units sold.

    Ties for the peak or trough are broken by the earliest date.
    """
    return aggregate_by(
        daily,
        keys,
        "count(*) AS days",
        "avg(quantity_sold) AS mean_units",
        "stddev_samp(quantity_sold) AS std_units",
        "min_by(date, struct(-quantity_sold, date)) AS peak_date",
        "max(quantity_sold) AS peak_units",
        "min_by(date, struct(quantity_sold, date)) AS trough_date",
        "min(quantity_sold) AS trough_units",
    )


def compute_weekday_totals(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Sum revenue per ISO weekday (``day_number``) present in the data, keeping null keys."""
    return aggregate_by(
        sales, [*keys, f"{iso_weekday('date')} AS day_number"], *sums("sales")
    )


def pivot_by_weekday(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Pivot revenue into the columns ``monday`` to ``sunday``; null for a weekday without rows."""
    pivot_exprs = [
        f"sum(sales) FILTER (WHERE day_number = {number}) AS {name.lower()}"
        for number, name in enumerate(WEEKDAYS, 1)
    ]
    return aggregate_by(
        compute_weekday_totals(drop_null_keys(sales, *keys), keys), keys, *pivot_exprs
    )


def weekday_revenue(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return revenue as seven rows per group, Monday to Sunday; null for a weekday without rows."""
    stack_args = ", ".join(
        f"'{name}', {number}, {name.lower()}" for number, name in enumerate(WEEKDAYS, 1)
    )
    return pivot_by_weekday(sales, keys).selectExpr(
        *keys,
        f"stack({len(WEEKDAYS)}, {stack_args}) AS (day_of_week, day_number, sales)",
    )


def compute_weekday_spread(weekday_totals: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the best and worst weekday by revenue, and the percentage difference between them.

    Expects the output of ``compute_weekday_totals``. Ties are broken by the earlier weekday. The
    percentage is 0 unless the worst day's revenue is positive.
    """
    return aggregate_by(
        weekday_totals,
        keys,
        f"{weekday_name('min_by(day_number, struct(-sales, day_number))')} AS best_day",
        "max(sales) AS best_sales",
        f"{weekday_name('min_by(day_number, struct(sales, day_number))')} AS worst_day",
        "min(sales) AS worst_sales",
        "IF(min(sales) > 0, 100 * double(max(sales) - min(sales)) / min(sales), 0)"
        " AS variation_pct",
    )


def compute_weekday_type_revenue(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Sum revenue for each combination of restaurant type and weekday present in the data."""
    revenue = compute_weekday_totals(
        drop_null_keys(sales, "restaurant_type"), [*keys, "restaurant_type"]
    )
    return revenue.selectExpr(
        *keys,
        "restaurant_type",
        f"{weekday_name('day_number')} AS day_of_week",
        "sales",
    )


def best_weekday_type(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the top restaurant type and weekday by revenue; ties go by weekday name, then type."""
    revenue = compute_weekday_type_revenue(sales, keys)
    ranked = with_rank(revenue, keys, "sales DESC, day_of_week, restaurant_type")
    return ranked.filter("rank = 1").drop("rank")


def monthly_revenue(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Sum revenue per calendar month present in the data, keeping years separate."""
    return aggregate_by(
        sales, [*keys, f"{month_start('date')} AS month_start"], *sums("sales")
    )


def compute_month_means(
    sales: DataFrame, keys: Keys, count_expr: str = "count(quantity_sold)"
) -> DataFrame:
    """Compute mean units per record for each ``month`` of the year, pooled across years.

    For pre-aggregated input, ``count_expr`` is the aggregate that counts the underlying quantities.
    """
    mean_expr = exact_mean("sum(quantity_sold)", count_expr)
    return aggregate_by(
        drop_null_keys(sales, *keys),
        [*keys, "month(date) AS month"],
        f"{mean_expr} AS mean_units",
    )


def pivot_by_month(month_means: DataFrame, keys: Keys) -> DataFrame:
    """Pivot ``compute_month_means`` output into the columns ``january`` to ``december``.

    Months without rows are filled with 0.
    """
    pivot_exprs = [
        f"IF(any(month = {number}), max(IF(month = {number}, mean_units, NULL)), 0) AS {name}"
        for number, name in enumerate(map(str.lower, MONTHS), 1)
    ]
    return aggregate_by(month_means, keys, *pivot_exprs)


def get_best_month(month_means: DataFrame, keys: Keys) -> DataFrame:
    """Return the earliest month with the highest ``mean_units``; null if all means are null."""
    return aggregate_by(
        month_means,
        keys,
        "max_by(month, struct(mean_units, -month)) FILTER (WHERE mean_units IS NOT NULL) AS month",
        "max(mean_units) AS mean_units",
    )


def get_best_month_per_type(month_means: DataFrame) -> DataFrame:
    """Return each restaurant type's best month, among the months in which any type has sales.

    As in ``pivot_by_month``, a month without rows counts as 0, so it ranks above months in which
    returns exceed sales.
    """
    means_by_type = aggregate_by(
        month_means.selectExpr("*", f"collect_set(month) {over(())} AS candidates"),
        ["restaurant_type"],
        "map_from_entries(collect_list(struct(month, mean_units))) AS means",
        "first(candidates) AS candidates",
    )
    filled_means = means_by_type.selectExpr(
        "*", "explode(candidates) AS month"
    ).selectExpr(
        "*", "IF(map_contains_key(means, month), means[month], 0) AS mean_units"
    )
    return get_best_month(filled_means, ["restaurant_type"]).selectExpr(
        "restaurant_type", f"left({month_name('month')}, 3) AS month", "mean_units"
    )
