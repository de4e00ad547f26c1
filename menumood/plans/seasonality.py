"""Queries on sales seasonality by day, weekday and month."""

from pyspark.sql import DataFrame, SparkSession

from menumood.operators import seasonality
from menumood.operators.enrichment import compute_daily_totals
from menumood.operators.grouping import totals, with_overall_group
from menumood.plans.dataset import Dataset, published


def daily_units_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and stddev of daily units, and the highest- and lowest-volume days."""
    return seasonality.summarize_daily_units(
        compute_daily_totals(Dataset(spark, data_dir).sales())
    )


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each day of the week, Monday to Sunday."""
    return published(seasonality.weekday_revenue(Dataset(spark, data_dir).sales()))


def weekday_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst weekdays and their percentage gap, overall and per restaurant."""
    weekday_totals = seasonality.compute_weekday_totals(
        Dataset(spark, data_dir).sales(), ["restaurant_id"]
    )
    with_overall = with_overall_group(weekday_totals, "restaurant_id", "restaurant")
    group_totals = totals(with_overall, ["restaurant", "day_number"], "sales")
    return published(seasonality.compute_weekday_spread(group_totals, ["restaurant"]))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month."""
    return published(seasonality.monthly_revenue(Dataset(spark, data_dir).sales()))


def weekday_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by restaurant type and weekday, one row per combination."""
    return published(
        seasonality.compute_weekday_type_revenue(Dataset(spark, data_dir).sales())
    )


def weekday_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per restaurant type, pivoted by weekday."""
    sales = Dataset(spark, data_dir).sales()
    return published(seasonality.pivot_by_weekday(sales, ["restaurant_type"]))


def best_weekday_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combination of restaurant type and weekday with the highest revenue."""
    return published(seasonality.best_weekday_type(Dataset(spark, data_dir).sales()))


def month_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean units per record for each restaurant type, pivoted by month of the year."""
    monthly_means = seasonality.compute_month_means(
        Dataset(spark, data_dir).sales(), ["restaurant_type"]
    )
    return seasonality.pivot_by_month(monthly_means, ["restaurant_type"])


def best_month_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of the year with the highest mean units for each restaurant type."""
    monthly_means = seasonality.compute_month_means(
        Dataset(spark, data_dir).sales(), ["restaurant_type"]
    )
    return seasonality.get_best_month_per_type(monthly_means)
