"""Queries on sales performance by menu item, restaurant and sales conditions."""

from pyspark.sql import DataFrame, SparkSession

from menumood.operators import performance, sketches
from menumood.plans.dataset import Dataset, published


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 menu items by units sold."""
    return performance.top_items(Dataset(spark, data_dir).sales())


def restaurant_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's top 10 menu items by units sold."""
    return performance.top_items(Dataset(spark, data_dir).sales(), ["restaurant_id"])


def type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per restaurant type, ranked by revenue."""
    sales = Dataset(spark, data_dir).sales()
    return published(performance.rank_by_revenue(sales, "restaurant_type"))


def type_revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant types with the highest and lowest revenue, and the gap between them."""
    return published(
        performance.type_revenue_extremes(Dataset(spark, data_dir).sales())
    )


def meal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meal type's revenue and share of the total."""
    return published(
        performance.compute_revenue_shares(
            Dataset(spark, data_dir).sales(), "meal_type"
        )
    )


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and units with and without a promotion."""
    return published(performance.promotion_impact(Dataset(spark, data_dir).sales()))


def weather_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions by revenue."""
    ranking = performance.rank_by_revenue(
        Dataset(spark, data_dir).sales(), "weather_condition"
    )
    return published(ranking.drop("quantity_sold"))


def type_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean public sentiment and revenue per restaurant type, ranked by sentiment."""
    daily_by_type = Dataset(spark, data_dir).daily(["restaurant_type"])
    return published(performance.compute_type_sentiment(daily_by_type))


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct menu items per restaurant type and month, with totals."""
    return sketches.approx_distinct_items(Dataset(spark, data_dir).sales())


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 best-selling items per month.

    An estimate would suffice, but exact sums with map-side aggregation are cheaper than a sketch.
    """
    return performance.get_monthly_top_items(Dataset(spark, data_dir).sales())
