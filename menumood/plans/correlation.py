"""Queries on the relationship between sales and public sentiment."""

from pyspark.sql import DataFrame, SparkSession

from menumood.operators import correlation
from menumood.operators.effects import estimate_adjusted_effects
from menumood.operators.enrichment import compute_daily_totals
from menumood.plans.dataset import Dataset


def sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether daily sentiment correlates with daily units and with daily revenue."""
    return correlation.run_sentiment_tests(Dataset(spark, data_dir).daily()).drop(
        "slope", "intercept"
    )


def item_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each menu item's daily units and revenue correlate with sentiment."""
    keys = ["menu_item_name"]
    tests_df = correlation.run_sentiment_tests(
        Dataset(spark, data_dir).daily(keys), keys
    )
    return tests_df.drop("matters", "slope", "intercept")


def lagged_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales with sentiment lagged by up to two weeks, to test whether sentiment leads."""
    dataset = Dataset(spark, data_dir)
    return correlation.compute_lagged_correlations(
        compute_daily_totals(dataset.sales()), dataset.social()
    )


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares regressions of daily units and daily revenue on sentiment."""
    return correlation.fit_trend_lines(Dataset(spark, data_dir).daily())


def sentiment_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's fitted value on the sentiment trend lines, with a 95% confidence band."""
    return correlation.compute_trend_band(Dataset(spark, data_dir).daily())


def bootstrap_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence band for the trend lines, assuming no error distribution."""
    return correlation.compute_bootstrap_band(Dataset(spark, data_dir).daily())


def robust_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each restaurant's revenue on sentiment, robust to outliers such as bulk orders."""
    keys = ["restaurant_id"]
    return correlation.fit_robust_trend(
        Dataset(spark, data_dir).daily(keys), keys
    ).drop("converged")


def adjusted_sales_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of sentiment and promotion on units.

    Controls for restaurant, item and month fixed effects.
    """
    return estimate_adjusted_effects(Dataset(spark, data_dir).enriched())
