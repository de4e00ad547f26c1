"""Queries for data quality audits and profiling."""

from pyspark.sql import DataFrame, SparkSession

from menumood.jobs.ingestion import quarantine_undated
from menumood.operators import quality, quantiles
from menumood.operators.cleaning import filter_valid_dates
from menumood.plans.dataset import Dataset, published
from menumood.sources.raw_csv import REQUIRED_COLUMNS, find_missing_columns
from menumood.workspace import new_scratch_path


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input CSV files that are missing a column required for enrichment or analysis."""
    dataset = Dataset(spark, data_dir)

    def check_headers(source: str, table_name: str) -> DataFrame:
        missing = find_missing_columns(
            dataset.table(table_name), REQUIRED_COLUMNS[source]
        )
        return missing.selectExpr(f"'{source}' AS source", "*")

    return check_headers("sales", "sales_csv_files").union(
        check_headers("posts", "post_csv_files")
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and log the null cells in the enriched table."""
    return quality.validate(Dataset(spark, data_dir).enriched())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each column of the enriched table that contains nulls."""
    return quality.profile_nulls(Dataset(spark, data_dir).enriched())


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of both input tables and the enriched table."""
    dataset = Dataset(spark, data_dir)
    return (
        quality.profile_dataset(dataset.table("menu_sales"), "menu_sales")
        .union(quality.profile_dataset(dataset.table("social_posts"), "social_posts"))
        .union(quality.profile_dataset(dataset.enriched(), "enriched"))
    )


def enriched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five enriched rows, ordered by all columns."""
    return published(quality.preview_rows(Dataset(spark, data_dir).enriched()))


def describe_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles per numeric enriched column."""
    return quantiles.describe_enriched(Dataset(spark, data_dir).enriched())


def undated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sales and posts without a parseable date, and return an audit summary."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.as_delivered("menu_sales")
    posts = dataset.as_delivered("social_posts")
    return published(
        quarantine_undated(sales, posts, new_scratch_path(spark, "quarantine"))
    )


def repeated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue from duplicate records per restaurant."""
    return published(
        quality.summarize_duplicate_sales(Dataset(spark, data_dir).sales())
    )


def day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar day has sales, posts, both or neither."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_day_coverage(
        dataset.sales(), filter_valid_dates(dataset.table("social_posts"))
    )


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving sales and posts change each day's revenue and sentiment."""
    dataset = Dataset(spark, data_dir)
    return published(
        quality.compute_late_data_restatement(dataset.sales(), dataset.scored_posts())
    )
