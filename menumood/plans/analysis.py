"""Queries that run the batch analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from menumood.jobs.analysis import run_analysis, run_figures, run_restaurant_analysis
from menumood.jobs.confirmation import run_confirmation
from menumood.operators import findings
from menumood.plans.dataset import Dataset
from menumood.workspace import checkpoint, new_scratch_path


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table, run the full analysis on it and return the saved report."""
    enriched_path = Dataset(spark, data_dir).store_enriched()
    return run_analysis(spark, enriched_path, new_scratch_path(spark, "analysis"))[
        "report"
    ]


def analysis_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write type statistics, unit box plots and trend bands, and return them in long format."""
    enriched_path = Dataset(spark, data_dir).store_enriched()
    unpivoted_dfs = []
    for figure, figure_df in run_figures(
        spark, enriched_path, new_scratch_path(spark, "analysis")
    ).items():
        label_col, *metric_cols = figure_df.drop("date").columns
        map_entries = ", ".join(
            f"'{metric}', double({metric})" for metric in metric_cols
        )
        unpivoted_dfs.append(
            figure_df.selectExpr(
                f"'{figure}' AS figure",
                f"{label_col} AS label",
                "date" if "date" in figure_df.columns else "date(NULL) AS date",
                f"explode(map({map_entries})) AS (metric, value)",
            )
        )
    return reduce(DataFrame.union, unpivoted_dfs)


def analysis_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conclusions on sentiment correlation, restaurant type differences and demand trend."""
    daily_by_type_df = checkpoint(
        findings.aggregate_by_day_and_type(Dataset(spark, data_dir).enriched())
    )
    return findings.build_verdicts(findings.compute_analysis_results(daily_by_type_df))


def restaurant_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a trend, correlation and seasonality scorecard for each restaurant."""
    enriched_df = Dataset(spark, data_dir).enriched_as_delivered()
    return run_restaurant_analysis(enriched_df, new_scratch_path(spark, "scorecards"))


def confirmed_findings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-item and per-restaurant tests, corrected for multiple testing."""
    enriched_df = Dataset(spark, data_dir).enriched()
    return run_confirmation(enriched_df, new_scratch_path(spark, "findings"))["tests"]
