"""Queries for the dashboard's filters, evaluated for all saved selections at once."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from menumood.jobs.dashboard import (
    SELECTION_KEYS,
    run_dashboard,
    run_export,
    run_highlights,
)
from menumood.jobs.kpis import run_trailing_kpis, write_summary
from menumood.operators import (
    comparison,
    correlation,
    kpi_summary,
    panels,
    performance,
    selections,
)
from menumood.operators.enrichment import join_daily_sentiment
from menumood.operators.grouping import sums, totals
from menumood.operators.selections import Selection, pad_with_all_selections
from menumood.plans.dataset import Dataset, published
from menumood.schemas import FACTORS, MEASURES
from menumood.workspace import new_scratch_path

PROMOTED_DINNERS = Selection(
    start_date=datetime.date(2024, 1, 1),
    end_date=datetime.date(2025, 3, 31),
    restaurant_id="7",
    restaurant_type="Cantina",
    meal_type="Dinner",
    has_promotion=True,
)


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table, run the full dashboard on it and return the breakdown panels."""
    dataset = Dataset(spark, data_dir)
    selections_df = dataset.table("dashboard_filters")
    output_dir = new_scratch_path(spark, "dashboard")
    return published(
        run_dashboard(spark, dataset.store_enriched(), selections_df, output_dir)[
            "panels"
        ]
    )


def dashboard_highlights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write highlights, box plots and forecast metrics, and return each selection's highlights."""
    dataset = Dataset(spark, data_dir)
    selections_df = dataset.table("dashboard_filters")
    output_dir = new_scratch_path(spark, "dashboard")
    return published(
        run_highlights(spark, dataset.store_enriched(), selections_df, output_dir)[
            "highlights"
        ]
    )


def selection_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the enriched rows that match each saved selection."""
    dataset = Dataset(spark, data_dir)
    selections_df = dataset.table("dashboard_filters")
    output_dir = new_scratch_path(spark, "export")
    return published(
        run_export(spark, dataset.store_enriched(), selections_df, output_dir)["rows"]
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the restaurant, type and meal filters, in display order."""
    return selections.filter_options(Dataset(spark, data_dir).sales())


def filtered_view(
    spark: SparkSession, data_dir: str, selection: Selection = PROMOTED_DINNERS
) -> DataFrame:
    """Return the enriched rows that match a single selection."""
    enriched_df = Dataset(spark, data_dir).enriched().drop("received_at")
    return published(selections.filtered_view(enriched_df, selection))


def filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved selection."""
    dataset = Dataset(spark, data_dir)
    return published(
        panels.selection_kpis(dataset.enriched(), dataset.table("dashboard_filters"))
    )


def summary_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved selection from a materialized summary with item bitmaps."""
    dataset = Dataset(spark, data_dir)
    summary_df = write_summary(dataset.enriched(), new_scratch_path(spark, "kpis"))
    return published(
        kpi_summary.compute_selection_kpis(
            summary_df, dataset.table("dashboard_filters")
        )
    )


def trailing_kpis_job(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = kpi_summary.DEFAULT_WINDOWS,
) -> DataFrame:
    """Write the summary table and the trailing KPIs derived from it (7 and 30 days by default)."""
    output_dir = new_scratch_path(spark, "kpis")
    write_summary(Dataset(spark, data_dir).enriched(), output_dir)
    return published(run_trailing_kpis(spark, output_dir, windows))


def filter_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sentiment with units and revenue for each saved selection.

    The result also includes an interpretation of the correlations and the revenue trend line.
    """
    dataset = Dataset(spark, data_dir)
    sums_df = dataset.selected_sums((), *sums(*MEASURES))
    daily_df = join_daily_sentiment(
        totals(sums_df, [*SELECTION_KEYS, "date"], *MEASURES), dataset.social()
    )
    padded_df = pad_with_all_selections(daily_df, dataset.table("dashboard_filters"))
    summary_df = correlation.summarize_sentiment_tests(
        correlation.run_sentiment_tests(padded_df, SELECTION_KEYS), SELECTION_KEYS
    )
    return summary_df.drop("p_sales", "p_units", "related")


def filter_revenue_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA of revenue per record on each factor, for each saved selection."""
    dataset = Dataset(spark, data_dir)
    moments_df = dataset.selected_sums(
        ["weather_condition"], *comparison.moment_agg_exprs("sales")
    )
    level_moments_df = comparison.compute_level_moments(
        comparison.merge_moments(moments_df, [*SELECTION_KEYS, *FACTORS]),
        SELECTION_KEYS,
    )
    padded_df = comparison.fill_missing_factors(
        level_moments_df, dataset.table("dashboard_filters").select(*SELECTION_KEYS)
    )
    return comparison.factor_anova(padded_df, SELECTION_KEYS)


def filter_revenue_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of revenue per record by factor, for each saved selection."""
    dataset = Dataset(spark, data_dir)
    return panels.compute_selection_box_stats(
        dataset.sales(), dataset.table("dashboard_filters")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs for every combination of the type, meal and promotion filters."""
    return published(
        performance.build_monthly_kpi_cube(Dataset(spark, data_dir).enriched())
    )
