"""Build the batch analysis reports from the statistical tests and the unit sales forecast."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from menumood.operators.backtest import compute_holdout_errors, fit_training_models
from menumood.operators.comparison import merge_moments, moment_agg_exprs, one_way_anova
from menumood.operators.correlation import (
    summarize_sentiment_tests,
    run_sentiment_tests,
)
from menumood.operators.enrichment import compute_daily_metrics
from menumood.operators.forecast import DEFAULT_HORIZON, with_forecast_summary
from menumood.operators.grouping import aggregate_by, sums
from menumood.operators.seasonality import (
    get_best_month,
    summarize_daily_units,
    compute_month_means,
)
from menumood.operators.series import pack_series
from menumood.workspace import checkpoint


def aggregate_by_day_and_type(enriched: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate totals and moments of units by date and restaurant type, the only input the analysis needs."""
    return aggregate_by(
        enriched,
        ["date", "restaurant_type"],
        "count(*) AS records",
        "max(sentiment) AS sentiment",
        *sums("sales", "quantity_sold"),
        *moment_agg_exprs("quantity_sold"),
        *extra_aggs,
    )


class AnalysisResults(NamedTuple):
    """The four single-row DataFrames used to build the report and verdicts."""

    daily_units: DataFrame
    correlations: DataFrame
    anova: DataFrame
    unit_model: DataFrame


def compute_analysis_results(daily_by_type: DataFrame) -> AnalysisResults:
    """Compute summary statistics, tests and the unit model from ``aggregate_by_day_and_type`` output."""
    daily = compute_daily_metrics(daily_by_type)
    return AnalysisResults(
        summarize_daily_units(daily),
        summarize_sentiment_tests(run_sentiment_tests(daily)),
        one_way_anova(
            merge_moments(daily_by_type, ["restaurant_type"]), (), "restaurant_type"
        ),
        fit_training_models(pack_series(daily, (), "quantity_sold")),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _unpivot_section(
    df: DataFrame, section: str, value_column: str, *metrics: str
) -> DataFrame:
    map_entries = ", ".join(f"'{metric}', {metric}" for metric in metrics)
    return df.selectExpr(
        f"'{section}' AS section",
        f"explode(map({map_entries})) AS (metric, {value_column})",
    )


def build_report(
    results: AnalysisResults, run_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row per metric, with test results in ``value`` and model output in ``estimate``.

    The forecast section starts after the last training day and is omitted if no model was fitted.
    Optional ``run_counts`` from the run that produced the enriched table form a separate section.
    """
    _, correlations, anova, model = results
    fitted = model.filter("status = 'fitted'")
    forecast_rows = fitted.selectExpr(
        "*", f"explode(sequence(1, {DEFAULT_HORIZON})) AS step"
    ).selectExpr(
        "'forecast' AS section",
        "concat('day_', step) AS metric",
        "date_add(origin, step) AS date",
        "forecast[step - 1] AS estimate",
    )
    run_sections = []
    if run_counts:
        counts_df = anova.sparkSession.range(1).selectExpr(
            *(f"{n:d}D AS {k}" for k, n in run_counts.items())
        )
        run_sections.append(_unpivot_section(counts_df, "run", "value", *run_counts))
    return _union_by_name(
        *run_sections,
        _unpivot_section(
            correlations,
            "correlation",
            "value",
            "r_units",
            "p_units",
            "r_sales",
            "p_sales",
        ),
        _unpivot_section(anova, "anova", "value", "f", "p_value"),
        _unpivot_section(
            compute_holdout_errors(fitted),
            "forecast",
            "estimate",
            "mae",
            "rmse",
            "mape",
        ),
        forecast_rows,
    ).selectExpr("section", "metric", "date", "value", "estimate")


def build_verdicts(results: AnalysisResults) -> DataFrame:
    """Return one row summarizing sentiment correlation, restaurant type differences and the demand trend."""
    daily_units, correlations, anova, model = results
    verdicts = _union_by_name(
        correlations.selectExpr(
            "related", "related AND r_units > 0 AS sentiment_helps"
        ),
        anova.selectExpr("significant AS types_differ", "best_level AS best_type"),
        daily_units.selectExpr("mean_units AS observed_mean"),
        with_forecast_summary(model).selectExpr("forecast_mean", "trend"),
    )
    return aggregate_by(
        verdicts, (), *(f"max({name}) AS {name}" for name in verdicts.columns)
    )


def build_scorecards(enriched: DataFrame, key: str) -> DataFrame:
    """Compute trend, correlation and seasonality metrics for each value of the ``key`` column."""
    daily = checkpoint(
        compute_daily_metrics(enriched, [key], "count(quantity_sold) AS quantities")
    )
    best_months = get_best_month(
        compute_month_means(daily, [key], "sum(quantities)"), [key]
    )
    return (
        summarize_daily_units(daily, [key])
        .join(summarize_sentiment_tests(run_sentiment_tests(daily, [key]), [key]), key)
        .join(best_months.selectExpr(key, "month AS best_month"), key)
        .selectExpr(
            key,
            *("days", "mean_units", "std_units", "peak_date", "trough_date"),
            *("r_units", "p_units", "r_sales", "p_sales", "related"),
            "best_month",
        )
    )
