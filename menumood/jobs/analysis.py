"""Analysis jobs: trend, correlation, restaurant type comparison, seasonality and unit forecast."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from menumood.functions.numbers import total
from menumood.functions.sql import literal
from menumood.jobs.results import write_results
from menumood.operators import (
    comparison,
    correlation,
    findings,
    quality,
    quantiles,
    seasonality,
)
from menumood.operators.enrichment import compute_daily_metrics
from menumood.operators.grouping import totals
from menumood.schemas import require_columns
from menumood.sources.enriched import materialize_if_csv, read_enriched
from menumood.sources.tables import write_table
from menumood.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

SERIES_COLUMNS = ("date", "quantity_sold", "sales", "sentiment")


def _read_for_analysis(
    spark: SparkSession, enriched_path: str, file_format: str
) -> DataFrame:
    enriched = read_enriched(spark, enriched_path, file_format)
    require_columns(enriched, [*SERIES_COLUMNS, "restaurant_type"])
    return enriched


def run_analysis(
    spark: SparkSession,
    enriched_path: str,
    output: str,
    file_format: str = "parquet",
    run: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Analyse the enriched table and overwrite the result tables under ``output``.

    Records are aggregated once by day and restaurant type, and all results are derived from that
    aggregate. If the forecast fails, the report is written without it. The enrichment counts in
    ``run`` are added to the report. Returns the written tables.
    """
    enriched = _read_for_analysis(spark, enriched_path, file_format)
    null_count_exprs = ", ".join(
        total(f"missing[{literal(name)}]") for name in enriched.columns
    )
    day_type_agg, metrics = checkpoint_with_metrics(
        findings.aggregate_by_day_and_type(
            enriched, f"{quality.null_counts_expr(enriched)} AS missing"
        ),
        f"{total('records')} AS rows",
        "min(date) AS first",
        "max(date) AS last",
        f"array({null_count_exprs}) AS missing",
    )
    null_counts = {
        name: count
        for name, count in zip(enriched.columns, metrics["missing"])
        if count
    }
    log.info("Analysing %(rows)d rows from %(first)s to %(last)s", metrics)
    log.log(
        logging.WARNING if null_counts else logging.INFO,
        "Nulls per column: %s",
        null_counts or "none",
    )

    daily_metrics = compute_daily_metrics(day_type_agg).drop("records")
    type_moments = comparison.merge_moments(day_type_agg, ["restaurant_type"])
    month_means = seasonality.compute_month_means(
        day_type_agg, ["restaurant_type"], "sum(n)"
    )
    detail_tables = {
        "daily_trend": daily_metrics,
        "type_ranking": comparison.rank_types_by_mean_units(type_moments),
        "month_by_type": seasonality.pivot_by_month(month_means, ["restaurant_type"]),
        "best_months": seasonality.get_best_month_per_type(month_means),
        **findings.compute_analysis_results(day_type_agg)._asdict(),
    }
    written_tables = write_results(
        spark, output, detail_tables, optional=["unit_model"]
    )

    results = findings.AnalysisResults(
        *(written_tables[name] for name in findings.AnalysisResults._fields)
    )
    report = findings.build_report(results, run)
    verdicts = findings.build_verdicts(results)
    written_tables |= write_results(
        spark, output, {"report": report, "verdicts": verdicts}
    )
    log.info("Verdicts: %s", written_tables["verdicts"].first().asDict())
    return written_tables


def run_figures(
    spark: SparkSession, enriched_path: str, output: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Overwrite the chart data tables under ``output`` and return them.

    The tables hold summary statistics per restaurant type, box plot statistics of units sold per
    type along with the global mean, and the sentiment trend lines with their bands.
    """
    enriched = _read_for_analysis(spark, enriched_path, file_format)
    keys = ["restaurant_type"]
    enriched = materialize_if_csv(enriched.select(*SERIES_COLUMNS, *keys), file_format)
    day_type_agg = checkpoint(findings.aggregate_by_day_and_type(enriched))
    type_moments = comparison.merge_moments(day_type_agg, keys)
    global_mean = comparison.rank_types_by_mean_units(type_moments).select(
        *keys, "global_mean"
    )
    quantity_counts = quantiles.value_counts(enriched, keys, "quantity_sold")
    tables = {
        "type_stats": comparison.format_type_unit_stats(
            type_moments.join(totals(day_type_agg, keys, "sales"), keys)
        ),
        "type_box": lambda: quantiles.compute_box_stats(quantity_counts, keys).join(
            global_mean, keys
        ),
        "trend_band": correlation.compute_trend_band(
            compute_daily_metrics(day_type_agg)
        ),
    }
    return write_results(spark, output, tables)


def run_restaurant_analysis(enriched: DataFrame, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with one scorecard per restaurant, and return it."""
    require_columns(enriched, [*SERIES_COLUMNS, "restaurant_id"])
    return write_table(findings.build_scorecards(enriched, "restaurant_id"), output)
