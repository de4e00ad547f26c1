"""Dashboard jobs that precompute and store the front end's tables for every saved selection."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menumood.functions.sql import quoted
from menumood.jobs.results import write_results
from menumood.operators import (
    comparison,
    correlation,
    forecast,
    panels,
    performance,
    seasonality,
)
from menumood.operators.cleaning import with_calendar_columns
from menumood.operators.enrichment import compute_daily_metrics, compute_daily_totals
from menumood.operators.grouping import (
    aggregate_by,
    aggregate_grouping_sets,
    sums,
    totals,
)
from menumood.operators.panels import SELECTION_KEYS
from menumood.operators.performance import TOTAL_COLUMNS, TOTAL_AGG_EXPRS
from menumood.operators.quantiles import (
    DAILY_NUMERIC_COLUMNS,
    double_array_expr,
    describe_unpivoted,
    unpivot_numeric_columns,
    get_numeric_columns,
)
from menumood.operators.selections import (
    FILTER_COLUMNS,
    MATCHED_COLUMNS,
    SelectionIndex,
    to_equivalence_classes,
    filter_options,
    pad_with_all_selections,
    index_selections,
    match_selections,
    mask_unreferenced_restaurants,
    aggregate_equivalence_classes,
    with_period,
)
from menumood.operators.series import pack_series
from menumood.schemas import FACTORS, SALE_FIELDS, require_columns
from menumood.session import with_settings
from menumood.sources.enriched import materialize_if_csv, read_enriched
from menumood.sources.tables import write_table
from menumood.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (*SALE_FIELDS, "sales", "sentiment", "num_posts")
MAX_LOGGED_SELECTIONS = 100
# Maximum concurrent file writers per task. Beyond this, Spark sorts the remaining rows first.
MAX_OPEN_EXTRACTS = 64
# Each open writer buffers a row group in memory, so keep row groups small.
EXTRACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 * 2**20,
    "partitionOverwriteMode": "static",
}

_SOCIAL_AGG_EXPRS = ("max(sentiment) AS sentiment", "max(num_posts) AS num_posts")


class _Aggregates(NamedTuple):
    """Unfiltered daily aggregates, and per-selection aggregates by day, factor and menu item."""

    unfiltered: DataFrame
    days: DataFrame
    factors: DataFrame
    items: DataFrame


def _read_for_dashboard(
    spark: SparkSession, enriched_path: str, file_format: str
) -> DataFrame:
    enriched = read_enriched(spark, enriched_path, file_format)
    require_columns(enriched, REQUIRED_COLUMNS)
    return enriched


def _compute_aggregates(enriched: DataFrame, index: SelectionIndex) -> _Aggregates:
    """Aggregate in one scan, then match to selections at the coarsest grain each panel allows."""
    records = mask_unreferenced_restaurants(enriched.select(*REQUIRED_COLUMNS), index)
    period_keys = [*FILTER_COLUMNS, "period"]
    cells = checkpoint(
        aggregate_grouping_sets(
            with_period(records, index),
            [
                [*FILTER_COLUMNS, "date", "weather_condition"],
                [*FILTER_COLUMNS, "_ranges", "menu_item_name"],
            ],
            "min(period) AS period",
            *TOTAL_AGG_EXPRS,
            *_SOCIAL_AGG_EXPRS,
            *comparison.moment_agg_exprs("sales"),
        )
    )
    daily = cells.filter("date IS NOT NULL")
    sum_exprs = sums(*TOTAL_COLUMNS)
    parts = {
        "days": aggregate_by(daily, MATCHED_COLUMNS, *sum_exprs, *_SOCIAL_AGG_EXPRS),
        "factors": comparison.merge_moments(
            daily, [*period_keys, "weather_condition"], *sum_exprs
        ),
        "items": cells.filter("date IS NULL"),
    }
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (part.withColumn("part", F.lit(name)) for name, part in parts.items()),
    )
    matched = match_selections(
        unioned.withColumn("date", F.coalesce("date", "period")), index
    )
    days, factors, items = (matched.filter(f"part = '{name}'") for name in parts)
    per_selection = (
        aggregate_by(
            days,
            [*SELECTION_KEYS, "date", "restaurant_type"],
            *sum_exprs,
            *_SOCIAL_AGG_EXPRS,
        ),
        comparison.merge_moments(factors, [*SELECTION_KEYS, *FACTORS], *sum_exprs),
        aggregate_by(items, [*SELECTION_KEYS, "menu_item_name"], *sum_exprs),
    )
    checkpointed = run_concurrently(
        cells.sparkSession, *(partial(checkpoint, df) for df in per_selection)
    )
    return _Aggregates(daily, *checkpointed)


def _value_count_columns(enriched: DataFrame) -> list[str]:
    return get_numeric_columns(enriched.drop(*DAILY_NUMERIC_COLUMNS))


def _count_values(enriched: DataFrame, index: SelectionIndex) -> DataFrame:
    """Compute value counts for each column in ``_value_count_columns`` in a single scan.

    The first column is the restaurant ID; its counts also keep the exact ID as ``_id``.
    """
    numbers_expr = (
        f"{double_array_expr(enriched, _value_count_columns(enriched))} AS numbers"
    )
    records = enriched.selectExpr(
        *MATCHED_COLUMNS, "restaurant_id AS _id", numbers_expr
    )
    exploded = to_equivalence_classes(records, index).selectExpr(
        "*", "posexplode(numbers) AS (position, value)"
    )
    keys = ["IF(position = 0, _id, NULL) AS _id", "position", "value"]
    return checkpoint(
        aggregate_equivalence_classes(exploded, keys, "count(*) AS weight")
    )


def _build_filter_options(counts: DataFrame, daily: DataFrame) -> DataFrame:
    """Build filter options: restaurant IDs from ``counts``, types and meals from ``daily``."""
    ids = counts.selectExpr("_id AS restaurant_id")
    labels = daily.drop("restaurant_id")
    return filter_options(ids.unionByName(labels, allowMissingColumns=True))


def _build_numeric_summary(
    count_columns: list[str],
    matched_counts: DataFrame,
    aggregates: _Aggregates,
    selections: DataFrame,
) -> DataFrame:
    """Compute ``describe`` statistics per selection from the value counts and the aggregates."""
    columns = [*count_columns, *DAILY_NUMERIC_COLUMNS]
    unpivoted = [
        unpivot_numeric_columns(
            df, DAILY_NUMERIC_COLUMNS, SELECTION_KEYS, "records"
        ).withColumn("position", F.col("position") + len(count_columns))
        for df in (aggregates.days, aggregates.factors)
    ]
    matched_counts = matched_counts.select(unpivoted[0].columns)
    placeholders = unpivot_numeric_columns(
        selections.select(*SELECTION_KEYS), columns, SELECTION_KEYS, "0"
    )
    return describe_unpivoted(
        reduce(DataFrame.union, [matched_counts, *unpivoted, placeholders]),
        columns,
        SELECTION_KEYS,
    )


def run_dashboard(
    spark: SparkSession,
    enriched_path: str,
    selections: DataFrame,
    output: str,
    file_format: str = "parquet",
    horizon: int = forecast.DEFAULT_HORIZON,
) -> dict[str, DataFrame]:
    """Compute the dashboard tables from the enriched table and overwrite them under ``output``.

    The records are scanned twice, regardless of the number of ``selections``. A failed forecast or
    statistical test is marked as failed without affecting other panels. Returns the stored tables.
    """
    forecast.validate_horizon(horizon)
    enriched = materialize_if_csv(
        _read_for_dashboard(spark, enriched_path, file_format), file_format
    )
    index = index_selections(selections)

    def count_and_match() -> tuple[DataFrame, DataFrame]:
        counts = _count_values(enriched, index)
        matched_counts = match_selections(counts, index)
        group_keys = [*SELECTION_KEYS, "position", "value"]
        # This is the most expensive step after the scans, so run it without waiting for the panels.
        return counts, checkpoint(
            aggregate_by(matched_counts, group_keys, *sums("weight"))
        )

    aggregates, (counts, matched_counts) = run_concurrently(
        spark, lambda: _compute_aggregates(enriched, index), count_and_match
    )
    unfiltered, days, factors, items = aggregates
    level_moments = comparison.compute_level_moments(factors, SELECTION_KEYS)
    count_columns = _value_count_columns(enriched)
    daily = compute_daily_metrics(days, SELECTION_KEYS).drop("records")
    anova_input = comparison.fill_missing_factors(
        level_moments, selections.select(*SELECTION_KEYS)
    )
    sentiment_tests = correlation.run_sentiment_tests(
        pad_with_all_selections(daily, selections), SELECTION_KEYS
    )
    revenue = pack_series(compute_daily_totals(unfiltered), (), "sales")
    model = forecast.fit_forecast_models(revenue, (), horizon)
    tables = {
        "panels": lambda: panels.build_breakdown_panels(
            days, factors, items, SELECTION_KEYS
        ),
        "kpis": lambda: performance.compute_kpis_from_totals(
            pad_with_all_selections(items, selections), SELECTION_KEYS
        ),
        "weekday_by_type": lambda: seasonality.compute_weekday_type_revenue(
            days, SELECTION_KEYS
        ),
        "anova": comparison.factor_anova(anova_input, SELECTION_KEYS),
        "group_stats": lambda: comparison.compute_factor_stats(
            level_moments, SELECTION_KEYS
        ),
        "daily": daily,
        "sentiment": correlation.summarize_sentiment_tests(
            sentiment_tests, SELECTION_KEYS
        ),
        "numeric_summary": lambda: _build_numeric_summary(
            count_columns, matched_counts, aggregates, selections
        ),
        "filter_options": lambda: _build_filter_options(counts, unfiltered),
        "revenue_forecast": forecast.combine_history_and_forecast(model, "sales"),
    }
    return write_results(
        spark, output, tables, optional=["anova", "sentiment", "revenue_forecast"]
    )


def run_highlights(
    spark: SparkSession,
    enriched_path: str,
    selections: DataFrame,
    output: str,
    file_format: str = "parquet",
    horizon: int = forecast.DEFAULT_HORIZON,
) -> dict[str, DataFrame]:
    """Overwrite the dashboard's supplementary tables, in the same ``output`` as its panels.

    Writes ``highlights`` (with the date range of all records) and ``box_plots`` per selection,
    and ``forecast_figures`` for total revenue. A failed box plot or forecast is marked as failed
    without affecting the other tables. Returns the stored tables.
    """
    forecast.validate_horizon(horizon)
    enriched = materialize_if_csv(
        _read_for_dashboard(spark, enriched_path, file_format).select(
            *REQUIRED_COLUMNS
        ),
        file_format,
    )
    index = index_selections(selections)
    masked = mask_unreferenced_restaurants(enriched, index)
    cells, date_range = checkpoint_with_metrics(
        aggregate_by(masked, MATCHED_COLUMNS, "count(*) AS records", *sums("sales")),
        "min(date) AS min_date",
        "max(date) AS max_date",
    )

    def build_highlights() -> DataFrame:
        matched = match_selections(cells, index)
        group_keys = [*SELECTION_KEYS, "date", "restaurant_type"]
        daily_by_type = checkpoint(
            aggregate_by(matched, group_keys, *sums("records", "sales"))
        )
        date_bounds = [
            F.lit(day).cast("date").alias(name) for name, day in date_range.items()
        ]
        return panels.highlights(daily_by_type, selections).select("*", *date_bounds)

    revenue = pack_series(totals(cells, ["date"], "sales"), (), "sales")
    forecast_summary = forecast.with_forecast_summary(
        forecast.fit_forecast_models(revenue, (), horizon)
    )
    metric_columns = [
        "forecast_mean",
        "forecast_max",
        "forecast_min",
        "aic",
        "bic",
        "converged",
    ]
    tables = {
        "highlights": build_highlights,
        "box_plots": lambda: panels.compute_selection_box_stats(enriched, selections),
        "forecast_figures": forecast_summary.select("status", *metric_columns),
    }
    return write_results(
        spark, output, tables, optional=["box_plots", "forecast_figures"]
    )


def run_export(
    spark: SparkSession,
    enriched_path: str,
    selections: DataFrame,
    output: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Overwrite the extracts under ``output``: each selection's enriched rows and calendar columns.

    A single selection can be read from the partition ``rows/filter_id=N``. The ``counts`` table has
    the number of ``records`` per selection, including empty selections. Returns both tables.
    """
    export_session = with_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_EXTRACTS}
    )
    enriched = with_calendar_columns(
        _read_for_dashboard(export_session, enriched_path, file_format)
    ).drop(*SELECTION_KEYS)
    matched = match_selections(enriched, selections)
    path = f"{output}/rows"
    matched.write.partitionBy(*SELECTION_KEYS).options(**EXTRACT_WRITE_OPTIONS).parquet(
        path, mode="overwrite"
    )
    rows = spark.read.schema(matched.schema).parquet(path)
    padded = pad_with_all_selections(
        rows.selectExpr(*SELECTION_KEYS, "1 AS records"), selections
    )
    counts = write_table(totals(padded, SELECTION_KEYS, "records"), f"{output}/counts")
    log.info(
        "Records per selection: %s",
        dict(counts.orderBy(*SELECTION_KEYS).take(MAX_LOGGED_SELECTIONS)),
    )
    return {
        "rows": rows.selectExpr(*SELECTION_KEYS, *map(quoted, enriched.columns)),
        "counts": counts,
    }
