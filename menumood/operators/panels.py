"""Dashboard metrics for all saved selections.

Records are pre-aggregated before the join with selections, so raw records are never duplicated per selection.
"""

from functools import reduce

from pyspark.sql import DataFrame

from menumood.functions.dates import iso_weekday, weekday_name
from menumood.operators import seasonality
from menumood.operators.grouping import (
    Keys,
    unpivot_factors,
    drop_null_keys,
    aggregate_by,
    totals,
)
from menumood.operators.performance import (
    TOTAL_COLUMNS,
    TOTAL_AGG_EXPRS,
    top_k_by_units,
    compute_kpis_from_totals,
    type_revenue_extremes,
)
from menumood.operators.quantiles import compute_box_stats, compress_value_counts
from menumood.operators.selections import (
    MATCHED_COLUMNS,
    to_equivalence_classes,
    pad_with_all_selections,
    index_selections,
    match_selections,
    coarsen_match_keys,
    aggregate_equivalence_classes,
)
from menumood.schemas import FACTORS

SELECTION_KEYS = ("filter_id",)


def selection_kpis(enriched: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute ``performance.kpis`` for every selection, including those with no matches."""
    index = index_selections(selections)
    item_totals = aggregate_equivalence_classes(
        to_equivalence_classes(enriched, index), ["menu_item_name"], *TOTAL_AGG_EXPRS
    )
    matched = match_selections(item_totals, index)
    return compute_kpis_from_totals(
        pad_with_all_selections(matched, selections), SELECTION_KEYS
    )


def compute_selection_box_stats(sales: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of revenue per selection, ``factor`` and ``level``."""
    cell_keys = [*MATCHED_COLUMNS, "weather_condition"]
    group_keys = [*SELECTION_KEYS, "factor", "level"]
    index = index_selections(selections)

    def expand_to_groups(df: DataFrame) -> DataFrame:
        matched = match_selections(df, index)
        return drop_null_keys(
            unpivot_factors(matched, FACTORS, matched.columns), "level"
        )

    valid_sales = coarsen_match_keys(drop_null_keys(sales, "sales"), index)
    value_counts = aggregate_by(
        valid_sales, [*cell_keys, "sales AS value"], "count(*) AS weight"
    )
    return compute_box_stats(
        compress_value_counts(value_counts, cell_keys, expand_to_groups, group_keys),
        group_keys,
    )


def highlights(daily_by_type: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's best and worst restaurant type and weekday, and the best combination of the two.

    ``daily_by_type`` holds ``records`` and ``sales`` per selection, date and restaurant type.
    """
    weekday_spread = seasonality.compute_weekday_spread(
        seasonality.compute_weekday_totals(daily_by_type, SELECTION_KEYS),
        SELECTION_KEYS,
    )
    best_combination = seasonality.best_weekday_type(daily_by_type, SELECTION_KEYS)
    dfs = [
        totals(
            pad_with_all_selections(daily_by_type, selections),
            SELECTION_KEYS,
            "records",
        ),
        type_revenue_extremes(daily_by_type, SELECTION_KEYS),
        weekday_spread.drop("best_sales", "worst_sales"),
        best_combination.toDF(*SELECTION_KEYS, "top_type", "top_day", "top_sales"),
    ]
    return reduce(
        lambda left, right: left.join(right, list(SELECTION_KEYS), "left"), dfs
    )


def build_breakdown_panels(
    daily_totals: DataFrame,
    factor_totals: DataFrame,
    item_totals: DataFrame,
    keys: Keys = (),
) -> DataFrame:
    """Compute record count, revenue, units and mean sentiment per ``panel`` and ``label``.

    The three inputs aggregate the same records by date, by all ``FACTORS`` and by menu item,
    respectively. Null labels are dropped.
    """
    calendar_totals = daily_totals.selectExpr(
        "*",
        "'all' AS total",
        f"{weekday_name(iso_weekday('date'))} AS weekday",
        "date_format(date, 'yyyy-MM') AS month",
    )
    top_items = top_k_by_units(item_totals, keys).withColumnRenamed(
        "menu_item_name", "top_item"
    )
    keep_columns = [*keys, *TOTAL_COLUMNS]
    unpivoted = [
        unpivot_factors(calendar_totals, ["total", "weekday", "month"], keep_columns),
        unpivot_factors(factor_totals, FACTORS, keep_columns),
        unpivot_factors(top_items, ["top_item"], keep_columns),
    ]
    return totals(
        reduce(DataFrame.union, unpivoted), [*keys, "factor", "level"], *TOTAL_COLUMNS
    ).selectExpr(
        *keys,
        "factor AS panel",
        "level AS label",
        "records",
        "sales",
        "quantity_sold",
        "sentiment_total / records AS sentiment",
    )
