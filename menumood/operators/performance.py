"""KPIs, best sellers and revenue by restaurant type, meal, promotion and weather."""

from pyspark.sql import DataFrame

from menumood.functions.dates import month_start
from menumood.functions.labels import promotion_label
from menumood.functions.numbers import total
from menumood.functions.sql import over
from menumood.operators.grouping import (
    Keys,
    drop_null_keys,
    with_rank,
    aggregate_by,
    sums,
    totals,
    with_subtotal_group,
)

# These measures are all additive, so they can be rolled up to any coarser grouping.
TOTAL_COLUMNS = ("records", "sales", "quantity_sold", "sentiment_total")
TOTAL_AGG_EXPRS = (
    "count(*) AS records",
    *sums("sales", "quantity_sold"),
    "sum(sentiment) AS sentiment_total",
)


def aggregate_totals(enriched: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate enriched rows into ``TOTAL_COLUMNS`` per combination of ``keys``, including null keys."""
    return aggregate_by(enriched, keys, *TOTAL_AGG_EXPRS)


def compute_kpis_from_totals(item_totals: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute ``kpis`` from totals whose grouping keys include ``menu_item_name``."""
    return aggregate_by(
        item_totals,
        keys,
        *sums("records"),
        f"{total('sales')} AS total_sales",
        f"{total('quantity_sold')} AS total_quantity",
        "sum(sentiment_total) / sum(records) AS avg_sentiment",
        "count(DISTINCT menu_item_name) AS unique_items",
    )


def kpis(enriched: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute record count, revenue, units, mean sentiment per record and the exact distinct item count."""
    return compute_kpis_from_totals(
        aggregate_totals(enriched, [*keys, "menu_item_name"]), keys
    )


def build_monthly_kpi_cube(enriched: DataFrame) -> DataFrame:
    """Build a cube of monthly ``kpis`` over restaurant type, meal and promotion; null means "all".

    Only pre-aggregated totals, not raw records, are replicated into up to eight grouping sets.
    """
    dimensions = {
        "restaurant_type": "restaurant_type",
        "meal_type": "meal_type",
        "has_promotion": "IF(has_promotion IN (0, 1), has_promotion, NULL) AS has_promotion",
    }
    item_totals = aggregate_totals(
        enriched,
        [
            f"{month_start('date')} AS month_start",
            *dimensions.values(),
            "menu_item_name",
        ],
    )
    # Partition by month and item so the replicated rows are merged without another shuffle.
    item_totals = item_totals.repartition("month_start", "menu_item_name")
    for name in dimensions:
        item_totals = with_subtotal_group(item_totals, name)
    return compute_kpis_from_totals(item_totals, ["month_start", *dimensions])


def top_k_by_units(item_totals: DataFrame, keys: Keys = (), k: int = 10) -> DataFrame:
    """Return the top ``k`` items by units sold. Each task shuffles only its local top ``k``."""
    named_items = drop_null_keys(item_totals, "menu_item_name")
    return with_rank(named_items, keys, "quantity_sold DESC, menu_item_name").filter(
        f"rank <= {k:d}"
    )


def top_items(sales: DataFrame, keys: Keys = (), k: int = 10) -> DataFrame:
    """Return the top ``k`` menu items by units sold, net of returns. Ties are broken by name."""
    item_units = totals(sales, [*keys, "menu_item_name"], "quantity_sold")
    return top_k_by_units(item_units, keys, k).selectExpr(
        *keys, "menu_item_name", "rank", "quantity_sold"
    )


def get_monthly_top_items(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` items by ``units`` sold, excluding returns."""
    positive_sales = sales.filter("quantity_sold > 0").selectExpr(
        "*", f"{month_start('date')} AS month_start"
    )
    return top_items(positive_sales, ["month_start"], k).selectExpr(
        "month_start", "rank", "menu_item_name", "quantity_sold AS units"
    )


def rank_by_revenue(sales: DataFrame, dimension: str, keys: Keys = ()) -> DataFrame:
    """Sum revenue and units per value of the ``dimension`` column and rank by revenue."""
    group_totals = totals(sales, [*keys, dimension], "sales", "quantity_sold")
    return with_rank(group_totals, keys, f"sales DESC, {dimension}").selectExpr(
        *keys, dimension, "rank", "sales", "quantity_sold"
    )


def compute_revenue_shares(
    sales: DataFrame, dimension: str, keys: Keys = ()
) -> DataFrame:
    """Rank the values of the ``dimension`` column by revenue and add each one's share of the total."""
    share_expr = f"try_divide(double(sales), double(sum(sales) {over(keys)}))"
    return rank_by_revenue(sales, dimension, keys).selectExpr(
        *keys, dimension, "rank", "sales", f"{share_expr} AS share"
    )


def type_revenue_extremes(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return the restaurant types with the highest and lowest revenue, and the gap between them."""
    extremes = aggregate_by(
        totals(sales, [*keys, "restaurant_type"], "sales"),
        keys,
        "min_by(restaurant_type, struct(-sales, restaurant_type)) AS best_type",
        "max(sales) AS best_sales",
        "max_by(restaurant_type, struct(-sales, restaurant_type)) AS worst_type",
        "min(sales) AS worst_sales",
        "max(sales) - min(sales) AS gap",
    )
    return drop_null_keys(extremes, "best_type")


def promotion_impact(sales: DataFrame, keys: Keys = ()) -> DataFrame:
    """Sum revenue and units per promotion flag. Flags other than 0 and 1 get a null label."""
    label_expr = f"{promotion_label('has_promotion')} AS label"
    return totals(sales, [*keys, "has_promotion"], "sales", "quantity_sold").selectExpr(
        *keys, "has_promotion", label_expr, "sales", "quantity_sold"
    )


def compute_type_sentiment(daily_by_type: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute record-weighted mean sentiment and total revenue per restaurant type from its daily metrics."""
    type_metrics = aggregate_by(
        drop_null_keys(daily_by_type, "restaurant_type"),
        [*keys, "restaurant_type"],
        "sum(sentiment * records) / sum(records) AS sentiment",
        *sums("sales"),
    )
    return with_rank(
        type_metrics, keys, "round(sentiment, 12) DESC, restaurant_type"
    ).selectExpr(*keys, "restaurant_type", "rank", "sentiment", "sales")
