"""Hierarchical forecast reconciliation across restaurants, restaurant types and the total.

Each node of the hierarchy is modelled independently, so the base forecasts do not add up. Weighted
least squares (Hyndman et al., 2016) finds the smallest variance-weighted adjustments that make them
coherent. A tree needs no matrix operations: one aggregation per level bottom-up and one lookup join
per level top-down give the exact solution, regardless of how many children a node has.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.sql import literal
from menumood.operators import forecast
from menumood.operators.grouping import Keys, aggregate_by, sums
from menumood.operators.series import stretches
from menumood.operators.skew import lookup_join
from menumood.workspace import checkpoint

# A node at depth d is identified by the first d keys.
HIERARCHY = ("restaurant_type", "restaurant_id")
LEVELS = ("total", "type", "restaurant")
# A series' variance is estimated as the mean square of this many of its latest daily differences.
RECENT_CHANGES = 30

_NODE_KEYS = ("depth", *HIERARCHY)


def build_reconciled_forecasts(
    sales: DataFrame, horizon: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    """Return the ``base`` and reconciled ``forecast`` revenue per node and future ``date``.

    Each restaurant is assigned entirely to its most frequent type. Null ids and types are treated
    as regular nodes, so no revenue is dropped. A short or recently constant series falls back to
    a naive (last-value) forecast and has no coefficients.
    """
    forecast.validate_horizon(horizon)
    nodes = checkpoint(_compute_base_forecasts(build_node_series(sales), horizon))
    return reconcile(nodes, HIERARCHY).selectExpr(
        f"elt(depth + 1, {', '.join(map(literal, LEVELS))}) AS level",
        *HIERARCHY,
        "date",
        "weight",
        "base",
        "forecast",
        *forecast.get_coefficient_columns(),
    )


def build_node_series(sales: DataFrame) -> DataFrame:
    """Build each node's daily revenue as a ``values`` array on a shared calendar, so series add up.

    Days on which only other nodes have sales are zero-filled. Days with no records at all are
    forward-filled.
    """
    leaf_sales = aggregate_by(
        sales, [*HIERARCHY, "date"], "count(*) AS records", *sums("sales")
    )
    # Wrap the id in a struct to make the join key null-safe.
    leaf_sales = checkpoint(
        leaf_sales.selectExpr("*", "struct(restaurant_id) AS restaurant")
    )
    type_sort_key = "struct(-records, restaurant_type IS NULL, restaurant_type)"
    primary_types = aggregate_by(
        aggregate_by(leaf_sales, ["restaurant", "restaurant_type"], *sums("records")),
        ["restaurant"],
        f"min({type_sort_key}).restaurant_type AS restaurant_type",
    )
    sales_with_type = lookup_join(
        leaf_sales.drop("restaurant_type"), primary_types, ["restaurant"]
    )
    node_key_exprs = [
        f"IF(depth > {i}, {key}, NULL) AS {key}" for i, key in enumerate(HIERARCHY)
    ]
    daily = aggregate_by(
        sales_with_type.selectExpr(
            "*", f"explode(sequence(0, {len(HIERARCHY)})) AS depth"
        ),
        ["depth", *node_key_exprs, "date"],
        *sums("sales"),
    )
    calendar = F.broadcast(stretches(leaf_sales.select("date").distinct(), (), ()))
    packed = aggregate_by(
        daily.join(calendar, "date"),
        _NODE_KEYS,
        "min(date_sub(date, start)) AS first_date",
        "int(max(n)) AS n",
        "max(start + length) AS filled",
        "sort_array(collect_list(struct(start, length, double(sales) AS value))) AS days",
    )
    gap_days = "day.start - IF(k = 0, 0, days[k - 1].start + days[k - 1].length)"
    values_expr = f"""flatten(transform(days, (day, k) ->
        array_repeat(0D, {gap_days}) || array_repeat(day.value, day.length)))"""
    return packed.selectExpr(
        *_NODE_KEYS,
        "first_date",
        "n",
        f"{values_expr} || array_repeat(0D, n - filled) AS values",
    )


def _compute_base_forecasts(series: DataFrame, horizon: int) -> DataFrame:
    num_diffs = f"least(n - 1, {RECENT_CHANGES})"
    squared_diffs = f"""zip_with(slice(values, n - {num_diffs}, {num_diffs}),
        slice(values, n - {num_diffs} + 1, {num_diffs}), (a, b) -> (b - a) * (b - a))"""
    weight_expr = f"aggregate({squared_diffs}, 0D, (a, b) -> a + b) / greatest({num_diffs}, 1) AS weight"
    weighted = series.selectExpr("*", weight_expr)
    models = forecast.fit_models(
        weighted, _NODE_KEYS, "IF(weight > 0, n, 0)", f"{horizon:d}"
    )
    return models.selectExpr(
        "*", f"explode(sequence(1, {horizon:d})) AS step"
    ).selectExpr(
        *_NODE_KEYS,
        "date_add(first_date, n - 1 + step) AS date",
        "weight",
        "coalesce(forecast[step - 1], values[n - 1]) AS base",
        *forecast.get_coefficient_columns(),
    )


def reconcile(nodes: DataFrame, keys: Keys) -> DataFrame:
    """Add the ``forecast`` closest to ``base`` such that each parent is the sum of its children.

    ``nodes`` has one row per ``date`` and node of a tree whose leaves are all at ``depth``
    ``len(keys)``. The sum of ``(forecast - base)^2 / weight`` is minimised for each date, and a
    node with ``weight`` 0 keeps its base forecast.
    """

    def parent_key_expr(depth: int) -> str:
        return f"struct({', '.join(['date', *keys[:depth]])}) AS _family"

    # Bottom-up pass: compute each node's best estimate and its variance from its own subtree.
    leaves = nodes.filter(f"depth = {len(keys)}")
    levels = [leaves.selectExpr("*", "base AS _mean", "weight AS _variance")]
    for depth in reversed(range(len(keys))):
        child_totals = aggregate_by(
            levels[0],
            [parent_key_expr(depth)],
            "sum(_mean) AS _sum",
            "sum(_variance) AS _sum_variance",
        )
        parents = nodes.filter(f"depth = {depth}").selectExpr(
            "*", parent_key_expr(depth)
        )
        gain = "coalesce(try_divide(weight, weight + _sum_variance), 0)"
        combined = parents.join(child_totals, "_family").selectExpr(
            "* EXCEPT (_family)",
            f"base + {gain} * (_sum - base) AS _mean",
            f"{gain} * _sum_variance AS _variance",
        )
        levels.insert(0, checkpoint(combined))

    # Top-down pass: split each parent's residual among its children in proportion to variance.
    reconciled = [levels[0].selectExpr("*", "_mean AS forecast")]
    for depth, level in enumerate(levels[1:]):
        adjustment_expr = (
            "coalesce(try_divide(forecast - _sum, _sum_variance), 0) AS _pull"
        )
        adjustments = reconciled[-1].selectExpr(parent_key_expr(depth), adjustment_expr)
        joined = lookup_join(
            level.selectExpr("*", parent_key_expr(depth)), adjustments, ["_family"]
        )
        reconciled.append(
            joined.selectExpr("*", "_mean + _variance * _pull AS forecast")
        )
    return reduce(
        DataFrame.union,
        (level.select(*nodes.columns, "forecast") for level in reconciled),
    )
