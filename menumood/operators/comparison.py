"""Group comparisons: means, standard deviations, rankings and one-way ANOVA.

Records are first reduced to per-group *moments*: the count ``n``, the exact ``total``, the sum of
squared deviations ``m2``, the minimum ``low`` and the maximum ``high``. This uses partial
aggregation, so group size does not matter, and all later steps work on one row per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions import labels
from menumood.functions.distributions import f_test_p_value, flush_to_zero
from menumood.functions.numbers import exact_mean, total
from menumood.functions.sql import literal, over
from menumood.operators.grouping import (
    Keys,
    unpivot_factors,
    drop_null_keys,
    with_rank,
    aggregate_by,
    sums,
)
from menumood.schemas import FACTORS

# F statistics below this are floating-point noise and are treated as zero.
MIN_F_STATISTIC = 1e-12

_MEAN_EXPR = exact_mean("total", "n")
_STD_EXPR = "IF(n > 1, sqrt(m2 / (n - 1)), NULL)"


def moment_agg_exprs(measure: str) -> list[str]:
    """Build the aggregate expressions for the moments of a column's non-null values."""
    value = f"double({measure})"
    return [
        f"count({measure}) AS n",
        f"{total(measure)} AS total",
        f"IF(min({value}) < max({value}), var_pop({value}) * count({measure}), 0) AS m2",
        f"min({value}) AS low",
        f"max({value}) AS high",
    ]


def compute_moments(df: DataFrame, keys: Keys, measure: str) -> DataFrame:
    """Compute the moments of ``measure`` grouped by ``keys``, including null keys."""
    return aggregate_by(df, keys, *moment_agg_exprs(measure))


def _with_between_group_ss(moments: DataFrame, keys: Keys) -> DataFrame:
    """Add ``distance``, each group's term of the between-group sum of squares per ``keys``."""
    grand_mean = exact_mean(f"sum(total) {over(keys)}", f"sum(n) {over(keys)}")
    return moments.selectExpr(
        "*", f"coalesce(n * pow({_MEAN_EXPR} - {grand_mean}, 2), 0) AS distance"
    )


def merge_moments(moments: DataFrame, keys: Keys, *extra_aggs: str) -> DataFrame:
    """Roll up finer-grained moments to ``keys``, avoiding catastrophic cancellation.

    ``extra_aggs`` adds aggregates of other columns.
    """
    return aggregate_by(
        _with_between_group_ss(moments, keys),
        keys,
        *sums("n", "total"),
        "IF(min(low) < max(high), sum(m2 + distance), 0) AS m2",
        "min(low) AS low",
        "max(high) AS high",
        *extra_aggs,
    )


def compute_level_moments(
    cell_moments: DataFrame, keys: Keys = (), factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Roll up moments per combination of all ``factors`` to each ``factor`` and ``level``."""
    unpivoted = unpivot_factors(
        cell_moments, factors, [*keys, "n", "total", "m2", "low", "high"]
    )
    return merge_moments(unpivoted, [*keys, "factor", "level"])


def compute_revenue_moments(
    sales: DataFrame, keys: Keys = (), factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the moments of per-record revenue for each level of all ``factors`` in one pass."""
    return compute_level_moments(
        compute_moments(drop_null_keys(sales, *keys), [*keys, *factors], "sales"),
        keys,
        factors,
    )


def one_way_anova(
    moments: DataFrame, keys: Keys, level_col: str, **extra_aggs: str
) -> DataFrame:
    """Test, per ``keys``, whether the group means differ between values of ``level_col``.

    Groups with a null level or no values are excluded. ``f`` and ``p_value`` are null with fewer
    than two groups or no within-group variance. ``best_level`` is the level with the highest mean,
    set only if the test is significant. ``extra_aggs`` adds named aggregates over the groups.
    """
    masked_moments = moments.withColumns(
        {
            name: F.expr(f"IF({level_col} IS NULL, 0, {name})")
            for name in ("n", "total", "m2")
        }
    )
    sums_of_squares = aggregate_by(
        _with_between_group_ss(masked_moments, keys),
        keys,
        "count_if(n > 0) AS group_count",
        *sums("n"),
        "sum(distance) AS explained",
        "IF(count_if(n > 0) > 1 AND sum(m2) > 0, sum(m2), NULL) AS unexplained",
        f"min_by({level_col}, struct(-{_MEAN_EXPR}, {level_col})) FILTER (WHERE n > 0) AS best_level",
        *(f"{agg_expr} AS {name}" for name, agg_expr in extra_aggs.items()),
    )
    dof_model = "(group_count - 1)"
    dof_error = "(n - group_count)"
    f_stat = f"try_divide(explained * {dof_error}, unexplained * {dof_model})"
    p_value = f_test_p_value("explained", "unexplained", dof_model, dof_error)
    return sums_of_squares.selectExpr(
        "*",
        f"IF({f_stat} < {MIN_F_STATISTIC}, 0, {f_stat}) AS f",
        f"IF({f_stat} < {MIN_F_STATISTIC}, 1, {p_value}) AS tail",
    ).selectExpr(
        *keys,
        *extra_aggs,
        "group_count",
        "n",
        "f",
        f"{flush_to_zero('tail')} AS p_value",
        f"{labels.is_significant('tail')} AS significant",
        f"IF({labels.is_significant('tail')}, best_level, NULL) AS best_level",
    )


def factor_anova(level_moments: DataFrame, keys: Keys = ()) -> DataFrame:
    """Run ``one_way_anova`` for each factor in the output of ``compute_level_moments``."""
    return one_way_anova(level_moments, [*keys, "factor"], "level")


def fill_missing_factors(
    level_moments: DataFrame,
    required_keys_df: DataFrame | None = None,
    factors: Sequence[str] = FACTORS,
) -> DataFrame:
    """Add placeholder rows so that every factor is tested for each key in ``required_keys_df``."""
    keys = [] if required_keys_df is None else required_keys_df.columns
    placeholders = (
        level_moments.sparkSession.range(0, 1, 1, 1)
        if required_keys_df is None
        else required_keys_df
    ).selectExpr(*keys, f"explode(array({', '.join(map(literal, factors))})) AS factor")
    return level_moments.unionByName(placeholders, allowMissingColumns=True)


def compute_factor_stats(level_moments: DataFrame, keys: Keys = ()) -> DataFrame:
    """Format ``level_moments`` as summary statistics, ranked by mean within each factor."""
    stats = drop_null_keys(level_moments, "level").selectExpr(
        "*", f"{_MEAN_EXPR} AS mean"
    )
    return with_rank(
        stats, [*keys, "factor"], "mean DESC NULLS LAST, level"
    ).selectExpr(
        *keys,
        "factor",
        "level",
        f"{labels.to_title_case('factor')} AS factor_title",
        "rank",
        "n",
        "mean",
        f"{_STD_EXPR} AS std",
        "total",
        f"{labels.format_currency('total')} AS total_text",
    )


def compute_type_unit_stats(sales: DataFrame) -> DataFrame:
    """Compute count, mean and std of units, plus revenue, per restaurant type to two decimals."""
    type_moments = aggregate_by(
        drop_null_keys(sales, "restaurant_type"),
        ["restaurant_type"],
        *moment_agg_exprs("quantity_sold"),
        *sums("sales"),
    )
    return format_type_unit_stats(type_moments)


def format_type_unit_stats(type_moments: DataFrame) -> DataFrame:
    """Build the ``compute_type_unit_stats`` output from each type's unit moments and ``sales``."""
    return type_moments.selectExpr(
        "restaurant_type",
        "n",
        f"bround({_MEAN_EXPR}, 2) AS mean_units",
        # The inner bround removes floating-point noise, which would break exact ties arbitrarily.
        f"bround(bround({_STD_EXPR}, 11), 2) AS std_units",
        "bround(sales, 2) AS sales",
    )


def rank_types_by_mean_units(type_moments: DataFrame) -> DataFrame:
    """Rank restaurant types by mean units sold and add the global mean over all records."""
    global_mean = exact_mean(f"sum(total) {over(())}", f"sum(n) {over(())}")
    means = type_moments.selectExpr(
        "*", f"{_MEAN_EXPR} AS mean_units", f"{global_mean} AS global_mean"
    )
    ascending_rank = (
        f"row_number() {over((), 'mean_units NULLS LAST, restaurant_type')}"
    )
    return with_rank(
        drop_null_keys(means, "restaurant_type"),
        (),
        "mean_units DESC NULLS LAST, restaurant_type",
    ).selectExpr(
        "restaurant_type",
        "rank",
        "mean_units",
        f"{_STD_EXPR} AS std_units",
        "n > 0 AND rank = 1 AS is_best",
        f"n > 0 AND {ascending_rank} = 1 AS is_worst",
        "global_mean",
    )


def compute_promotion_effect(sales: DataFrame, keys: Keys) -> DataFrame:
    """Test whether units per record differ under promotion, for keys sold with and without one."""
    valid_sales = drop_null_keys(sales, *keys, "quantity_sold").filter(
        "has_promotion IN (0, 1)"
    )
    pivot_aggs = {
        f"{stat}_{suffix}": f"max(IF(has_promotion = {flag}, {stat_expr}, NULL))"
        for flag, suffix in enumerate(("plain", "promoted"))
        for stat, stat_expr in (("n", "n"), ("mean", _MEAN_EXPR))
    }
    moments = compute_moments(valid_sales, [*keys, "has_promotion"], "quantity_sold")
    return (
        one_way_anova(moments, keys, "has_promotion", **pivot_aggs)
        .filter("group_count = 2")
        .selectExpr(*keys, *pivot_aggs, "f", "p_value", "significant")
    )
