"""Exact quartiles, box plot statistics and numeric summaries.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module instead
aggregates records to a ``weight`` per distinct ``value`` and derives quartiles from the running
totals of these weights, which stay distributed across the cluster regardless of group size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DecimalType, NumericType

from menumood.functions.sql import CUMULATIVE_FRAME, literal, over, quoted
from menumood.operators.grouping import (
    Keys,
    unpivot_factors,
    drop_null_keys,
    aggregate_by,
    aggregate_grouping_sets,
    totals,
)
from menumood.operators.skew import (
    checkpoint_with_count,
    lookup_join,
    with_running_totals,
)
from menumood.schemas import FACTORS
from menumood.workspace import checkpoint

QUARTILES = {"q1": 1, "median": 2, "q3": 3}
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER_IQR_MULTIPLIER = 1.5
# Numeric columns with only a few distinct value combinations per day.
DAILY_NUMERIC_COLUMNS = ("date", "has_promotion", "sentiment", "num_posts")
# Order-preserving log-scale buckets about 1.6% wide; fewer than 100,000 for any numeric type.
_BUCKET_EXPR = "floor(sign(value) * log1p(abs(double(value))) * 64)"


def value_counts(df: DataFrame, keys: Keys, measure: str) -> DataFrame:
    """Count the occurrences of each ``measure`` value per group, ignoring null keys and values."""
    non_null_df = drop_null_keys(df, *keys, measure)
    return aggregate_by(
        non_null_df, [*keys, f"{measure} AS value"], "count(*) AS weight"
    )


def _compute_quartiles(
    counts: DataFrame, keys: Keys, *extra_aggs: str, rows: int | None = None
) -> DataFrame:
    """Compute quartiles and fences per group of value counts, interpolating at ``p * (n - 1)``.

    Positions are scaled by 4 and decimal precision is reduced to leave room for the fractional
    digits, so the arithmetic is exact for integers and decimals.
    """
    value_expr = "value"
    dtype = counts.schema["value"].dataType
    if isinstance(dtype, DecimalType):
        value_expr = f"CAST(value AS DECIMAL(28, {dtype.scale}))"
    quartile_exprs = []
    for name, quartile in QUARTILES.items():
        position = f"{quartile} * (n - 1)"
        lower = f"max(IF(4 * before <= {position}, {value_expr}, NULL))"
        upper = f"max(IF(4 * before < {position} + 4, {value_expr}, NULL))"
        fraction = f"CAST(max({position}) % 4 * 0.25 AS DECIMAL(2, 2))"
        quartile_exprs.append(f"{lower} + ({upper} - {lower}) * {fraction} AS {name}")
    cumulative_counts = with_running_totals(counts, keys, "value", "weight", rows)
    return aggregate_by(
        cumulative_counts, keys, "max(n) AS n", *quartile_exprs, *extra_aggs
    ).selectExpr(
        "*",
        f"q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS low_fence",
        f"q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS high_fence",
    )


def _join_quartiles(counts: DataFrame, keys: Keys, *extra_aggs: str) -> DataFrame:
    """Join each value count to the ``_compute_quartiles`` result for its group."""
    counts, row_count = checkpoint_with_count(counts)
    return lookup_join(
        counts, _compute_quartiles(counts, keys, *extra_aggs, rows=row_count), keys
    )


def compute_box_stats(counts: DataFrame, keys: Keys) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group of ``value_counts``."""
    within_fences = "value BETWEEN low_fence AND high_fence"
    return aggregate_by(
        _join_quartiles(counts, keys),
        keys,
        "max(n) AS n",
        *(f"max(double({name})) AS {name}" for name in QUARTILES),
        f"min(double(value)) FILTER (WHERE {within_fences}) AS low_whisker",
        f"max(double(value)) FILTER (WHERE {within_fences}) AS high_whisker",
        f"sum(IF({within_fences}, 0, weight)) AS outliers",
    )


def compress_value_counts(
    counts: DataFrame,
    cell_keys: Keys,
    expand_to_groups: Callable[[DataFrame], DataFrame],
    group_keys: Keys,
) -> DataFrame:
    """Return compressed value counts per group that give identical ``compute_box_stats`` results.

    ``counts`` has value counts per cell (combination of ``cell_keys``), and ``expand_to_groups``
    replicates a cell's rows for each of the many groups it belongs to. Only coarse histograms are
    replicated this way. Exact values are looked up for the buckets that may contain a group's
    quartiles or fences; every other bucket is represented by its minimum and maximum.
    """
    cell_expr = f"struct({', '.join(cell_keys)}) AS cell"
    counts = checkpoint(
        counts.selectExpr(cell_expr, f"{_BUCKET_EXPR} AS bucket", "value", "weight")
    )
    bucket_aggs = ("sum(weight) AS weight", "min(low) AS low", "max(high) AS high")
    value_bounds = counts.selectExpr("*", "value AS low", "value AS high")
    cell_histograms = aggregate_by(
        value_bounds, ["cell", "bucket"], *bucket_aggs
    ).select("*", "cell.*")
    expanded = expand_to_groups(cell_histograms)
    bucket_keys = [*group_keys, "bucket"]
    histograms = checkpoint(
        _flag_buckets_to_refine(
            aggregate_by(expanded, bucket_keys, *bucket_aggs), group_keys
        )
    )
    endpoints = histograms.filter("NOT decisive").selectExpr(
        *group_keys, "stack(2, low, 1L, high, weight - 1) AS (value, weight)"
    )
    buckets_to_refine = expanded.join(
        histograms.filter("decisive"), bucket_keys, "left_semi"
    )
    exact_counts = lookup_join(
        counts, buckets_to_refine.select(*bucket_keys, "cell"), ["cell", "bucket"]
    )
    return totals(
        endpoints.union(exact_counts.select(endpoints.columns)),
        [*group_keys, "value"],
        "weight",
    )


def _flag_buckets_to_refine(histograms: DataFrame, group_keys: Keys) -> DataFrame:
    """Flag multi-value buckets that contain a quartile or may contain a fence as ``decisive``."""

    def contains_quartile(quartile: int) -> str:
        position = f"{quartile} * (n - 1)"
        return f"(4 * (through - weight) < {position} + 4 AND 4 * through > {position})"

    def quartile_bounds(quartile: int) -> tuple[str, str]:
        lower, upper = (
            f"IF({contains_quartile(quartile)}, double({bound}), NULL)"
            for bound in ("low", "high")
        )
        return f"min({lower}) {over(group_keys)}", f"max({upper}) {over(group_keys)}"

    conditions = [contains_quartile(quartile) for quartile in QUARTILES.values()]
    tolerance = f"1e-9 * (abs({quartile_bounds(1)[0]}) + abs({quartile_bounds(3)[1]}))"
    for near, far in (
        (quartile_bounds(1), quartile_bounds(3)),
        (quartile_bounds(3), quartile_bounds(1)),
    ):
        fence_min = f"{1 + WHISKER_IQR_MULTIPLIER} * {near[0]} - {WHISKER_IQR_MULTIPLIER} * {far[1]} - {tolerance}"
        fence_max = f"{1 + WHISKER_IQR_MULTIPLIER} * {near[1]} - {WHISKER_IQR_MULTIPLIER} * {far[0]} + {tolerance}"
        conditions.append(f"(high >= {fence_min} AND low <= {fence_max})")
    return histograms.selectExpr(
        "*",
        f"sum(weight) {over(group_keys, 'bucket', CUMULATIVE_FRAME)} AS through",
        f"sum(weight) {over(group_keys)} AS n",
    ).selectExpr("*", f"low < high AND ({' OR '.join(conditions)}) AS decisive")


def compute_factor_box_stats(
    sales: DataFrame, keys: Keys = (), factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute box plot statistics of per-record revenue by ``factor`` and ``level`` in one scan."""
    counts = aggregate_by(
        drop_null_keys(sales, "sales"),
        [*keys, *factors, "sales AS value"],
        "count(*) AS weight",
    )
    group_keys = [*keys, "factor", "level"]
    unpivoted = unpivot_factors(counts, factors, [*keys, "value", "weight"])
    return compute_box_stats(
        totals(unpivoted, [*group_keys, "value"], "weight"), group_keys
    )


def find_outliers(df: DataFrame, keys: Keys, measure: str) -> DataFrame:
    """Return the rows outside their group's fences, with the ``side`` and ``fence`` exceeded."""
    quartiles = _compute_quartiles(value_counts(df, keys, measure), keys)
    return (
        lookup_join(df, quartiles.select(*keys, "low_fence", "high_fence"), keys)
        .filter(f"{measure} NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            *map(quoted, df.columns),
            f"IF({measure} < low_fence, 'low', 'high') AS side",
            f"double(IF({measure} < low_fence, low_fence, high_fence)) AS fence",
        )
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and date columns, which ``describe`` summarizes."""
    return [f.name for f in df.schema if isinstance(f.dataType, NumericType | DateType)]


def describe_enriched(enriched: DataFrame) -> DataFrame:
    """Run ``describe`` on enriched records, pre-aggregated by day, restaurant and amounts."""
    amount_columns = get_numeric_columns(
        enriched.drop("restaurant_id", *DAILY_NUMERIC_COLUMNS)
    )
    grouping_sets = [DAILY_NUMERIC_COLUMNS, ["restaurant_id"], amount_columns]
    return describe(
        aggregate_grouping_sets(enriched, grouping_sets, "count(*) AS _records"),
        weight="_records",
    )


def describe(df: DataFrame, keys: Keys = (), weight: str | None = None) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per numeric or date column.

    Dates are converted to days since 1970-01-01. A column with no values has ``n`` = 0 and null
    statistics. ``weight`` names a column holding the number of records each row represents.
    """
    columns = [name for name in get_numeric_columns(df) if name not in (*keys, weight)]
    return describe_unpivoted(
        unpivot_numeric_columns(df, columns, keys, weight or "1"), columns, keys
    )


def double_array_expr(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL array of ``columns`` cast to double, with null for those missing from ``df``."""
    dtypes, elements = dict(df.dtypes), []
    for name in columns:
        value_expr = quoted(name) if name in dtypes else "NULL"
        numeric_expr = (
            f"unix_date({value_expr})" if dtypes.get(name) == "date" else value_expr
        )
        elements.append(f"nanvl(double({numeric_expr}), NULL)")
    return f"array({', '.join(elements)})"


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keys: Keys, weight: str
) -> DataFrame:
    """Unpivot ``columns`` into ``position`` and ``value`` rows, keeping ``keys`` and ``weight``."""
    explode_expr = f"posexplode({double_array_expr(df, columns)}) AS (position, value)"
    return df.selectExpr(*keys, f"{weight} AS weight", explode_expr)


def describe_unpivoted(
    unpivoted: DataFrame, columns: Sequence[str], keys: Keys = ()
) -> DataFrame:
    """Compute the ``describe`` statistics from ``unpivot_numeric_columns`` output.

    The input rows may come from different tables.
    """
    group_keys = [*keys, "position"]
    counts = aggregate_by(
        unpivoted, [*group_keys, "value"], "sum(IF(value IS NULL, 0, weight)) AS weight"
    )
    if not keys:
        all_positions = unpivoted.sparkSession.range(len(columns), numPartitions=1)
        counts = counts.union(all_positions.selectExpr("int(id)", "NULL", "0"))

    mean_expr = (
        "IF(min(value) < max(value), sum(value * weight) / max(n), min(value)) AS mean"
    )
    return aggregate_by(
        _join_quartiles(counts, group_keys, mean_expr),
        [
            *keys,
            f"elt(position + 1, {', '.join(map(literal, columns))}) AS column_name",
        ],
        "max(n) AS n",
        "max(mean) AS mean",
        "IF(max(n) > 1, sqrt(sum(weight * pow(value - mean, 2)) / (max(n) - 1)), NULL) AS std",
        "min(value) AS min_value",
        *(f"max({name}) AS p{25 * quartile}" for name, quartile in QUARTILES.items()),
        "max(value) AS max_value",
    )
