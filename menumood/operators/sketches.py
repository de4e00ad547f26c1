"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.dates import month_start
from menumood.operators.grouping import Keys, drop_null_keys, aggregate_by
from menumood.operators.quantiles import QUARTILES


def build_kll_sketches(
    df: DataFrame, keys: Keys, measure: str, size: int = 1000
) -> DataFrame:
    """Build a KLL sketch of ``measure`` per group, with count, min and max. Null keys are kept.

    At the default ``size``, the quantile rank error is at most about 0.3%.
    """
    value = f"double({measure})"
    return aggregate_by(
        drop_null_keys(df, measure),
        keys,
        "count(*) AS n",
        f"min({value}) AS low",
        f"max({value}) AS high",
        f"kll_sketch_agg_double({value}, {size:d}) AS sketch",
    )


def approx_quartiles(sketches_df: DataFrame, keys: Keys) -> DataFrame:
    """Merge the output of ``build_kll_sketches`` by ``keys`` and estimate the quartiles.

    The count, min and max are exact.
    """
    merged_sketch = "kll_merge_agg_double(sketch)"
    quartile_exprs = [
        f"kll_sketch_get_quantile_double({merged_sketch}, {quartile / 4}D) AS {name}"
        for name, quartile in QUARTILES.items()
    ]
    return aggregate_by(
        sketches_df,
        keys,
        "sum(n) AS n",
        "min(low) AS low",
        *quartile_exprs,
        "max(high) AS high",
    )


def approx_distinct_items(sales_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct menu items by restaurant type and month. Null keys mark cube totals.

    Each record is added to one HyperLogLog sketch with ``2 ** precision`` buckets, and totals merge
    those sketches. Item names are hashed first because the sketch would ignore empty strings.
    """
    sketches_df = aggregate_by(
        drop_null_keys(sales_df, "restaurant_type", "menu_item_name"),
        ["restaurant_type", f"{month_start('date')} AS month_start"],
        "count(*) AS records",
        f"hll_sketch_agg(xxhash64(menu_item_name), {precision:d}) AS items",
    )
    return sketches_df.cube("restaurant_type", "month_start").agg(
        F.expr("sum(records) AS records"),
        F.expr("hll_sketch_estimate(hll_union_agg(items)) AS unique_items"),
    )
