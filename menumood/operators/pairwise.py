"""Post hoc pairwise comparisons that identify which groups differ after an ANOVA."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions import studentized
from menumood.functions.labels import SIGNIFICANCE_LEVEL
from menumood.functions.numbers import exact_mean
from menumood.operators.grouping import Keys, drop_null_keys, aggregate_by
from menumood.operators.skew import checkpoint_with_size, lookup_join

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(studentized)


def run_tukey_kramer(
    moments: DataFrame, keys: Keys, confidence: float = 1 - SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run the Tukey-Kramer test on every pair of ``level`` values within each combination of ``keys``.

    ``difference`` is the mean of ``level_a`` minus that of ``level_b``, where ``level_a < level_b``.
    ``margin`` is the half-width of the simultaneous interval at the given ``confidence``, and ``differs``
    is true if that interval excludes 0. The margin is null if all within-group variances are zero.
    Null and empty groups are excluded. The self-join uses aggregated moments, never raw records.
    """

    @F.pandas_udf("double")
    def quantile(group_counts: pd.Series, degrees_of_freedom: pd.Series) -> pd.Series:
        params = zip(group_counts, degrees_of_freedom)
        return pd.Series(
            [
                studentized.studentized_range_quantile(confidence, *args)
                for args in params
            ]
        )

    valid_groups = drop_null_keys(moments, "level").where("n > 0")
    means = valid_groups.selectExpr(
        *keys, "level", "n", f"{exact_mean('total', 'n')} AS mean", "m2"
    )
    means, size_bytes = checkpoint_with_size(means)
    pooled = aggregate_by(
        means, keys, "count(*) AS k", "sum(n - 1) AS df", "sum(m2) AS within"
    )
    scales = pooled.where("k > 1 AND within > 0").select(
        *keys, (quantile("k", "df") * F.expr("sqrt(within / df / 2)")).alias("scale")
    )

    def select_with_suffix(suffix: str) -> DataFrame:
        return means.selectExpr(
            *keys, *(f"{c} AS {c}_{suffix}" for c in ("level", "n", "mean"))
        )

    left = lookup_join(select_with_suffix("a"), scales, keys, "left", size_bytes)
    pairs = lookup_join(left, select_with_suffix("b"), keys, size=size_bytes).where(
        "level_a < level_b"
    )
    return pairs.selectExpr(
        *keys,
        "level_a",
        "level_b",
        "n_a",
        "n_b",
        "mean_a - mean_b AS difference",
        "scale * sqrt(1 / n_a + 1 / n_b) AS margin",
        "coalesce(abs(difference) > margin, false) AS differs",
    )
