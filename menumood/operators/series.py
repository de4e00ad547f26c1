"""Forward-filled daily time series with a chronological train/test split.

The input has one row per key and day, so window partitions are bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from menumood.functions.numbers import finite_or_null
from menumood.functions.sql import UNBOUNDED_FRAME, CUMULATIVE_FRAME, over
from menumood.operators.grouping import Keys, aggregate_by
from menumood.schemas import MEASURES

# Fraction of each series, taken from the start, that is used for training in a backtest.
TRAIN_FRACTION = 0.9


def stretches(daily_df: DataFrame, keys: Keys, measures: Sequence[str]) -> DataFrame:
    """Return the forward-filled series in run-length encoded form, one row per observed day.

    Each row covers ``length`` days from zero-based offset ``start`` in a series of ``n`` days.
    Null and non-finite values are forward-filled, or backfilled if no valid value precedes them.
    """
    dtypes = dict(daily_df.dtypes)
    running_window = over(keys, "date", CUMULATIVE_FRAME)
    full_window = over(keys, "date", UNBOUNDED_FRAME)
    fill_exprs = []
    for name in measures:
        value = finite_or_null(name) if dtypes[name] in ("float", "double") else name
        fill_exprs.append(
            f"coalesce(last({value}, true) {running_window}, first({value}, true) {full_window}) AS {name}"
        )
    num_days = f"bigint(datediff(max(date) {full_window}, min(date) {full_window}) + 1)"
    return daily_df.selectExpr(
        *keys,
        "date",
        *fill_exprs,
        f"datediff(date, min(date) {full_window}) AS start",
        f"coalesce(datediff(lead(date) {over(keys, 'date')}, date), 1) AS length",
        f"{num_days} AS n",
        f"bigint(floor({num_days} * {TRAIN_FRACTION})) AS train_days",
    )


def forward_fill_daily(
    daily_df: DataFrame, keys: Keys = (), measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per day between each key's first and last date, forward-filling gaps."""
    return (
        stretches(daily_df, keys, measures)
        .selectExpr("*", "explode(sequence(0, length - 1)) AS ahead")
        .selectExpr(
            *keys,
            "date_add(date, ahead) AS date",
            "ahead = 0 AS observed",
            *measures,
            "IF(start + ahead < train_days, 'train', 'test') AS split",
        )
    )


def pack_series(
    daily_df: DataFrame, keys: Keys, measure: str, *extra_measures: str
) -> DataFrame:
    """Collect each key's forward-filled series into a single row of arrays for model fitting.

    ``measure`` is stored in ``values``, and each of ``extra_measures`` keeps its column name.
    Gaps are filled inside the arrays, so a sparse series is never exploded to one row per day.
    """

    def filled_array_expr(column: str) -> str:
        runs = f"sort_array(collect_list(struct(start, length, double({column}) AS value)))"
        return f"flatten(transform({runs}, day -> array_repeat(day.value, day.length)))"

    return aggregate_by(
        stretches(daily_df, keys, [measure, *extra_measures]),
        keys,
        "min(date) AS first_date",
        "coalesce(max(n), 0) AS n",
        "coalesce(max(train_days), 0) AS train_days",
        f"avg(double({measure})) AS observed_mean",
        f"{filled_array_expr(measure)} AS values",
        *(f"{filled_array_expr(name)} AS {name}" for name in extra_measures),
    )
