"""Multiple testing correction for large families of hypothesis tests.

Testing a million menu items at the 5% level yields about fifty thousand false positives. The
Benjamini-Hochberg (1995) step-up procedure instead controls the false discovery rate at 5%. It
needs each test's rank within its family and a minimum over all later ranks. Both are computed
within bounded range partitions of the p-values, then combined using one summary row per partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.labels import is_significant
from menumood.functions.sql import CUMULATIVE_FRAME, over, quoted
from menumood.operators.grouping import Keys, drop_null_keys, aggregate_by
from menumood.operators.skew import (
    checkpoint_with_count,
    in_ranges,
    with_sliced_running_totals,
)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_adjusted_p(tests: DataFrame, family_keys: Keys = ()) -> DataFrame:
    """Add ``tests`` (the family size), ``adjusted_p``, ``significant`` and ``confirmed``.

    With a family's ``m`` p-values in ascending order, the i-th is adjusted to the minimum of
    ``m * p(j) / j`` over ``j >= i``. Ties get the same adjusted value however they are ranked, so
    even a p-value shared by most tests can be spread across many tasks. Rows with a null in
    ``p_value`` or any of ``family_keys`` are dropped and do not count as tests.
    """
    columns = [quoted(name) for name in tests.drop("significant").columns]
    tests, row_count = checkpoint_with_count(
        drop_null_keys(tests, *family_keys, "p_value").selectExpr(*columns)
    )
    with_id_df = tests.selectExpr("*", "monotonically_increasing_id() AS _row")
    sliced_df = in_ranges(with_id_df, [*family_keys, "p_value", "_row"], row_count)
    sliced_df = sliced_df.select(
        *family_keys, "_slice", "p_value", "_row", F.struct(*columns).alias("own")
    )
    ranked_df = with_sliced_running_totals(
        sliced_df, family_keys, "_slice", "p_value, _row", "1"
    )
    ranked_df = ranked_df.selectExpr("*", "p_value * (n / (before + 1)) AS scaled")

    slice_keys = [*family_keys, "_slice"]
    later_slices_min = (
        f"min(least) {over(family_keys, '_slice DESC', _PRECEDING_ROWS_FRAME)} AS later"
    )
    later_mins_df = aggregate_by(
        ranked_df, slice_keys, "min(scaled) AS least"
    ).selectExpr(*slice_keys, later_slices_min)
    within_slice_min = (
        f"min(scaled) {over(slice_keys, 'before DESC', CUMULATIVE_FRAME)}"
    )
    adjusted_df = ranked_df.join(later_mins_df, slice_keys).selectExpr(
        "own.*", "n AS tests", f"least({within_slice_min}, later) AS adjusted_p"
    )
    return adjusted_df.selectExpr(
        "*",
        f"{is_significant('p_value')} AS significant",
        f"{is_significant('adjusted_p')} AS confirmed",
    )


def count_tests_by_family(adjusted_df: DataFrame, family_keys: Keys = ()) -> DataFrame:
    """Count the total, ``significant`` and ``confirmed`` tests in each family."""
    count_exprs = [
        f"count_if({name}) AS {name}" for name in ("significant", "confirmed")
    ]
    return aggregate_by(adjusted_df, family_keys, "count(*) AS tests", *count_exprs)
