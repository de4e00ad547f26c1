"""Joins and running totals that handle data skew.

Each operation measures its input first and uses the cheaper strategy only if the size allows it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.numbers import total
from menumood.functions.sql import UNBOUNDED_FRAME, CUMULATIVE_FRAME, over, quoted
from menumood.operators.grouping import Keys, aggregate_by
from menumood.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_ROWS_PER_WINDOW = 1_000_000
# Keys above this row count are hot. The top MAX_HOT_KEYS are salted; AQE splits any others.
MAX_ROWS_PER_KEY = 1_000_000
MAX_HOT_KEYS = 100_000


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression for an upper bound on a row's size in bytes.

    Supports scalars, structs and numeric arrays.
    """
    size_exprs = [f"{24 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size({quoted(name)}), 0)")
        elif dtype.startswith("struct"):
            num_fields = len(df.schema[name].dataType)
            size_exprs.append(
                f"{16 * num_fields} + coalesce(octet_length(string({quoted(name)})), 0)"
            )
    return f"({' + '.join(size_exprs)})"


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its size in bytes, based on ``row_size_expr``."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, f"{total(row_size_expr(df))} AS bytes"
    )
    return checkpointed_df, metrics["bytes"]


def find_hot_keys(rows: DataFrame, keys: Keys) -> DataFrame:
    """Return the hash (``_key``) and salt count (``_salts``) of each hot key, including nulls."""
    counts_df = aggregate_by(
        rows, [f"xxhash64({', '.join(keys)}) AS _key"], "count(*) AS n"
    )
    hot_keys_df = counts_df.filter(f"n > {MAX_ROWS_PER_KEY}").orderBy(
        F.desc("n"), "_key"
    )
    return hot_keys_df.limit(MAX_HOT_KEYS).selectExpr(
        "_key", f"ceil(n / {MAX_ROWS_PER_KEY}) AS _salts"
    )


def _with_salt(df: DataFrame, keys: Keys, hot: DataFrame, salt_expr: str) -> DataFrame:
    joined_df = df.join(
        F.broadcast(hot), F.expr(f"xxhash64({', '.join(keys)}) = _key"), "left"
    )
    return joined_df.selectExpr("* EXCEPT (_key, _salts)", f"{salt_expr} AS _salt")


def salt_hot_keys(rows: DataFrame, keys: Keys, hot: DataFrame) -> DataFrame:
    """Add a ``_salt`` column that distributes the rows of ``hot`` keys and is 0 for other keys."""
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition
    # ID distributes even duplicate rows.
    row_hash = f"hash(spark_partition_id(), {', '.join(map(quoted, rows.columns))})"
    return _with_salt(
        rows, keys, hot, f"IF(_salts IS NULL, 0, pmod({row_hash}, _salts))"
    )


def _salted_join(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    hot: DataFrame,
    how: str = "inner",
) -> DataFrame:
    # Align the join key types, since equal values only hash equally if their types match.
    lookup_df = lookup_df.withColumns(
        {key: lookup_df[key].cast(salted_df.schema[key].dataType) for key in keys}
    )
    replicated_df = _with_salt(
        lookup_df, keys, hot, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key; ``how`` is ``inner`` or ``left``.

    ``size`` is the lookup table's size in bytes and is measured if omitted. A small table is
    broadcast to avoid shuffling ``rows``. A large one uses a salted join: ``rows`` is counted by
    key first, and only the lookup rows for hot keys are replicated, once per salt value.
    """
    if size is None:
        lookup_df, size = checkpoint_with_size(lookup_df)
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    hot = checkpoint(find_hot_keys(rows, keys))
    return _salted_join(salt_hot_keys(rows, keys, hot), lookup_df, keys, hot, how)


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Keys, size: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable ``lookup_join`` for tables of ``size`` bytes.

    ``rows`` is shuffled at most once across all of the joins.
    """
    if size <= MAX_BROADCAST_BYTES:
        yield lambda lookup_df: lookup_join(rows, lookup_df, keys, size=size)
        return
    hot = checkpoint(find_hot_keys(rows, keys))
    join_keys = [*keys, "_salt"]
    salted_df = salt_hot_keys(rows, keys, hot).repartition(
        get_shuffle_partitions(rows.sparkSession), *join_keys
    )
    salted_df = salted_df.sortWithinPartitions(*join_keys).persist()
    try:
        yield lambda lookup_df: _salted_join(salted_df, lookup_df, keys, hot)
    finally:
        salted_df.unpersist()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, "count(*) AS rows")
    return checkpointed_df, metrics["rows"]


def with_running_totals(
    df: DataFrame, keys: Keys, order_by: str, weight: str, rows: int | None = None
) -> DataFrame:
    """Add ``before``, the group's exclusive running total of ``weight``, and ``n``, its full total.

    Keys must be non-null, and ``order_by`` must be unique within a group. ``rows`` is the row count
    and is computed if omitted. Large inputs are range-partitioned so that no single task has to
    sort an entire large group.
    """
    if rows is None:
        df, rows = checkpoint_with_count(df)
    if rows <= MAX_ROWS_PER_WINDOW:
        return _with_window_totals(df, keys, order_by, weight)
    sliced_df = in_ranges(df, [*keys, order_by], rows)
    return with_sliced_running_totals(sliced_df, keys, "_slice", order_by, weight).drop(
        "_slice"
    )


def in_ranges(df: DataFrame, order_by: Keys, rows: int) -> DataFrame:
    """Range-partition by ``order_by`` into window-sized slices and add their ID as ``_slice``."""
    num_partitions = max(
        rows // MAX_ROWS_PER_WINDOW + 1, get_shuffle_partitions(df.sparkSession)
    )
    partitioned_df = df.repartitionByRange(num_partitions, *order_by)
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same slices.
    return checkpoint(partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"))


def with_sliced_running_totals(
    df: DataFrame, keys: Keys, slice_col: str, order_by: str, weight: str
) -> DataFrame:
    """Like ``with_running_totals``, for groups split into bounded, ordered ``slice_col`` slices."""
    slice_keys = [*keys, slice_col]
    slice_totals_df = aggregate_by(df, slice_keys, f"sum({weight}) AS _weight")
    offsets_df = _with_window_totals(slice_totals_df, keys, slice_col, "_weight").drop(
        "_weight"
    )
    within_slice_total = (
        f"sum({weight}) {over(slice_keys, order_by, CUMULATIVE_FRAME)} - {weight}"
    )
    return df.join(offsets_df, slice_keys).withColumn(
        "before", F.expr(f"before + {within_slice_total}")
    )


def _with_window_totals(
    df: DataFrame, keys: Keys, order_by: str, weight: str
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"sum({weight}) {over(keys, order_by, CUMULATIVE_FRAME)} - {weight} AS before",
        f"sum({weight}) {over(keys, order_by, UNBOUNDED_FRAME)} AS n",
    )
