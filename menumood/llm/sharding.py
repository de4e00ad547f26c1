"""Partition documents into equal-sized shards with similar metadata using a k-d tree.

Each node is split along its widest metadata dimension at the byte-weighted median (or the matching
quantile for an odd number of leaves), and each leaf is a shard. All nodes of a level are split
together. Exact medians are found by iterative histogram refinement, without sorting or shuffling
the rows. Rows are processed only by DataFrame functions, and only the tree, with one entry per
node, is collected to the driver.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from menumood.functions.sql import CUMULATIVE_FRAME, over, quoted
from menumood.llm.corpus import salted_join, materialize_to_parquet
from menumood.operators.skew import (
    checkpoint_with_size,
    lookup_join,
    with_running_totals,
    with_sliced_running_totals,
)
from menumood.workspace import get_shuffle_partitions

TARGET_BYTES = 2**30
MAX_SHARDS = 2**18
# Fixed per-row size added to the text length.
ROW_OVERHEAD_BYTES = 8

# A row's sort key in each dimension is its coordinate, followed by text and ID hashes to break ties.
_COORDINATE_BITS = 14
_TEXT_BITS = 26
_ID_BITS = 22
_TIEBREAK_BITS = _TEXT_BITS + _ID_BITS
_NUM_BINS = 4096
_ROWS_PER_SLICE = 500_000
_TEXT_BYTES_EXPR = "CAST(coalesce(text, '') AS binary)"
_SIZE = f"bigint(length({_TEXT_BYTES_EXPR})) + {ROW_OVERHEAD_BYTES}"
_CRC32 = f"crc32({_TEXT_BYTES_EXPR})"


@dataclass
class _SplitNode:
    """A k-d tree node covering shards ``first`` to ``first + shards - 1``.

    The node holds ``size`` bytes, starting at the cumulative byte offset ``before``. Rows whose key
    in ``dimension`` is at most ``cut`` go to node ``left``, and the rest go to ``right``. Both point
    to the node itself until it is split. ``low`` and ``high`` bound the search for its median.
    """

    first: int
    shards: int
    before: int
    size: int
    left: int
    right: int
    dimension: int = 0
    cut: int = 0
    low: int = 0
    high: int = 0


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    The shard count is derived from ``target_bytes`` unless ``shards`` is given. ``dimensions`` are
    the columns to split on. A node's width is the fraction it covers of the value range for numeric
    columns, or of the cumulative bytes in sort order for other types. Duplicates of a text share a
    shard unless their total size exceeds the mean shard size. A shard deviates from the mean by at
    most about one such duplicate group or one row. Slots are numbered from 0 in a deterministic
    pseudo-random order.

    Null text is treated as empty, and null or non-finite metadata sorts first. IDs are passed
    through unchanged; rows with the same ID and text get the same shard and different slots. Other
    columns are ignored, and empty input returns no rows.
    """
    if not dimensions:
        raise ValueError("name at least one dimension")
    metadata_df = materialize_to_parquet(
        _extract_row_metadata(docs, dimensions), "metadata"
    )
    for k, name in enumerate(dimensions):
        if not isinstance(docs.schema[name].dataType, NumericType):
            metadata_df = _rank_by_cumulative_bytes(metadata_df, f"d{k}")
    range_exprs = [
        f"{agg}(d{k}) AS {agg}{k}"
        for k in range(len(dimensions))
        for agg in ("min", "max")
    ]
    stats = metadata_df.selectExpr(
        "count(*) AS n", "sum(size) AS bytes", "max(size) AS most", *range_exprs
    )
    stats = {name: value or 0 for name, value in stats.first().asDict().items()}
    if shards is None:
        shards = max(1, math.ceil(stats["bytes"] / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {shards}")
    points_df = materialize_to_parquet(
        _add_sort_keys(metadata_df, len(dimensions), stats, shards), "points"
    )

    tree = [_SplitNode(0, shards, 0, stats["bytes"], 0, 0)]
    depth = 0
    while nodes_to_split := [
        n for k, n in enumerate(tree) if n.left == k and n.shards > 1 and n.size
    ]:
        assigned_df = points_df.selectExpr(
            "size", "keys", f"{_tree_traversal_expr(tree, depth)} AS node"
        )
        _choose_split_dimensions(assigned_df, nodes_to_split, len(dimensions))
        _split_nodes(assigned_df, tree, nodes_to_split)
        depth += 1

    slices_per_shard = (
        max(stats["n"] / _ROWS_PER_SLICE, 8 * get_shuffle_partitions(docs.sparkSession))
        / shards
    )
    assigned_df = points_df.selectExpr(
        "* EXCEPT (keys)",
        f"int({_array_literal(node.first for node in tree)}[{_tree_traversal_expr(tree, depth)}]) AS shard",
        f"shiftright(xxhash64(doc_id, text_crc32), {63 - math.ceil(slices_per_shard).bit_length()}) AS part",
    )
    order_by = "xxhash64(doc_id, text_crc32), doc_id"
    numbered_df = with_sliced_running_totals(
        assigned_df, ["shard"], "part", order_by, "1"
    )
    return numbered_df.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "before AS slot"
    )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, to ``shard=N`` partitions of a new ``path``.

    Any ``shard`` or ``slot`` columns in ``docs`` are replaced by those of ``plan``. Each row is
    written exactly once: rows with the same join key (ID, size and checksum) are matched one-to-one
    with the slots planned for that key.
    """
    column_list = ", ".join(quoted(name) for name in docs.drop("shard", "slot").columns)
    key_template = "concat_ws(':', {}, {}, doc_id) AS key"
    rows_df = docs.selectExpr(
        key_template.format(_SIZE, _CRC32), f"struct({column_list}) AS own"
    )
    slots_df = plan.selectExpr(
        key_template.format("size", "text_crc32"), "shard", "slot"
    )
    sharded_df = _join_rows_to_slots(
        rows_df, materialize_to_parquet(slots_df, "places")
    ).repartition("shard")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _join_rows_to_slots(rows_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Join rows to slots one-to-one on ``key``. Only duplicate keys need row numbers."""

    def add_row_number(df: DataFrame) -> DataFrame:
        df = df.withColumn("arrival", F.monotonically_increasing_id())
        return with_running_totals(df, ["key"], "arrival", "1")

    duplicate_keys, lookup_size = checkpoint_with_size(
        slots_df.groupBy("key").count().filter("count > 1")
    )
    rows_df, slots_df = (
        lookup_join(df, duplicate_keys, ["key"], "left", lookup_size)
        for df in (rows_df, slots_df)
    )
    is_unique = F.isnull("count")
    columns = ("own.*", "shard", "slot")
    unique_df = (
        rows_df.filter(is_unique)
        .join(slots_df.filter(is_unique), "key")
        .select(*columns)
    )
    if not lookup_size:
        return unique_df
    duplicates_df = add_row_number(rows_df.filter(~is_unique)).join(
        add_row_number(slots_df.filter(~is_unique)), ["key", "before"]
    )
    return unique_df.union(duplicates_df.select(*columns))


def _extract_row_metadata(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Extract row metadata in a single scan of the texts; dimension ``k`` becomes column ``dk``."""
    dimension_exprs = []
    for name in dimensions:
        column = quoted(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            dimension_exprs.append(
                f"IF(abs(double({column})) < double('inf'), double({column}), NULL)"
            )
        else:
            dimension_exprs.append(column)
    return docs.selectExpr(
        "doc_id",
        f"{_SIZE} AS size",
        f"{_CRC32} AS text_crc32",
        f"xxhash64({_TEXT_BYTES_EXPR}) AS digest",
        *(f"{expr} AS d{k}" for k, expr in enumerate(dimension_exprs)),
    )


def _rank_by_cumulative_bytes(df: DataFrame, column: str) -> DataFrame:
    """Replace each value with the total bytes of all smaller values plus half of its own."""
    value_sizes = (
        df.dropna(subset=column).groupBy(column).agg(F.sum("size").alias("bytes"))
    )
    cumulative_df = with_running_totals(value_sizes, (), column, "bytes")
    ranks = cumulative_df.selectExpr(column, "before + bytes / 2 AS rank")
    return (
        lookup_join(df, ranks, [column], "left")
        .drop(column)
        .withColumnRenamed("rank", column)
    )


def _add_sort_keys(
    df: DataFrame, num_dimensions: int, stats: dict[str, float], shards: int
) -> DataFrame:
    """Add the ``keys`` column. All duplicates of a text use the coordinates of one of them."""
    coordinates = []
    for k in range(num_dimensions):
        low = stats[f"min{k}"] / 2
        high = stats[f"max{k}"] / 2
        normalized = f"(d{k} / 2 - {low}D) / {high - low or 1}D"
        coordinates.append(
            f"coalesce(1 + floor({normalized} * {2**_COORDINATE_BITS - 2}), 0)"
        )
    groups = df.groupBy("digest").agg(
        F.expr(f"min(array({', '.join(coordinates)})) AS coordinates"),
        F.sum("size").alias("group_size"),
        F.count("*").alias("count"),
    )
    groups = materialize_to_parquet(groups, "groups")
    fits_in_shard = f"group_size <= {max(stats['most'], stats['bytes'] // shards)}"
    tiebreaker = f"""shiftleft(pmod(digest, {2**_TEXT_BITS}), {_ID_BITS})
        + IF({fits_in_shard}, 0, pmod(xxhash64(doc_id), {2**_ID_BITS}))"""
    keys = f"transform(coordinates, c -> shiftleft(c, {_TIEBREAK_BITS}) + {tiebreaker})"
    df = df.select("doc_id", "size", "text_crc32", "digest")
    joined_df = salted_join(df, groups, "digest", sizes=groups)
    return joined_df.selectExpr("doc_id", "size", "text_crc32", f"{keys} AS keys")


def _array_literal(values: Iterable[int]) -> str:
    """Build a SQL array constant whose expression tree does not grow with its length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<bigint>)"


def _fields(tree: list[_SplitNode], index_expr: str, *field_names: str) -> list[str]:
    """Build SQL expressions that look up the given fields of the node at ``index_expr``."""
    return [
        f"{_array_literal(getattr(node, name) for node in tree)}[{index_expr}]"
        for name in field_names
    ]


def _tree_traversal_expr(tree: list[_SplitNode], depth: int) -> str:
    """Build SQL that traverses the tree using a row's ``keys`` and returns the leaf index."""
    dimension, split_key, left, right = _fields(
        tree, "reached", "dimension", "cut", "left", "right"
    )
    next_node = f"int(IF(keys[int({dimension})] <= {split_key}, {left}, {right}))"
    return f"aggregate(array_repeat(0, {depth}), 0, (reached, level) -> {next_node})"


def _choose_split_dimensions(
    assigned_df: DataFrame, nodes_to_split: list[_SplitNode], num_dimensions: int
) -> None:
    """Set each node's split dimension to its widest (the first on ties) and record its key range."""
    range_exprs = ", ".join(
        f"array(min(keys[{k}]), max(keys[{k}]))" for k in range(num_dimensions)
    )
    key_ranges = dict(
        assigned_df.groupBy("node").agg(F.expr(f"array({range_exprs})")).collect()
    )
    for node in nodes_to_split:
        widths = [
            (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
            for low, high in key_ranges[node.left]
        ]
        node.dimension = widths.index(max(widths))
        node.low, node.high = key_ranges[node.left][node.dimension]


def _split_nodes(
    assigned_df: DataFrame, tree: list[_SplitNode], nodes_to_split: list[_SplitNode]
) -> None:
    """Split each node at the key whose cumulative bytes are closest to the ideal shard boundary."""
    root = tree[0]
    target_offsets = [
        root.size * (n.first + n.shards // 2) // root.shards - n.before for n in tree
    ]
    while True:
        median_bins = _find_median_bins(assigned_df, tree, target_offsets)
        for node in nodes_to_split:
            node.low, node.high = (
                median_bins[node.left].low,
                median_bins[node.left].high,
            )
        if all(node.low == node.high for node in nodes_to_split):
            break
    for node in nodes_to_split:
        median = median_bins[node.left]
        left_shards = node.shards // 2
        goes_right = 2 * (median.through - target_offsets[node.left]) > median.size
        node.cut, left_size = (
            node.low - goes_right,
            median.through - median.size * goes_right,
        )
        node.left, node.right = len(tree), len(tree) + 1
        tree.append(
            _SplitNode(
                node.first, left_shards, node.before, left_size, node.left, node.left
            )
        )
        right_fields = (
            node.first + left_shards,
            node.shards - left_shards,
            node.before + left_size,
            node.size - left_size,
        )
        tree.append(_SplitNode(*right_fields, node.right, node.right))


def _find_median_bins(
    assigned_df: DataFrame, tree: list[_SplitNode], target_offsets: list[int]
) -> dict[int, Row]:
    """Return, per node, the first histogram bin whose cumulative bytes reach the target offset."""
    dimension, low, high = _fields(tree, "node", "dimension", "low", "high")
    target_expr = f"{_array_literal(min(target, node.size) for target, node in zip(target_offsets, tree))}[node]"
    bin_expr = f"""CASE WHEN key < {low} THEN -1 WHEN key > {high} THEN {_NUM_BINS}
        ELSE (key - {low}) DIV (({high} - {low}) DIV {_NUM_BINS} + 1) END"""
    histogram_df = (
        assigned_df.selectExpr("node", "size", f"keys[int({dimension})] AS key")
        .groupBy("node", F.expr(bin_expr).alias("bin"))
        .agg(
            F.sum("size").alias("size"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        .selectExpr(
            "*", f"sum(size) {over(['node'], 'bin', CUMULATIVE_FRAME)} AS through"
        )
    )
    candidate_bins = histogram_df.filter(f"through >= {target_expr}").groupBy("node")
    return dict(
        candidate_bins.agg(F.expr("min(struct(through, size, low, high))")).collect()
    )
