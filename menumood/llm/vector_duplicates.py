"""Find near-duplicate embeddings with an exact, tiled cosine similarity search and PCA pruning.

Unit vectors are projected onto their principal axes, so the leading coordinates explain the most
variance. They are range-partitioned into blocks by the first coordinate, and each pair of blocks
close enough along it forms a tile. A tile first computes partial dot products over the leading
coordinates. The remainder is bounded by the product of the two suffix norms, so a vector is pruned
as soon as none of its candidate pairs can reach the threshold.

No match is missed, so compute cost is quadratic in the number of distinct vectors that the first
coordinate cannot separate. Shuffle volume is not: each block is written once to shared storage,
and tasks receive only block ids. They read the leading coordinates of those blocks, and load full
vectors only if some candidates survive pruning. Tiles emit match counts and a spanning forest
instead of individual pairs.
"""

import functools
import math
from collections.abc import Callable, Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.llm.arrays import Ragged, sizes_to_offsets
from menumood.llm.components import connected_components, merge_roots
from menumood.llm.corpus import salted_join, resolve_filesystem, materialize_to_parquet
from menumood.workspace import checkpoint, new_scratch_path, get_shuffle_partitions

THRESHOLD = 0.9
BLOCK_BYTES = 16 * 2**20
# Approximate maximum number of cells in the principal axes matrix. High-dimensional vectors use
# only their leading axes, and the residual counts towards the suffix norm.
AXIS_CELLS = 2**20
# Cumulative explained variance fractions at which the pruning bound is checked.
PRUNING_FRACTIONS = (0.4, 0.6, 0.8)

_TILE_SIZE = 512
_BLOCKS_PER_BAND = 12
_POWER_ITERATIONS = 2
# Bounds are single precision, so a pair is pruned only if it falls short by more than this.
_PRUNING_TOLERANCE = 1e-3
_MATCH_SCHEMA = "digest string, n_links bigint, node bigint, parent bigint"


class PrincipalAxes(NamedTuple):
    """Principal axes and their pruning points.

    ``directions`` holds orthonormal columns in descending order of variance. ``stops`` lists the
    numbers of coordinates after which the pruning bound is checked.
    """

    directions: np.ndarray
    stops: list[int]


def find_vector_duplicates(
    embeddings: DataFrame, threshold: float = THRESHOLD, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``threshold``. ``component_id`` is the minimum id in the connected component, and the
    row with that id is kept. ``block_bytes`` bounds task memory and does not affect the result.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other. Rows with a
    null id are excluded from matching and kept with a null component. Vectors may have any
    dimension. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    is_valid_expr = """vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"""
    digest_expr = (
        "concat(hex(xxhash64(vector)), '-', hex(xxhash64(size(vector), vector)))"
    )
    element_type = (
        "float" if ("embedding", "array<float>") in embeddings.dtypes else "double"
    )
    rows = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    rows = rows.selectExpr("*", f"IF({is_valid_expr}, {digest_expr}, NULL) AS digest")
    vectors = rows.filter("digest IS NOT NULL")
    rows = checkpoint(rows.drop("vector"))
    distinct_vectors = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    distinct_vectors = materialize_to_parquet(distinct_vectors, "vectors")

    exact_matches = distinct_vectors.selectExpr(
        "digest", "copies - 1 AS n_links", "node", "node AS parent"
    )
    matches = [
        exact_matches,
        *_compare_by_vector_length(distinct_vectors, threshold, block_bytes),
    ]
    matches = materialize_to_parquet(
        functools.reduce(DataFrame.unionByName, matches), "links"
    )
    totals = matches.groupBy("digest").agg(
        F.sum("n_links").alias("n_links"), F.min("node").alias("original")
    )
    totals = materialize_to_parquet(totals, "totals")
    key_counts = distinct_vectors.selectExpr("digest", "copies AS count")
    link_counts = checkpoint(
        salted_join(rows.dropna(subset="digest"), totals, "digest", key_counts)
    )
    duplicate_edges = link_counts.selectExpr("vec_id AS node", "original AS parent")
    components = connected_components(
        matches.select("node", "parent").unionByName(duplicate_edges)
    )
    invalid_rows = rows.filter("digest IS NULL").selectExpr("vec_id", "0L AS n_links")
    link_counts = link_counts.select("vec_id", "n_links").unionByName(invalid_rows)
    return link_counts.join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def _compare_by_vector_length(
    vectors: DataFrame, threshold: float, block_bytes: int
) -> Iterator[DataFrame]:
    dim_counts = vectors.groupBy(F.size("vector")).count().filter("count > 1")
    for dim, count in dim_counts.collect():
        same_dim_vectors = vectors.filter(f"size(vector) = {dim}")
        blocks_for_parallelism = min(
            math.sqrt(2 * get_shuffle_partitions(vectors.sparkSession)),
            count / _TILE_SIZE,
        )
        num_blocks = math.ceil(
            max(count * 8 * max(dim, 64) / block_bytes, blocks_for_parallelism)
        )
        yield _compared(
            same_dim_vectors,
            compute_principal_axes(same_dim_vectors, dim),
            num_blocks,
            threshold,
        )


def _to_matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _rescale_vectors(column: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two (no rounding) so squaring won't overflow or underflow."""
    vectors = _to_matrix(column).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(column: pa.Array) -> np.ndarray:
    vectors = _rescale_vectors(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _runs(
    unit_vectors: np.ndarray, directions: np.ndarray, stops: list[int]
) -> list[np.ndarray]:
    """Split the principal coordinates into segments at ``stops``, appending each one's suffix norm."""
    projected = unit_vectors @ directions[:, : stops[-1]]
    suffix_norms = np.sqrt((1 - np.cumsum(projected**2, axis=1)).clip(0))
    return [
        np.column_stack([projected[:, start:stop], suffix_norms[:, stop - 1]]).astype(
            np.float32
        )
        for start, stop in pairwise([0, *stops])
    ]


def compute_principal_axes(vectors: DataFrame, dim: int) -> PrincipalAxes:
    """Compute the principal axes of ``vector``, using subspace iteration for high dimensions."""
    num_axes = min(dim, max(1, AXIS_CELLS // dim))
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, num_axes))).Q
    for _ in range(_POWER_ITERATIONS if num_axes < dim else 0):
        basis = np.linalg.qr(_scatter_matrix_product(vectors, basis)[0]).Q
    scatter_product, total_variance = _scatter_matrix_product(vectors, basis)
    variances, rotation = np.linalg.eigh(basis.T @ scatter_product)
    cumulative_variance = np.cumsum(variances[::-1].clip(0))
    stops = np.minimum(
        np.searchsorted(
            cumulative_variance, np.multiply(PRUNING_FRACTIONS, total_variance)
        )
        + 1,
        num_axes,
    )
    return PrincipalAxes(basis @ rotation[:, ::-1], sorted(set(stops.tolist())))


def _scatter_matrix_product(
    vectors: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return ``S @ basis`` and the trace of ``S``, the scatter matrix of the unit vectors."""
    shape = np.add(basis.shape, 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            unit_vectors = _l2_normalise(batch["vector"])
            ones = np.ones((len(batch), 1))
            moments += np.hstack([unit_vectors, ones]).T @ np.hstack(
                [unit_vectors @ basis, ones]
            )
        cells = np.flatnonzero(moments)
        yield pa.record_batch({"cell": cells, "total": moments.ravel()[cells]})

    cell_totals = vectors.select("vector").mapInArrow(
        accumulate_moments, "cell bigint, total double"
    )
    cell_totals = (
        cell_totals.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    moments = np.zeros(shape)
    moments.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    sums, count = moments[:-1, -1], moments[-1, -1]
    return (
        moments[:-1, :-1] - np.outer(sums, sums @ basis) / count,
        count - sums @ sums / count,
    )


def _write_blocks(
    vectors: DataFrame, axes: PrincipalAxes, num_blocks: int
) -> tuple[str, np.ndarray]:
    """Write the vectors and their ``leading`` segment to Parquet, partitioned by block.

    Returns the output directory and the block boundaries.
    """
    directions = axes.directions[:, : axes.stops[0]].copy()

    @F.arrow_udf("double")
    def first_coordinate(column: pa.Array) -> pa.Array:
        return pa.array((_l2_normalise(column) * directions[:, 0]).sum(axis=1))

    @F.arrow_udf("array<float>")
    def leading_segment(column: pa.Array) -> pa.Array:
        (segment,) = _runs(_l2_normalise(column), directions, [directions.shape[1]])
        return Ragged(
            segment.ravel(), np.arange(len(segment) + 1) * segment.shape[1]
        ).to_lists()

    # A tiny hash-based jitter breaks ties, so vectors at one position can be split across blocks.
    jitter = F.xxhash64("digest") * (_PRUNING_TOLERANCE / 2**64)
    with_position = vectors.withColumn("position", first_coordinate("vector") + jitter)
    quantiles = [block / num_blocks for block in range(1, num_blocks)]
    boundaries = np.array(
        with_position.approxQuantile("position", quantiles, 0.05 / num_blocks)
        if quantiles
        else []
    )

    @F.arrow_udf("bigint")
    def assign_block(position: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, position.to_numpy()))

    blocks_dir = new_scratch_path(vectors.sparkSession, "blocks")
    partitioned = (
        with_position.withColumn("block", assign_block("position"))
        .drop("position")
        .repartition("block")
    )
    partitioned.withColumn("leading", leading_segment("vector")).write.partitionBy(
        "block"
    ).parquet(blocks_dir)
    return blocks_dir, boundaries


def _compared(
    vectors: DataFrame, axes: PrincipalAxes, num_blocks: int, threshold: float
) -> DataFrame:
    spark = vectors.sparkSession
    blocks_dir, boundaries = _write_blocks(vectors, axes, num_blocks)
    # Matching unit vectors are at most this far apart, so no coordinate can differ by more.
    max_distance = math.sqrt(2 - 2 * threshold) + 2 * _PRUNING_TOLERANCE
    last_block_in_range = np.searchsorted(
        boundaries, np.append(boundaries, np.inf) + max_distance
    )
    broadcast_axes = spark.sparkContext.broadcast(tuple(axes))
    # Each task compares two bands of blocks, so every block it reads is reused across many tiles.
    band_size = int(
        np.clip(
            num_blocks / math.sqrt(4 * get_shuffle_partitions(spark)),
            1,
            _BLOCKS_PER_BAND,
        )
    )
    bands = [
        range(start, min(start + band_size, num_blocks))
        for start in range(0, num_blocks, band_size)
    ]
    pair_offsets = sizes_to_offsets(
        [
            last_block_in_range[band[-1]] // band_size - k + 1
            for k, band in enumerate(bands)
        ]
    )

    def compare_band_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            k = np.searchsorted(pair_offsets, pair_id, "right") - 1
            read_block = _make_block_reader(blocks_dir)
            for col_block, row_block in product(
                bands[k + pair_id - pair_offsets[k]], bands[k]
            ):
                if row_block <= col_block <= last_block_in_range[row_block] and (
                    candidates := _prune_candidates(
                        read_block, row_block, col_block, threshold
                    )
                ):
                    yield from _link_tile_duplicates(
                        candidates,
                        row_block,
                        col_block,
                        PrincipalAxes(*broadcast_axes.value),
                        threshold,
                    ).to_batches()

    num_tasks = int(pair_offsets[-1])
    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        compare_band_pairs, _MATCH_SCHEMA
    )


def _make_block_reader(blocks_dir: str) -> Callable[..., pa.Table | None]:
    """Return a function that reads selected columns of a block, or None if the block is empty.

    Reads go through an LRU cache large enough to hold a band of blocks.
    """
    fs, path = resolve_filesystem(blocks_dir)
    if fs.get_file_info(path).type == FileType.NotFound:
        raise FileNotFoundError(f"{blocks_dir} is not shared with this executor")

    @functools.lru_cache(2 * _BLOCKS_PER_BAND + 4)
    def read_block(block: int, *columns: str) -> pa.Table | None:
        block_path = f"{path}/block={block}"
        if fs.get_file_info(block_path).type == FileType.NotFound:
            return None
        return pq.read_table(
            block_path, columns=list(columns), filesystem=fs, use_threads=False
        )

    return read_block


def _prune_candidates(
    read_block: Callable, row_block: int, col_block: int, threshold: float
) -> pa.Table | None:
    """Return the tile's vectors that survive pruning on the leading coordinates, or None."""
    leading_tables = [read_block(block, "leading") for block in (row_block, col_block)]
    if not all(leading_tables):
        return None
    rows, columns = (
        _to_matrix(table["leading"].combine_chunks()) for table in leading_tables
    )
    masks = {
        row_block: np.full(len(rows), row_block == col_block),
        col_block: np.full(len(columns), row_block == col_block),
    }
    if row_block != col_block:
        for row_start, col_start in product(
            range(0, len(rows), _TILE_SIZE), range(0, len(columns), _TILE_SIZE)
        ):
            row_slice = slice(row_start, row_start + _TILE_SIZE)
            col_slice = slice(col_start, col_start + _TILE_SIZE)
            is_candidate = (
                rows[row_slice] @ columns[col_slice].T >= threshold - _PRUNING_TOLERANCE
            )
            masks[row_block][row_slice] |= is_candidate.any(axis=1)
            masks[col_block][col_slice] |= is_candidate.any(axis=0)
    if not masks[row_block].any():
        return None
    parts = [
        read_block(block, "digest", "node", "copies", "vector").filter(masks[block])
        for block in masks
    ]
    block_ids = np.repeat(list(masks), [len(part) for part in parts])
    return pa.concat_tables(parts).append_column("block", pa.array(block_ids))


class Tile:
    """Vectors split into segments of principal coordinates, each with its suffix norm."""

    def __init__(self, column: pa.Array, axes: PrincipalAxes):
        self._vectors = _rescale_vectors(column)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._runs = _runs(
            self._vectors / self._norms[:, None], axes.directions, axes.stops
        )

    def close_pairs(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs with row < column and cosine similarity of at least ``threshold``."""
        lower_triangle = rows[:, None] >= columns if rows[-1] >= columns[0] else False
        partial_dot = np.where(lower_triangle, np.float32(-np.inf), np.float32(0))
        for segment in self._runs:
            upper_bound = segment[rows] @ segment[columns].T
            upper_bound += partial_dot
            is_candidate = upper_bound >= threshold - _PRUNING_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            rows, columns = rows[row_mask], columns[col_mask]
            if not len(rows):
                return rows, columns
            partial_dot = upper_bound[row_mask][:, col_mask] - np.outer(
                segment[rows, -1], segment[columns, -1]
            )
        dot_products = self._vectors[rows] @ self._vectors[columns].T
        cosines = dot_products / np.outer(self._norms[rows], self._norms[columns])
        row_idx, col_idx = np.nonzero(
            (cosines >= threshold) & (rows[:, None] < columns)
        )
        return rows[row_idx], columns[col_idx]


def _link_tile_duplicates(
    candidates: pa.Table,
    row_block: int,
    col_block: int,
    axes: PrincipalAxes,
    threshold: float,
) -> pa.Table:
    """Return the linked row count and union-find root of each vector with a match in the tile."""
    candidates = candidates.sort_by("block")
    tile = Tile(candidates["vector"].combine_chunks(), axes)
    block_ids, nodes, copies = (
        candidates[name].to_numpy() for name in ("block", "node", "copies")
    )
    rows = np.flatnonzero(block_ids == row_block)
    columns = np.flatnonzero(block_ids == col_block)
    link_counts = np.zeros(len(candidates), np.int64)
    roots = np.arange(len(candidates))
    for row_start in range(0, len(rows), _TILE_SIZE):
        for col_start in range(
            row_start if row_block == col_block else 0, len(columns), _TILE_SIZE
        ):
            subtile = (
                rows[row_start : row_start + _TILE_SIZE],
                columns[col_start : col_start + _TILE_SIZE],
            )
            src, dst = tile.close_pairs(*subtile, threshold)
            if len(src):
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                roots = merge_roots(roots, src, dst)
    matches = {
        "digest": candidates["digest"],
        "n_links": link_counts,
        "node": nodes,
        "parent": nodes[roots],
    }
    return pa.table(matches).filter(link_counts > 0)
