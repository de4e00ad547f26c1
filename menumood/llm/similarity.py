"""Approximate (sketch-based) and exact Jaccard similarity of hashed sets within a single task."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from menumood.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    slice_by_size,
    concat_ranges,
)
from menumood.llm.components import merge_roots

EMPTY_BIN = np.iinfo(np.uint64).max
_MAX_CELLS_PER_CHUNK = 2**21
# Approximate number of cells a matmul computes in the time it takes to count one shared element.
_MATMUL_SPEEDUP = 500


def similarity_sketches(sets: Ragged, sketch_size: int) -> np.ndarray:
    """Compute a MinHash-style sketch of ``sketch_size`` values for each set.

    Two sketches match at any given position with probability equal to the sets' Jaccard similarity.

    In each of the first ``sketch_size`` rounds, every element is hashed to a bin. In each of the
    next ``sketch_size`` rounds, all elements go to the same bin, so no bin stays empty. A bin keeps
    the minimum value from its earliest round. Later rounds cannot change a full sketch, so
    completed sets are dropped and the few remaining small sets run in growing batches of rounds.
    """
    sketches = np.full((len(sets.sizes()), sketch_size), EMPTY_BIN, np.uint64)
    elements = sets.values
    set_ids = sets.owners()
    rounds_done = 0
    while len(elements):
        stride = max(
            1,
            min(
                rounds_done,
                2 * sketch_size - rounds_done,
                _MAX_CELLS_PER_CHUNK // len(elements),
            ),
        )
        rounds = np.arange(rounds_done, rounds_done + stride, dtype=np.uint64)[:, None]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bins = np.where(
            rounds < sketch_size,
            (hashes >> 44) * sketch_size >> 20,
            rounds - sketch_size,
        ).view(np.int64)
        values = rounds << 44 | hashes & (2**44 - 1)
        np.minimum.at(
            sketches.ravel(), (set_ids * sketch_size + bins).ravel(), values.ravel()
        )
        unfinished = (sketches.max(axis=1) == EMPTY_BIN)[set_ids]
        elements = elements[unfinished]
        set_ids = set_ids[unfinished]
        rounds_done = rounds_done + stride
    return sketches


def cluster_similar_sets(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Return the lowest set index in each set's connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold``.
    """
    sizes = np.maximum(sets.sizes(), 1)
    numerator, denominator = threshold.as_integer_ratio()
    roots = np.arange(len(sizes))
    for rows, intersections in pairwise_intersection_sizes(sets):
        is_similar = (numerator + denominator) * intersections >= numerator * (
            sizes[rows, None] + sizes
        )
        src, dst = np.nonzero(is_similar & (roots[rows, None] != roots))
        roots = merge_roots(roots, src + rows.start, dst)
        if not roots.any():
            break
    return roots


def pairwise_intersection_sizes(sets: Ragged) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the matrix of exact intersection sizes in row chunks; only off-diagonal cells are valid.

    Frequent elements are counted by matrix multiplication, and rare ones with an inverted index.
    """
    num_sets = len(sets.sizes())
    set_ids = sets.owners()
    _, codes, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    postings = set_ids[np.argsort(codes)]
    offsets = np.cumsum(frequencies) - frequencies
    is_frequent = (frequencies > 1) & (frequencies**2 * _MATMUL_SPEEDUP > num_sets**2)
    matrix = np.zeros(
        (num_sets, is_frequent.sum()), np.float32 if len(codes) < 2**24 else np.float64
    )
    dense_mask = is_frequent[codes]
    matrix[set_ids[dense_mask], (np.cumsum(is_frequent) - 1)[codes[dense_mask]]] = 1
    sparse_mask = ~dense_mask & (frequencies > 1)[codes]
    set_ids = set_ids[sparse_mask]
    codes = codes[sparse_mask]
    for rows in slice_by_size(np.full(num_sets, num_sets), _MAX_CELLS_PER_CHUNK):
        intersections = (matrix[rows] @ matrix.T).astype(np.int64)
        entries = slice(*np.searchsorted(set_ids, [rows.start, rows.stop]))
        for chunk in slice_by_size(frequencies[codes[entries]], _MAX_CELLS_PER_CHUNK):
            row_ids = set_ids[entries][chunk] - rows.start
            chunk_codes = codes[entries][chunk]
            col_ids = postings[
                concat_ranges(offsets[chunk_codes], frequencies[chunk_codes])
            ]
            np.add.at(
                intersections.ravel(),
                np.repeat(row_ids * num_sets, frequencies[chunk_codes]) + col_ids,
                1,
            )
        yield rows, intersections
