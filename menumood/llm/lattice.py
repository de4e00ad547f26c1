"""Subword segmentation lattices and the forward-backward algorithm over them."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from menumood.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    segment_positions,
)
from menumood.llm.words import SPACE

_LOG_ZERO = np.float32(-1e30)
# The alphabet is the 256 byte values plus an end-of-word symbol.
_WORD_END, _SYMBOLS = 256, 257
_SEGMENT_BYTES = 256


class Lattice(NamedTuple):
    """Segmentation lattice of a batch of words, with an edge for each occurrence of a piece.

    Every path passes through any position that no piece spans, so the sum over all paths is the
    product of the sums on either side. Long words are split at such positions into segments, which
    run from position ``firsts`` to ``lasts``. ``depths`` holds each position's offset within its
    segment, and word ``k`` consists of segments ``bounds[k]`` to ``bounds[k + 1]`` (exclusive).
    """

    bounds: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    depths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def stretches(self) -> np.ndarray:
        """Return the segment index of each edge."""
        return np.repeat(np.arange(len(self.firsts)), self.lasts - self.firsts + 1)[
            self.starts
        ]

    def words(self) -> np.ndarray:
        """Return the word index of each edge."""
        return Ragged(self.firsts, self.bounds).owners()[self.stretches()]

    def totals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of each word's total path weight, given the log weights of the edges."""
        return Ragged(self.forward(log_weights)[self.lasts], self.bounds).sums(
            np.float64
        )

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of paths to each position from its segment's start."""
        return _log_path_sums(
            self.firsts, self.depths, self.starts, self.ends, log_weights
        )

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge within its word."""
        forward = self.forward(log_weights)
        backward = _log_path_sums(
            self.lasts, -self.depths, self.ends, self.starts, log_weights
        )
        edge_scores = forward[self.starts] + log_weights + backward[self.ends]
        return np.exp(edge_scores - forward[self.lasts][self.stretches()])


class PieceTrie:
    """Byte-level trie of a vocabulary, in which transition ``k`` leads to node ``k + 1``."""

    def __init__(self, pieces: list[bytes]):
        transitions, piece_by_node = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(
                    node * _SYMBOLS + byte, len(transitions) + 1
                )
            piece_by_node[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)]
        )

    def lattice(self, word_bytes: Ragged) -> Lattice:
        """Build the lattice by walking the trie from every position of the space-prefixed words."""
        sizes = word_bytes.sizes()
        bounds = sizes_to_offsets(sizes + 2)
        symbols = np.full(bounds[-1], _WORD_END)
        symbols[bounds[:-1]] = SPACE
        symbols[concat_ranges(bounds[:-1] + 1, sizes)] = word_bytes.values
        starts = np.flatnonzero(symbols != _WORD_END)
        nodes, edges = np.zeros_like(starts), []
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes * _SYMBOLS + symbols[starts + len(edges)])
                + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = self._piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                (starts[matches], starts[matches] + len(edges) + 1, pieces[matches])
            )
        return _build_segmented_lattice(bounds, *map(np.concatenate, zip(*edges)))


def _build_segmented_lattice(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
) -> Lattice:
    """Split long words at positions no edge spans, duplicating each as a segment end and start."""
    segment_bounds = bounds
    if np.diff(bounds).max() > _SEGMENT_BYTES:
        opened, closed = (
            np.bincount(positions, minlength=bounds[-1])
            for positions in (starts + 1, ends)
        )
        is_past_limit = segment_positions(np.diff(bounds)) >= _SEGMENT_BYTES
        candidates = np.flatnonzero(is_past_limit & (np.cumsum(opened - closed) == 0))
        splits = candidates[np.diff(candidates // _SEGMENT_BYTES, prepend=-1) > 0]
        starts, ends = starts + splits.searchsorted(
            starts, "right"
        ), ends + splits.searchsorted(ends)
        bounds = bounds + splits.searchsorted(bounds)
        segment_bounds = np.union1d(bounds, splits + np.arange(len(splits)) + 1)
    sizes = np.diff(segment_bounds)
    depths = segment_positions(sizes).astype(np.min_scalar_type(-sizes.max()))
    segment_fields = (
        segment_bounds.searchsorted(bounds),
        segment_bounds[:-1],
        segment_bounds[1:] - 1,
    )
    return Lattice(*segment_fields, depths, starts, ends, pieces)


def _log_path_sums(
    origins: np.ndarray,
    levels: np.ndarray,
    tails: np.ndarray,
    heads: np.ndarray,
    log_weights: np.ndarray,
) -> np.ndarray:
    """Return the log of the total weight of all paths to each position from its segment's origin.

    Edges that leave positions at the same level never share a target, so all segments can be
    updated together, one level at a time.
    """
    dtype = np.float64 if int(np.ptp(levels)) > 2 * _SEGMENT_BYTES else np.float32
    log_sums = np.full((len(levels), *log_weights.shape[1:]), _LOG_ZERO, dtype)
    log_sums[origins] = 0
    edge_levels = levels[tails]
    order = np.argsort(edge_levels, kind="stable")
    for edges in np.split(order, np.flatnonzero(np.diff(edge_levels[order])) + 1):
        targets = heads[edges]
        current = log_sums.take(targets, axis=0)
        incoming = log_sums.take(tails[edges], axis=0) + log_weights.take(edges, axis=0)
        # Compute logaddexp using operations that NumPy vectorises.
        ratio = np.exp(-np.minimum(np.abs(current - incoming), 30))
        log_sums[targets] = np.maximum(current, incoming) + np.log(1 + ratio)
    return log_sums
