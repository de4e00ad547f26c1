"""Longest common extension (LCE) queries using a difference cover sample of suffixes.

Only suffixes that start at one of a few residues are sorted (Burkhardt and Kärkkäinen, 2003).
Every distance is a difference of two of these residues, so any two positions can be shifted onto
sampled positions by a common offset below ``MODULUS``. Symbols within that offset are compared
directly. The rest of the LCE is a range minimum over the longest common prefix (LCP) array of the
sampled suffixes, which a sparse table answers in constant time.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every non-zero residue is the difference of exactly one pair.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_END_SENTINEL = -1
_SAMPLE_MASK = np.isin(np.arange(2 * MODULUS) % MODULUS, DIFFERENCE_COVER)
# For each pair of residues, find the smallest shift that moves both onto sampled positions.
_SHIFTED_SAMPLE_MASKS = sliding_window_view(_SAMPLE_MASK, MODULUS)[:MODULUS]
_COVER_SHIFTS = (_SHIFTED_SAMPLE_MASKS[:, None] & _SHIFTED_SAMPLE_MASKS).argmax(axis=2)
_COVER_INDEX = np.cumsum(_SAMPLE_MASK[:MODULUS]) - 1


class LCEIndex:
    """Index for exact LCE queries over a sequence of non-negative 32-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        num_periods = len(symbols) // MODULUS + 2
        # Pad with unique sentinels so that all suffixes are distinct.
        padding = _END_SENTINEL - np.arange((num_periods + 2) * MODULUS - len(symbols))
        self._blocks = sliding_window_view(
            np.append(symbols, padding).astype(np.int32), MODULUS
        )
        samples = (np.arange(num_periods)[:, None] * MODULUS + DIFFERENCE_COVER).ravel()
        prefix_ranks = self._prefix_names(samples)
        self._ranks = prefix_ranks[-1]
        self._minima = _build_sparse_table(
            self._neighbour_extensions(samples, prefix_ranks)
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE of each pair of distinct positions, which may be up to the length."""
        lce = self._compared(left, right)
        shifts = _COVER_SHIFTS[left % MODULUS, right % MODULUS]
        unresolved = np.flatnonzero(lce > shifts)
        shifts = shifts[unresolved]
        left_rank, right_rank = (
            self._rank_at(positions[unresolved] + shifts) for positions in (left, right)
        )
        low = np.minimum(left_rank, right_rank)
        high = np.maximum(left_rank, right_rank)
        level = np.frexp(high - low)[1] - 1
        range_min = np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        lce[unresolved] = shifts + range_min
        return lce

    def _compared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE by direct comparison, capped at ``MODULUS`` symbols."""
        mismatches = np.ones((len(left), MODULUS + 1), bool)
        np.not_equal(
            self._blocks[left], self._blocks[right], out=mismatches[:, :MODULUS]
        )
        return mismatches.argmax(axis=1)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // MODULUS * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % MODULUS]
        ]

    def _prefix_names(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by their first 1, 2, 4, ... blocks until all ranks are unique.

        The position one block after a sample is also sampled, so prefix doubling only needs the
        ranks of sampled suffixes.
        """
        keys = self._blocks[samples].view(f"S{4 * MODULUS}").ravel()
        prefix_ranks = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            prefix_ranks.append(ranks.astype(np.int32))
            if len(unique_keys) == len(samples):
                return prefix_ranks
            # Wraparound is harmless: it only affects suffixes whose ranks are already unique.
            keys = ranks * len(samples) + np.roll(
                ranks, -(len(DIFFERENCE_COVER) << len(prefix_ranks) - 1)
            )

    def _neighbour_extensions(
        self, samples: np.ndarray, prefix_ranks: list[np.ndarray]
    ) -> np.ndarray:
        """Return the LCP of each sampled suffix with the next one in sorted order."""
        order = np.argsort(prefix_ranks[-1])
        left, right = order[:-1], order[1:]
        for level in reversed(range(len(prefix_ranks) - 1)):
            skip = (prefix_ranks[level][left] == prefix_ranks[level][right]) * (
                len(DIFFERENCE_COVER) << level
            )
            left, right = left + skip, right + skip
        block_lcp = samples[left] - samples[order[:-1]]
        return block_lcp + self._compared(samples[left], samples[right])


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table whose entry ``[k, i]`` is ``min(values[i : i + 2**k])``."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
