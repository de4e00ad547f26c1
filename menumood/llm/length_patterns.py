"""Plan sequence packing from a histogram of chunk lengths (Krell et al., 2021).

Enumerates patterns of up to three lengths that fill a sequence exactly, then uses non-negative
least squares to fit their repeat counts to the histogram. The counts are rounded, and the residual
chunks are packed with minimum slack. Time and memory depend on the sequence length, not on the
number of documents.

A histogram is an array whose entry ``n`` counts the chunks of ``n`` tokens; its last index is the
sequence length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]

# Maximum number of three-length patterns fitted per longest length. Anything the fitted patterns
# do not cover is packed as residual, so this only trades runtime for packing efficiency.
TRIPLES_PER_LENGTH = 48
FIT_ITERATIONS = 300


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per pattern, covering every chunk exactly once."""
    patterns = enumerate_exact_patterns(histogram)
    target_repeats = np.rint(fit_repeat_counts(patterns, histogram))
    remaining, plan = histogram.tolist(), Counter()
    for lengths, repeats in zip(
        patterns[target_repeats > 0].tolist(),
        target_repeats[target_repeats > 0].tolist(),
    ):
        pattern = tuple(filter(None, lengths))
        plan[pattern] += _consume_pattern(remaining, pattern, int(repeats))
    for pattern, repeats in residual_patterns(remaining):
        plan[pattern] += repeats
    return +plan


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return descending triples of observed lengths that fill a sequence; 0 is an unused slot."""
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    counts = histogram.astype(np.float64)
    patterns = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(histogram)[::-1].tolist():
        space = capacity - first
        if space == 0 or (space <= first and histogram[space]):
            patterns.append([[first, space, 0]])
        second_lengths = np.arange((space + 1) // 2, min(first, space - 1) + 1)
        # Seeded weighted sampling favours frequent lengths while still including rarer ones.
        scores = (
            counts[second_lengths]
            * counts[space - second_lengths]
            / rng.exponential(size=len(second_lengths))
        )
        top_indices = np.argsort(-scores)[
            : min(TRIPLES_PER_LENGTH, np.count_nonzero(scores))
        ]
        selected = np.sort(second_lengths[top_indices])
        patterns.append(
            np.column_stack([np.full(len(selected), first), selected, space - selected])
        )
    return np.concatenate(patterns)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_ITERATIONS
) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the squared histogram error, in tokens.

    Weighting by tokens leaves short chunks in the residual rather than long ones, which are harder
    to pack. The multiplicative update of Daube-Witherspoon and Muehllehner (1986) keeps the counts
    non-negative and never increases the error.
    """
    slot_lengths = patterns.T.copy()
    weights = np.arange(len(histogram), dtype=np.float64) ** 2
    numerator = (weights * histogram)[slot_lengths].sum(axis=0)
    repeats = np.where(slot_lengths[-1] > 0, 1.0, TRIPLES_PER_LENGTH)
    for _ in range(steps):
        fitted = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slot_lengths
        )
        repeats *= numerator / (weights * fitted)[slot_lengths].sum(axis=0)
    return repeats


def residual_patterns(remaining: list[int]) -> Iterator[tuple[Pattern, int]]:
    """Consume a histogram in place, packing the longest chunk first with minimum slack."""
    capacity = len(remaining) - 1
    for longest in range(capacity, 0, -1):
        while remaining[longest]:
            pattern = (
                longest,
                *_best_fill_lengths(remaining, longest, capacity - longest),
            )
            yield pattern, _consume_pattern(remaining, pattern, remaining[longest])


def _consume_pattern(remaining: list[int], pattern: Pattern, max_repeats: int) -> int:
    """Subtract ``pattern`` from the histogram up to ``max_repeats`` times and return the count."""
    repeats = min(
        max_repeats,
        *(remaining[length] // count for length, count in Counter(pattern).items())
    )
    for length in pattern:
        remaining[length] -= repeats
    return repeats


def _best_fill_lengths(remaining: list[int], longest: int, space: int) -> list[int]:
    """Return the other chunk lengths with the largest sum within ``space``, preferring long ones."""
    # Subset-sum bitset: bit n is set if some of the chunks considered so far add up to n.
    reachable, mask, history = 1, (2 << space) - 1, []
    for length in range(min(longest, space), 0, -1):
        if remaining[length]:
            for _ in range(
                min(remaining[length] - (length == longest), space // length)
            ):
                history.append((length, reachable))
                reachable |= reachable << length & mask
            if reachable >> space:
                break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]
