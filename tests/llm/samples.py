"""Synthetic text generators and brute-force reference helpers for the corpus tests."""

import random
from collections.abc import Hashable, Iterable, Sequence

import numpy as np

CLASHING_NAMES = (
    *(
        "node",
        "parent",
        "component",
        "component_id",
        "kept",
        "count",
        "family",
        "digest",
    ),
    *(
        "spans",
        "whole",
        "match",
        "old",
        "new",
        "graded",
        "grade",
        "score",
        "item_id",
        "vector",
    ),
    *(
        "size",
        "shard",
        "slot",
        "keys",
        "ids",
        "part",
        "start",
        "length",
        "host",
        "path",
        "rule",
    ),
    "with.dot",
)
# Null, empty and whitespace-only texts, a duplicate row, and a row with a null id.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "twice"),
    (904, "twice"),
    (None, "no id"),
]


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiéñ", k=rng.randint(2, 12))) for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(words(seed, count))


def replace_random_words(original: Sequence[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    edited = list(original)
    for index in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[index] = f"edit{seed}at{index}"
    return " ".join(edited)


def build_shingle_set(tokens: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word shingles; non-empty input shorter than ``width`` is one shingle."""
    shingles = {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    }
    return shingles if tokens else set()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_maximal_runs(
    sequence: Sequence, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each maximal periodic run by trying every period."""
    runs = []
    symbols = np.unique(np.array(sequence, object), return_inverse=True)[1]
    for period in range(1, len(symbols) // 2 + 1):
        matches = np.r_[False, symbols[:-period] == symbols[period:], False]
        spans = np.flatnonzero(np.diff(matches)).reshape(-1, 2) + [0, period]
        for start, end in spans[np.diff(spans)[:, 0] >= max(min_length, 2 * period)]:
            run = symbols[start:end]
            if not any(
                np.array_equal(run[:-lag], run[lag:]) for lag in range(1, period)
            ):
                runs.append((int(start), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_repeats(
    tokens: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> str:
    """Drop the words after the first period of each run and return the joined text."""
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped_indices)
