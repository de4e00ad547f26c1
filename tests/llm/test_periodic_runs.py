"""Test periodic runs and longest common extensions (LCE) against brute-force comparison."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menumood.llm.extensions import DIFFERENCE_COVER, MODULUS, LCEIndex
from menumood.llm.periodic_runs import find_runs, remove_repeats
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    find_maximal_runs,
    random_text,
    collapse_repeats,
)
from tests.support import assert_same_rows

REPEATS = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 60)
)


def reference_row(doc_id, text, min_words=12):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = find_maximal_runs(words, min_words)
    return doc_id, len(words), runs, collapse_repeats(words, runs)


def collect_periodic_runs(docs, **options):
    rows = find_runs(docs, **options).collect()
    return [
        (i, n, [tuple(run) for run in runs], collapsed)
        for i, n, runs, collapsed in rows
    ]


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@settings(deadline=None, max_examples=60)
@given(st.lists(REPEATS, min_size=1, max_size=5))
def test_lce_index_matches_direct_comparison(parts):
    symbols = [symbol for unit, repeats in parts for symbol in unit * repeats]
    pairs = np.random.default_rng(0).integers(len(symbols) + 1, size=(500, 2))
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    expected = [len(os.path.commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert LCEIndex(np.array(symbols))(*pairs.T).tolist() == expected


@pytest.mark.parametrize("min_words", [2, 12, 40])
def test_finds_all_nested_and_overlapping_runs(frame, min_words):
    rng, fibonacci = random.Random(3), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])

    def make_nested_runs(depth):
        if not depth:
            return rng.choices(["a", "b", "A", "é\u00a0", "🌮"], k=rng.randint(1, 3))
        return make_nested_runs(depth - 1) * rng.randint(1, 5) + make_nested_runs(
            rng.randrange(depth)
        )

    texts = [
        rng.choice([" ", "\n", " \t\x0b"]).join(make_nested_runs(i % 4))
        for i in range(300)
    ]
    texts += [" ".join(word) for word in fibonacci] + ["a " * n for n in range(45)]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(30)]
    expected = [reference_row(i, text, min_words) for i, text in enumerate(texts)]
    assert sum(len(runs) for _, _, runs, _ in expected) > 100
    assert_same_rows(
        collect_periodic_runs(frame(enumerate(texts)), min_words=min_words), expected
    )


def test_handles_edge_case_rows_and_empty_input(frame):
    assert_same_rows(
        collect_periodic_runs(frame(EDGE_CASE_ROWS)),
        [reference_row(*row) for row in EDGE_CASE_ROWS],
    )
    assert collect_periodic_runs(frame([])) == []


def test_handles_very_long_texts_and_periods_without_truncation(frame):
    passage = random_text(1, 100_000)
    rows = [(1, "la " * 300_000), (2, f"x {passage} {passage} y")]
    assert sorted(collect_periodic_runs(frame(rows))) == [
        (1, 300_000, [(0, 300_000, 1)], "la"),
        (2, 200_002, [(1, 200_000, 100_000)], f"x {passage} y"),
    ]


def reference_remove_repeats(text):
    if text is None:
        return None
    words_with_whitespace = re.findall(r"[ \t-\r]*[^ \t-\r]+", text)
    runs = find_maximal_runs(re.findall(r"[^ \t-\r]+", text), 12)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    cleaned = "".join(
        word for i, word in enumerate(words_with_whitespace) if i not in dropped_indices
    )
    return cleaned + text[sum(map(len, words_with_whitespace)) :]


def test_remove_repeats_preserves_whitespace_and_other_columns(frame):
    rng = random.Random(5)

    def make_repetitive_text():
        parts = (rng.choices(["a", "é", "🌮"], k=rng.randint(1, 4)) for _ in range(4))
        words = [word for part in parts for word in part * rng.randint(1, 7)]
        return "".join(
            word + rng.choice([" ", "\n", "\r\n\t"]) for word in ["", *words]
        )

    rows = [*((i, make_repetitive_text()) for i in range(200)), *EDGE_CASE_ROWS]
    expected = [(doc_id, reference_remove_repeats(text)) for doc_id, text in rows]
    assert 10 < len(set(rows) & set(expected)) < 100
    passage = random_text(1, 100_000)
    cleaned = remove_repeats(frame([*rows, (-1, f"x\n{passage}\n{passage}\n\ny")]))
    assert cleaned.columns == frame([]).columns
    actual = cleaned.select("doc_id", "text").collect()
    assert_same_rows(actual, [*expected, (-1, f"x\n{passage}\n\ny")])


def test_remove_repeats_leaves_empty_and_blank_input_unchanged(frame):
    assert remove_repeats(frame([])).collect() == []
    blank_df = remove_repeats(frame(EDGE_CASE_ROWS[:3])).select("doc_id", "text")
    assert_same_rows(blank_df.collect(), EDGE_CASE_ROWS[:3])
