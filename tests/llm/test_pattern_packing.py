"""Test pattern packing: fitting and planning against brute force, chunks by round trip."""

import bisect
import zlib
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menumood.llm import length_patterns, queries
from menumood.llm.length_patterns import (
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_patterns,
)
from menumood.llm.packing import assemble_sequences
from menumood.llm.pattern_packing import pack_by_patterns
from menumood.llm.tokens import tokenizer_path
from menumood.operators import skew
from tests.llm.samples import EDGE_CASE_ROWS, random_text
from tests.llm.test_packing import WORD_BPE, decode_token_ids, reference_token_ids
from tests.support import assert_same_rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def reference_chunks(rows, separator, chunk_size):
    documents = zip(
        rows,
        ([*ids, separator] for ids in reference_token_ids(text for _, text in rows)),
    )
    return [
        (doc_id, start, ids[start : start + chunk_size])
        for (doc_id, _), ids in documents
        for start in range(0, len(ids), chunk_size)
    ]


def test_enumerates_all_patterns_of_up_to_three_observed_lengths():
    histogram = np.bincount([1, 2, 3, 5, 8, 9, 10, 11, 12, 17, 20])
    lengths = [*np.flatnonzero(histogram)[::-1], 0]
    expected = [
        list(p) for p in combinations_with_replacement(lengths, 3) if sum(p) == 20
    ]
    assert sorted(enumerate_exact_patterns(histogram).tolist()) == sorted(expected)


@pytest.mark.parametrize("seed", range(4))
def test_fit_matches_brute_force_non_negative_least_squares(seed):
    histogram = np.r_[0, np.random.default_rng(seed).integers(1, 50, 8)]
    patterns = enumerate_exact_patterns(histogram)
    tokens = np.arange(9)
    matrix = np.array(
        [np.bincount(pattern, minlength=9) * tokens for pattern in patterns]
    ).T
    errors = []
    for size in range(1, 9):
        for support in map(list, combinations(range(len(patterns)), size)):
            repeats = np.linalg.lstsq(matrix[:, support], histogram * tokens)[0]
            if repeats.min() >= 0:
                errors.append(
                    np.linalg.norm(matrix[:, support] @ repeats - histogram * tokens)
                )
    fitted = fit_repeat_counts(patterns, histogram, steps=20_000)
    error = np.linalg.norm(matrix @ fitted - histogram * tokens)
    assert fitted.min() >= 0 and error == pytest.approx(min(errors), abs=0.01)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40))
def test_plan_assigns_every_chunk_once_within_capacity(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])).items():
        assert sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("median", [60, 300, 650, 1200])
def test_packing_efficiency_is_close_to_best_fit_decreasing(median):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(median), 0.8, 20_000).astype(int)
        % 2048
        + 1
    )
    plan = plan_patterns(np.bincount(lengths, minlength=2049))
    assert plan.total() <= 1.002 * best_fit_decreasing(lengths.tolist(), 2048)


def test_fit_reduces_sequence_count_when_no_short_chunks_fill_gaps():
    lengths = np.random.default_rng(1).integers(450, 950, 30_000)
    histogram = np.bincount(lengths, minlength=2049)
    count_without_fit = sum(
        n for _, n in length_patterns.residual_patterns(histogram.tolist())
    )
    assert (
        plan_patterns(histogram).total()
        < count_without_fit
        < best_fit_decreasing(lengths.tolist(), 2048)
    )


def test_packs_sample_documents_losslessly_with_little_padding(
    spark, medium_dir, given
):
    rows = [(row["doc_id"], row["text"]) for row in given("documents")]
    expected = [
        (doc_id, start // 2048, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in reference_chunks(rows, 0, 2048)
    ]
    chunks = queries.best_fit_sequences(spark, medium_dir).orderBy("offset").collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    token_counts = Counter()
    for chunk in chunks:
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) <= 2048 and sorted(token_counts) == list(
        range(len(token_counts))
    )
    assert len(token_counts) <= 1.01 * token_counts.total() / 2048


@pytest.mark.parametrize("limit", [10**6, 10])
def test_round_trips_edge_case_rows_and_skewed_lengths(frame, monkeypatch, limit):
    for name in ("MAX_BROADCAST_BYTES", "MAX_ROWS_PER_KEY", "MAX_ROWS_PER_WINDOW"):
        monkeypatch.setattr(skew, name, limit)
    rows = [
        (1, random_text(1, 20_000)),
        (2, "a " * 63),
        (3, "a " * 64),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (i, random_text(i, i % 9) if i % 2 else "the same text") for i in range(4, 300)
    ]
    chunks = pack_by_patterns(
        frame(rows), tokenizer_path(WORD_BPE), 49407, sequence_length=64
    )
    restored = [
        (doc_id, start, decode_token_ids(sequence.ids)[offset : offset + length])
        for sequence in assemble_sequences(
            chunks, padding=0, sequence_length=64
        ).collect()
        for offset, length, doc_id, start in sequence.boundaries
    ]
    assert_same_rows(restored, reference_chunks(rows, 49407, 64))


def test_empty_input_returns_no_chunks(frame):
    assert (
        pack_by_patterns(frame([]), tokenizer_path(WORD_BPE), separator=0).collect()
        == []
    )
