"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import re
from fractions import Fraction

import numpy as np
import pytest

from menumood.llm import near_duplicates as module
from menumood.llm import queries
from menumood.llm.arrays import Ragged, sizes_to_offsets, mix64
from menumood.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from menumood.llm.similarity import (
    EMPTY_BIN,
    pairwise_intersection_sizes,
    similarity_sketches,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_random_words,
    find_connected_components,
    random_text,
    build_shingle_set,
    words,
)
from tests.support import assert_same_rows


def brute_force_duplicate_groups(rows):
    shingles = {
        i: build_shingle_set(re.findall(rb"\S+", (text or "").encode().lower()))
        for i, text in rows
    }
    edges = []
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edges.append((a, b))
    components = find_connected_components(shingles, edges)
    return [
        (i, len(shingles[i]), component_id, i == component_id)
        for i, component_id in components.items()
    ]


def hash_sets(*sets):
    values = np.concatenate([np.array(members, np.uint64) for members in sets])
    return Ragged(mix64(values), sizes_to_offsets([len(members) for members in sets]))


def make_near_duplicate_rows():
    """Generate edited copies, a chain of overlapping texts, and texts that share boilerplate."""
    base = words(1, 80)
    chain = words(2, 160)
    boilerplate = random_text(3, 60)
    texts = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(60)]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 100, 6)]
    texts += [f"{boilerplate} {random_text(100 + seed, seed)}" for seed in range(40)]
    texts += [random_text(4, 30)] * 5 + [
        random_text(4, 30).replace("a", "A").replace(" ", "\n")
    ]
    return [((37 * i) % 211, text) for i, text in enumerate(texts)]


def test_sample_duplicate_groups_match_brute_force(spark, medium_dir, given):
    expected = brute_force_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in given("documents")]
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(
        queries.near_duplicate_documents(spark, medium_dir).collect(), expected
    )


@pytest.mark.parametrize("block_shingles", [2**20, 1000])
def test_large_clusters_match_brute_force_regardless_of_block_size(
    frame, block_shingles
):
    result_df = find_near_duplicates(
        frame(make_near_duplicate_rows()), block_shingles=block_shingles
    )
    assert_same_rows(
        result_df.collect(), brute_force_duplicate_groups(make_near_duplicate_rows())
    )


def test_prefix_filter_splits_candidate_group_linked_by_boilerplate(spark):
    boilerplate = random_text(1, 60)
    texts = [
        f"{boilerplate} {random_text(seed // 2 + 2, 40)} {seed}" for seed in range(20)
    ]
    candidates_df = spark.createDataFrame(
        enumerate(texts), "doc_id bigint, text string"
    )
    split_df = module._split_by_prefix_filter(
        candidates_df.selectExpr("*", "0L AS family"), Fraction(3, 4), 5
    )
    assert dict(split_df.select("doc_id", "family").collect()) == {
        i: i - i % 2 for i in range(20)
    }


def test_block_pairs_of_one_candidate_group_span_multiple_partitions(spark):
    candidates_df = spark.range(40).selectExpr(
        "id AS doc_id", "'same' AS text", "id % 20 AS block"
    )
    candidates_df = candidates_df.selectExpr(
        "*", "doc_id DIV 40 AS family"
    ).repartition("family")
    edges_df = module._compare_block_pairs(
        candidates_df, "array(block)", Fraction(3, 4), 5
    )
    assert len(set(edges_df.selectExpr("spark_partition_id()").collect())) > 1


def test_threshold_is_inclusive_and_edge_cases_are_handled(frame):
    base_words = words(5, 104)
    long_words = words(6, 150_000)
    rows = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:79])),
        (3, " ".join(base_words[26:])),
    ]
    rows += [
        (4, "Two words"),
        (5, "two\twords"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, " ".join(long_words)),
        (10, replace_random_words(long_words, 1, 50)),
        (11, "no id"),
    ]
    expected = [
        *brute_force_duplicate_groups(rows + EDGE_CASE_ROWS[:4]),
        (904, 1, 904, True),
        (None, 1, None, True),
    ]
    assert {i for i, *_, is_kept in expected if not is_kept} == {2, 5, 10}
    assert_same_rows(
        find_near_duplicates(frame(rows + EDGE_CASE_ROWS)).collect(), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(frame):
    docs_df = frame([(2, random_text(1, 30)), (1, random_text(1, 31)), *EDGE_CASE_ROWS])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, random_text(1, 31)), *set(EDGE_CASE_ROWS)]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_duplicates(frame):
    assert find_near_duplicates(frame([])).collect() == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    starts = range(0, 200 * size, size)
    full_sketches = similarity_sketches(
        hash_sets(*(range(s, s + size) for s in starts)), 128
    )
    subset_sketches = similarity_sketches(
        hash_sets(*(range(s, s + size * 3 // 4) for s in starts)), 128
    )
    assert (full_sketches != EMPTY_BIN).all()
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5


def test_intersection_sizes_count_frequent_and_rare_elements():
    rng = np.random.default_rng(0)
    sets = [
        {*rng.integers(30, size=10), *rng.integers(5000, size=20)} for _ in range(200)
    ]
    for rows, intersection_sizes in pairwise_intersection_sizes(
        hash_sets(*map(list, sets))
    ):
        for i, j in itertools.product(range(rows.start, rows.stop), range(len(sets))):
            assert i == j or intersection_sizes[i - rows.start, j] == len(
                sets[i] & sets[j]
            )


def test_keeps_longest_row_per_duplicate_id_regardless_of_order(frame):
    texts = [None, "short", random_text(1, 30) + " b", random_text(1, 30) + " a"]
    rows = [(1, text) for text in texts] + [
        (2, random_text(2, 30)),
        (2, "less"),
        (3, None),
        (3, None),
    ]
    deduped_df = drop_near_duplicates(frame(rows)).select("doc_id", "text")
    assert_same_rows(
        deduped_df.collect(), [(1, texts[2]), (2, random_text(2, 30)), (3, None)]
    )
