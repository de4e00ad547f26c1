"""Tests for benchmark decontamination against a brute-force scan of all document-item pairs."""

import re

import pytest

from menumood.llm import corpus, decontamination, queries
from menumood.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    min_matching_hashes,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_random_words,
    random_text,
    build_shingle_set,
    words,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(docs, items):
    def tokenize(text):
        return re.findall(r"[一-龥]|[^\W_一-龥]+", (text or "").lower())

    item_shingles = [
        (i, min(len(tokenize(text)), 5), build_shingle_set(tokenize(text)))
        for i, text in items
    ]
    widths, overlaps = {width for _, width, _ in item_shingles}, []
    for doc_id, text in docs:
        doc_shingles = {
            width: build_shingle_set(tokenize(text), width) for width in widths
        }
        overlaps += [
            (doc_id, i, len(doc_shingles[width] & shingles), len(shingles))
            for i, width, shingles in item_shingles
        ]
    return [(*row, row[2] / row[3]) for row in overlaps if row[2] >= 0.75 * row[3] > 0]


def test_sample_contamination_matches_brute_force(spark, medium_dir, given):
    docs = [(row["doc_id"], row["text"]) for row in given("documents")]
    expected = brute_force_overlaps(
        docs, [tuple(row.values()) for row in given("benchmark")]
    )
    assert len(expected) > 10
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_dir).collect(), expected
    )


@pytest.mark.parametrize("max_index_bytes", [2**20, 4000])
def test_detects_complete_edited_and_split_items_of_varying_size(
    frame, max_index_bytes
):
    sizes = (5, 6, 9, 20, 37, 44, 150, 700)
    items = [(size, random_text(size, size)) for size in sizes] + [
        (1, "twice"),
        (2, None),
        (3, "?!"),
    ]
    docs = [
        (0, f"{random_text(0, 100_000)} {random_text(9, 9)}"),
        *EDGE_CASE_ROWS,
        (None, random_text(20, 20)),
    ]
    for size in sizes:
        item_words = words(size, size)
        midpoint = size // 2
        variants = [
            ", ".join(item_words).upper(),
            replace_random_words(item_words, size, 1),
            " ".join(item_words[: 4 + (size - 4) * 3 // 4]),
            " ".join(item_words[:midpoint]),
            " ".join(item_words[:midpoint] + words(1, 900) + item_words[midpoint:]),
        ]
        for variant in variants:
            doc_id = 1000 + len(docs)
            docs.append(
                (
                    doc_id,
                    f"{random_text(doc_id, doc_id)} {variant} {random_text(-doc_id, 50)} twice",
                )
            )
    matches_df = find_contamination(
        frame(docs), frame(items, ITEMS_SCHEMA), max_index_bytes=max_index_bytes
    )
    expected = brute_force_overlaps(docs, items)
    assert {0.75, 1} < {row[-1] for row in expected}
    assert_same_rows(matches_df.collect(), expected)


def test_detects_short_and_cjk_items_in_long_documents(frame):
    texts = [
        "Pequod",
        "white whale",
        "call me Ishmael",
        "Who wrote Moby Dick?",
        "白鲸的作者是谁？",
        "捕鲸船",
    ]
    docs = [
        (i, f"{random_text(i, 5000)} 请问，{text}谢谢 {random_text(9, 99)}")
        for i, text in enumerate(texts)
    ]
    docs += [
        (7, "whale white, who wrote Moby, call me"),
        (8, "白鲸的作者不详。捕鲸"),
        (9, "white"),
    ]
    matches = find_contamination(
        frame(docs), frame(enumerate(texts), ITEMS_SCHEMA)
    ).collect()
    assert sorted(row[:2] for row in matches) == [(i, i) for i in range(len(texts))]
    assert_same_rows(matches, brute_force_overlaps(docs, enumerate(texts)))


def test_smaller_items_require_fewer_matching_hashes_per_window():
    assert (
        1 <= min_matching_hashes(17, 64, 0.75) < min_matching_hashes(32, 64, 0.75) < 21
    )


def test_drop_contaminated_keeps_clean_rows_and_all_columns(frame):
    docs_df = frame([(1, random_text(1, 40)), (2, random_text(2, 40)), *EDGE_CASE_ROWS])
    clean_df = drop_contaminated(
        docs_df,
        frame([(None, random_text(1, 12)), (None, random_text(1, 12))], ITEMS_SCHEMA),
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [(2, random_text(2, 40)), *EDGE_CASE_ROWS],
    )


def test_empty_inputs_return_no_matches(frame):
    assert (
        find_contamination(
            frame([]), frame([(1, random_text(1, 9))], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_contamination(frame(EDGE_CASE_ROWS), frame([], ITEMS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_keeps_clean_row_sharing_id_with_contaminated_row(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    clean_rows = [(1, random_text(2, 40)), (None, random_text(3, 40)), (None, None)]
    docs_df = frame(
        [*clean_rows, (1, random_text(1, 40)), *[(None, random_text(1, 40))] * 2]
    )
    clean_df = drop_contaminated(
        docs_df, frame([(1, random_text(1, 12))], ITEMS_SCHEMA)
    )
    assert_same_rows(clean_df.select("doc_id", "text").collect(), clean_rows)


def test_duplicate_items_do_not_skew_index_shards(frame, monkeypatch):
    shard_sizes = []

    def per_worker_spy(spark, build, items, threshold):
        shard_sizes.append(len(items))
        return corpus.per_worker(spark, build, items, threshold)

    monkeypatch.setattr(decontamination, "per_worker", per_worker_spy)
    items_df = frame([(1, random_text(1, 12))] * 300, ITEMS_SCHEMA)
    matches_df = find_contamination(
        frame([(1, random_text(1, 40))]), items_df, max_index_bytes=60_000
    )
    assert matches_df.count() == sum(shard_sizes) == 300
    assert max(shard_sizes) < 150
