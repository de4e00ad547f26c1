"""Tests for fill-in-the-middle examples, using reference SQL and exact round trips."""

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from menumood.llm import queries
from menumood.llm.fill_in_middle import Sentinels, fill_in_middle, restore
from menumood.llm.piece_table import PieceTable, byte_offsets
from menumood.llm.statements import FILL_IN_MIDDLE_SQL
from tests.llm.samples import EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows, assert_same_table


def make_edge_case_rows(count):
    """Generate texts of multi-byte characters and partial sentinels a split may make adjacent."""
    rng = random.Random(6)
    fragments = [*"<>PSMa\0é漢🌮\u0301\n", "<P", "S>", "<M", "«", "»"]
    return [
        (i, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for i in range(-9, count)
    ]


def test_query_matches_reference_sql(spark, given, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in given("documents")]
    rows += [
        *make_edge_case_rows(2000),
        *EDGE_CASE_ROWS,
        (2**62, random_text(1, 200_000)),
    ]
    documents = pa.table(dict(zip(("doc_id", "text"), zip(*rows))))
    pq.write_table(documents, tmp_path / "documents.parquet")
    actual = queries.fill_in_middle_examples(spark, str(tmp_path)).toArrow()
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", documents).sql(FILL_IN_MIDDLE_SQL)
        )
    assert_same_table(actual, expected)
    assert (
        min(
            Counter(actual["form"].to_pylist())[form]
            for form in ("plain", "psm", "spm")
        )
        > 300
    )


def test_output_segment_order_matches_form(frame):
    rows = make_edge_case_rows(500)
    sentinels = Sentinels("«pre»", "«m»", "«suffix»")
    examples_df = fill_in_middle(
        frame(rows), seed=7, percent=100, spm_percent=50, sentinels=sentinels
    )
    for row in restore(examples_df, sentinels).collect():
        text = dict(rows)[row.doc_id]
        assert (row.restored, row.form == "plain") == (text, not text)
        if text:
            start = row.prefix_chars
            end = row.prefix_chars + row.middle_chars
            segments = {"p": f"«pre»{text[:start]}", "m": f"«m»{text[start:end]}"}
            segments["s"] = f"«suffix»{text[end:]}"
            assert row.output == "".join(segments[letter] for letter in row.form)


def test_whole_lines_expands_middle_to_line_boundaries(frame):
    rows = [
        *make_edge_case_rows(600),
        *((-10 - i, random_text(i, 40).replace(" ", "\n")) for i in range(50)),
    ]
    docs_df = frame([*rows, *EDGE_CASE_ROWS])
    texts = dict([*rows, *EDGE_CASE_ROWS])
    baseline_by_id = {row.doc_id: row for row in fill_in_middle(docs_df).collect()}
    for row in restore(fill_in_middle(docs_df, whole_lines=True)).collect():
        text = texts[row.doc_id] or ""
        baseline = baseline_by_id[row.doc_id]
        expected_lengths = (None, None)
        if baseline.form != "plain":
            start = text.rfind("\n", 0, baseline.prefix_chars) + 1
            end = text.find(
                "\n", baseline.prefix_chars + baseline.middle_chars
            ) + 1 or len(text)
            expected_lengths = start, end - start
            assert row.output.endswith(f"<M>{text[start:end]}")
        assert (row.form, row.prefix_chars, row.middle_chars) == (
            baseline.form,
            *expected_lengths,
        )
        assert row.restored == text


def test_output_depends_on_seed_not_partitioning(frame):
    docs_df = frame((i, random_text(i, 30)) for i in range(40))
    baseline = fill_in_middle(docs_df).collect()
    assert_same_rows(fill_in_middle(docs_df.repartition(7)).collect(), baseline)
    assert len(set(fill_in_middle(docs_df, seed=2).collect()) & set(baseline)) < 5


def test_malformed_output_restores_to_null(frame):
    malformed = [
        ("psm", "<S>c<P>a<M>b"),
        ("psm", "<P>a<S>c"),
        ("spm", ""),
        ("psm", "x<P><S><M>"),
    ]
    malformed += [("plain", None), (None, "a"), ("msp", "<S>c<P>a<M>b")]
    examples_df = frame(
        [*malformed, ("spm", "<S>c<P>a<M>b"), ("plain", "<P>")],
        "form string, output string",
    )
    actual = restore(
        examples_df.selectExpr("*", "1 AS restored", "2 AS restored_sha256")
    ).collect()
    assert [row.restored for row in actual] == [None] * len(malformed) + ["abc", "<P>"]
    assert all(
        (row.restored is None) == (row.restored_sha256 is None) for row in actual
    )


def test_empty_input_returns_no_examples(frame):
    assert restore(fill_in_middle(frame([]))).collect() == []


@pytest.mark.parametrize(
    "marks", [("a", "b", "a"), ("", "b", "c"), ("ab", "bc", "d"), ("||", "b")]
)
def test_rejects_ambiguous_sentinels(frame, marks):
    with pytest.raises(ValueError, match="sentinels"):
        fill_in_middle(frame([]), sentinels=Sentinels(*marks))


def test_piece_table_split_and_reorder_are_zero_copy():
    original = PieceTable.of(pa.array(["skipped", "añb🌮c", ""])[1:])
    segments = original.cut(byte_offsets(original, np.array([[2, 4], [0, 0]])))
    reordered = segments.extended(["|"], np.array([True, False])).arranged(
        np.array([[2, 3, 0, 1]] * 2)
    )
    assert reordered.buffers[0] is original.buffers[0]
    assert reordered.texts().to_pylist() == ["c|añb🌮", ""]
    assert (
        reordered.digests()[0].as_py() == hashlib.sha256("c|añb🌮".encode()).hexdigest()
    )
