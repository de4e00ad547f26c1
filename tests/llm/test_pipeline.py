"""End-to-end tests for the corpus pipeline. All texts and personal data are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from menumood.llm.corpus import materialize_to_parquet
from tests.llm.samples import EDGE_CASE_ROWS, replace_random_words, random_text, words
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text(500, 20)
CLEAN_DOCS = {i: random_text(i, 60) for i in range(40)}
JUNK_DOCS = {i: random_text(i, 60).upper().replace(" ", "!! ") for i in range(40, 60)}
TOXIC_DOCS = {i: f"{random_text(i, 60)} vile nitwit" for i in range(60, 80)}
INJECTED_DOCS = {
    80: CLEAN_DOCS[1],
    81: replace_random_words(words(2, 60), 1, 1),
    82: f"{random_text(82, 3000)} {BENCHMARK_ITEM}",
    83: f"{random_text(83, 60)} ana@example.org",
    84: random_text(84, 50_000),
}


def make_document_rows(rows):
    return [
        (i, text, None, None, None if text is None else len(text)) for i, text in rows
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labeled_ids = [i for i in range(80) if i % 10]
    texts = (
        CLEAN_DOCS | JUNK_DOCS | TOXIC_DOCS | INJECTED_DOCS | dict(EDGE_CASE_ROWS[:3])
    )
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
        "labels": {
            "doc_id": labeled_ids,
            "quality": [int(i not in JUNK_DOCS) for i in labeled_ids],
            "toxic": [int(i in TOXIC_DOCS) for i in labeled_ids],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_packs_only_clean_deduplicated_uncontaminated_documents(spark, folder):
    chunks_by_doc = corpus_pipeline.run(spark, folder).toPandas().groupby("doc_id")
    assert set(chunks_by_doc.groups) == {*CLEAN_DOCS, 83, 84}
    assert (chunks_by_doc.length.sum() == chunks_by_doc.doc_tokens.max()).all()


def test_redaction_changes_only_text_and_n_chars(spark, frame, folder):
    docs = frame(
        make_document_rows([(1, "Write to ana@example.org now"), *EDGE_CASE_ROWS]),
        DOCUMENTS_SCHEMA,
    )
    expected = frame(
        make_document_rows([(1, "Write to [EMAIL] now"), *EDGE_CASE_ROWS]),
        DOCUMENTS_SCHEMA,
    )
    assert_same_rows(
        corpus_pipeline.redact(spark, docs, folder).collect(), expected.collect()
    )


@pytest.mark.parametrize(
    ("rows", "sizes"), [([], [0] * 5), (EDGE_CASE_ROWS, [3, 5, 6, 6, 6])]
)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, folder, rows, sizes
):
    docs = materialize_to_parquet(
        frame(make_document_rows(rows), DOCUMENTS_SCHEMA), "odd"
    )
    results = [
        materialize_to_parquet(stage(spark, docs, folder), name)
        for name, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == sizes
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
