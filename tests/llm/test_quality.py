"""Test the quality classifier's recovery of known coefficients and its held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from menumood.llm import ordinal, quality, queries
from menumood.llm.arrays import Ragged, sizes_to_offsets
from menumood.llm.corpus import read
from tests.llm.samples import EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows

RATINGS_SCHEMA = "doc_id bigint, grade int"
WEIGHTS = np.array([2.0, -1.0, 0.0, 0.5])
THRESHOLDS = np.array([-1.0, 0.5, 2.0])


def simulate_ratings(count):
    rng = np.random.default_rng(2)
    feature_mask = rng.random((count, len(WEIGHTS))) < 0.4
    grades = np.searchsorted(
        THRESHOLDS, feature_mask @ WEIGHTS + rng.logistic(size=count)
    )
    return (
        Ragged(np.nonzero(feature_mask)[1], sizes_to_offsets(feature_mask.sum(axis=1))),
        grades,
    )


def test_fit_recovers_known_weights_and_thresholds():
    weights, thresholds, converged = ordinal.fit(
        *simulate_ratings(20_000), len(WEIGHTS)
    )
    assert converged and weights == pytest.approx(WEIGHTS, abs=0.1)
    assert thresholds == pytest.approx(THRESHOLDS, abs=0.1)


def test_gradient_matches_finite_differences():
    def loss(params):
        return ordinal.regularised_loss(params, *simulate_ratings(200), len(WEIGHTS))

    params = np.linspace(-1, 1, 7)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, rel=1e-4)


def test_fit_reports_non_convergence_at_step_limit(monkeypatch):
    monkeypatch.setattr(ordinal, "_MAX_STEPS", 2)
    assert not ordinal.fit(*simulate_ratings(2000), len(WEIGHTS))[-1]


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    """Return a model trained on 75% of the sample documents, the held-out 25%, and all ratings."""
    data_dir = str(data_root / "sf0.1")
    docs = read(spark, data_dir, "documents")
    ratings = quality.labels_to_grades(read(spark, data_dir, "labels"))
    model = quality.train_quality_model(docs, ratings.where("doc_id % 4 > 0"))
    return model, docs.where("doc_id % 4 = 0"), ratings


def test_rejects_junk_and_toxic_and_keeps_clean_held_out_documents(held_out):
    model, docs, ratings = held_out
    graded = quality.grade_documents(docs, model, 2)
    means = graded.join(ratings, "doc_id").toPandas().groupby("grade").mean()
    assert means.kept[0] < 0.15 and means.kept[1] < 0.1 and means.kept[2] > 0.98
    assert means.expected_grade.tolist() == pytest.approx([0, 1, 2], abs=0.4)
    assert model.converged and np.all(np.diff(model.thresholds) > 0)


@pytest.mark.parametrize("length", [3800, 4200, 20_000])
def test_detects_toxic_passage_in_long_clean_text(held_out, frame, length):
    model, docs, ratings = held_out
    graded = quality.grade_documents(docs, model, 2)
    labeled_rows = (
        docs.join(ratings, "doc_id").join(graded, "doc_id").orderBy("doc_id").collect()
    )
    # Each filler document passes on its own, so only length could get the combined text rejected.
    clean_words = " ".join(
        row.text for row in labeled_rows if row.grade == 2 and row.kept
    ).split()
    rows, rng = [], random.Random(length)
    for toxic_text in [row.text for row in labeled_rows if row.grade == 0][:100]:
        start = rng.randrange(len(clean_words) - length)
        insert_at = rng.randrange(length)
        words = clean_words[start : start + length]
        rows += [
            (0, " ".join([*words[:insert_at], toxic_text, *words[insert_at:]])),
            (2, " ".join(words)),
        ]
    keep_rate = (
        quality.grade_documents(frame(rows), model, 2)
        .toPandas()
        .groupby("doc_id")
        .kept.mean()
    )
    assert keep_rate[0] <= 0.1 and keep_rate[2] >= 0.85


def test_query_matches_reference_sliding_window_scorer(spark, medium_dir, given):
    model = queries.fit_quality_model(read(spark, medium_dir, "documents"), medium_dir)
    expected = {}
    weights = dict(zip(model.features, model.weights))
    for doc in given("documents"):
        words, scores = doc["text"].split(), []
        last_start = max(len(words) - 2000, 0)
        steps = max(-(-last_start // 1000), 1)
        for start in {last_start * step // steps for step in range(steps + 1)}:
            features = quality.extract_text_features(
                pa.array([" ".join(words[start : start + 2000])])
            )
            scores.append(sum(weights.get(feature, 0) for feature in features.values))
        tail_probs = 1 / (1 + np.exp(model.thresholds - min(scores)))
        expected[doc["doc_id"]] = pytest.approx(
            (sum(tail_probs), tail_probs[1], tail_probs[1] >= 0.5), abs=1e-5
        )
    actual = queries.document_grades(spark, medium_dir).collect()
    assert {row.doc_id: row[1:] for row in actual} == expected


def test_handles_edge_case_rows_and_ratings(frame):
    texts = [f"{random_text(i, 20)} {'spam' if i % 2 else 'sound'}" for i in range(60)]
    ratings = [(i, 1 if i % 2 else 5) for i in range(60)]
    ratings += [(1, 5), (2, None), (None, 3), (901, 3), (777, 3)]
    model = quality.train_quality_model(
        frame([*enumerate(texts), *EDGE_CASE_ROWS]), frame(ratings, RATINGS_SCHEMA)
    )
    assert model.grades.tolist() == [1, 5]
    docs = frame(
        [
            (1, "Spam!"),
            (None, "sound"),
            *[(2, "sound " * 300_000)] * 2,
            *EDGE_CASE_ROWS[:3],
        ]
    )
    graded = quality.grade_documents(docs, model, 3).collect()
    for row in graded:
        assert row.kept == (row.doc_id in (None, 2))
        if row.expected_grade is not None:
            assert row.expected_grade == pytest.approx(1 + 4 * row.tail_probability)
    assert [row[1:] for row in graded[4:]] == [(None, 0, False)] * 3
    filtered_df = quality.drop_low_quality(docs, model, 3)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [None, 2, 2]
    assert quality.grade_documents(frame([]), model, 3).collect() == []


def test_training_respects_max_rows(frame):
    docs = [(i, random_text(i, 9)) for i in range(30)]
    ratings = [(i, i) for i in range(30)]
    assert (
        len(
            quality.train_quality_model(
                frame(docs), frame(ratings, RATINGS_SCHEMA), max_rows=4
            ).grades
        )
        == 4
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (1, None, 1.0, True)), ([(1, 1)], (1, 1.0, 0.0, False))],
)
def test_prediction_is_constant_with_fewer_than_two_grades(frame, ratings, expected):
    docs = frame([(1, "some text")])
    model = quality.train_quality_model(docs, frame(ratings, RATINGS_SCHEMA))
    assert_same_rows(quality.grade_documents(docs, model, 2).collect(), [expected])
