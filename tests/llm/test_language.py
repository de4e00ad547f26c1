"""Tests for language identification, using enumerated segmentations and held-out accuracy."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from menumood.llm import queries
from menumood.llm.language import (
    LanguageModel,
    Scorer,
    identify_languages,
    train_language_model,
)
from menumood.llm.words import tokenize_normalized, get_word_bytes
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_same_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab"]


@pytest.fixture
def chances():
    return np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T


@pytest.fixture
def scorer(chances):
    return Scorer(
        LanguageModel(
            PIECES, ["x", "y"], np.zeros(2), np.log(chances, dtype=np.float32)
        )
    )


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations(scorer, chances):
    texts = ["ababab", "", "B, aba b", "bbbbbbbbab abab"]
    for text, actual in zip(texts, scorer.log_likelihoods(pa.array(texts))):
        text_bytes = "".join(
            f" {word}" for word in text.lower().replace(",", "").split()
        ).encode()
        likelihood = sum(
            chances[path].prod(axis=0) for path in enumerate_segmentations(text_bytes)
        )
        assert actual == pytest.approx(np.log(likelihood), abs=1e-4)


@pytest.mark.parametrize("letters", ["ab", ["ab"]], ids=["unspanned places", "none"])
def test_long_word_score_matches_single_forward_pass(scorer, chances, letters):
    word = "".join(random.Random(1).choices(letters, k=5000))
    word_bytes = f" {word}".encode()
    log_alphas = [np.zeros(2)]
    for end in range(1, len(word_bytes) + 1):
        matching_ids = [
            k for k, piece in enumerate(PIECES) if word_bytes.endswith(piece, 0, end)
        ]
        log_probs = [
            log_alphas[-len(PIECES[k])] + np.log(chances[k]) for k in matching_ids
        ]
        log_alphas.append(np.logaddexp.reduce(log_probs))
    actual = scorer.log_likelihoods(pa.array(["ab", word, "b"]))[1]
    assert actual == pytest.approx(log_alphas[-1], rel=1e-6)
    piece_counts = scorer.piece_usage(
        get_word_bytes(tokenize_normalized(pa.array([word]))), np.array([0]), np.ones(1)
    )
    covered_bytes = sum(
        len(PIECES[flat_index // 2]) * n
        for flat_index, n in zip(*piece_counts.to_pydict().values())
    )
    assert covered_bytes == pytest.approx(len(word_bytes), rel=1e-3)


def test_training_and_prediction_match_brute_force_em(frame):
    corpus = {"x": "abab aba abab b", "y": "ba bba ab"}
    vocab_size = 256 + len(PIECES) - 3
    joint = {}
    for language, text in corpus.items():
        piece_probs = np.full(len(PIECES), 1 / vocab_size)
        for _ in range(2):
            piece_counts = np.zeros(len(PIECES))
            for word in text.split():
                paths = list(enumerate_segmentations(f" {word}".encode()))
                for path in paths:
                    posterior = piece_probs[path].prod() / sum(
                        piece_probs[other].prod() for other in paths
                    )
                    np.add.at(piece_counts, path, posterior)
            piece_probs = 0.999 * piece_counts / piece_counts.sum() + 0.001 / vocab_size
        likelihood = sum(
            piece_probs[path].prod() for path in enumerate_segmentations(b" bab")
        )
        joint[language] = len(text.split()) * likelihood
    rows = [(1, text, language) for language, text in corpus.items()]
    model = train_language_model(frame(rows, LABELLED_SCHEMA), PIECES, 2)
    best_language = max(joint, key=joint.get)
    score = pytest.approx(joint[best_language] / sum(joint.values()), rel=1e-4)
    assert identify_languages(frame([(1, "bab")]), model).collect() == [
        (1, best_language, score)
    ]


def test_rejects_too_many_labels(frame):
    with pytest.raises(ValueError, match="more than 500"):
        train_language_model(
            frame([(i, "a", str(i)) for i in range(501)], LABELLED_SCHEMA), PIECES
        )


def test_expected_piece_counts_are_weighted_over_all_segmentations(scorer, chances):
    expected = Counter()
    for word, language, n in [(b" ababa", 0, 3), (b" bab", 1, 2)]:
        paths = [
            (path, chances[path, language].prod())
            for path in enumerate_segmentations(word)
        ]
        for path, weight in paths:
            for piece_id in path:
                expected[2 * piece_id + language] += (
                    n * weight / sum(w for _, w in paths)
                )
    word_bytes = get_word_bytes(tokenize_normalized(pa.array(["ababa bab"])))
    actual = scorer.piece_usage(word_bytes, np.array([0, 1]), np.array([3, 2]))
    assert dict(zip(*actual.to_pydict().values())) == pytest.approx(expected, rel=1e-4)


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir, given):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, medium_dir).collect()
    }
    docs = given("documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {i for i, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )


def test_handles_ties_long_texts_and_edge_cases(frame):
    training_rows = [
        (1, "twice no id", "b"),
        (2, "twice no id", "a"),
        (3, "суп " + "щ" * 3000, "ru"),
    ]
    training_rows += [(4, None, "x"), (5, "123", "y"), (None, "unlabelled", None)]
    model = train_language_model(
        frame(training_rows, LABELLED_SCHEMA), [b"tw", b"ice"], iterations=1
    )
    assert model.languages == ["a", "b", "ru"]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 🌮"),
        (2, "щ" * 300_000),
        (3, "no " + "суп " * 200_000),
    ]
    actual = identify_languages(frame(rows), model).collect()
    expected = [(i, "und", 0.0) for i in (901, 902, 903, 1)] + [
        (2, "ru", 1.0),
        (3, "ru", 1.0),
    ]
    assert_same_rows(actual, expected + [(i, "a", 0.5) for i in (904, 904, None)])
    assert identify_languages(frame([]), model).collect() == []
    assert math.isclose(np.exp(model.log_probabilities).sum(), 3, rel_tol=1e-4)


def test_model_without_labels_predicts_undetermined(frame):
    model = train_language_model(frame([], LABELLED_SCHEMA), PIECES)
    assert identify_languages(frame([(1, "abab")]), model).collect() == [(1, "und", 0)]
