"""Language identification with unigram models marginalised over all segmentations.

Each language has its own probabilities for the pieces (subword tokens) of a shared byte-level
vocabulary. A word's likelihood is the sum, over all of its segmentations, of the product of the
piece probabilities, computed with the forward algorithm. No piece crosses a space, so a text's
likelihood is the product of its word likelihoods. The probabilities are trained by expectation
maximisation (Kudo, 2018) on the word counts of all labelled documents.
"""

import base64
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    slice_by_size,
    concat_ragged,
    rebatch_by_text_size,
)
from menumood.llm.corpus import (
    VALID_TEXT_EXPR,
    per_worker,
    materialize_to_parquet,
    texts,
)
from menumood.llm.lattice import PieceTrie
from menumood.llm.words import WordCache, tokenize_normalized, get_word_bytes
from menumood.workspace import get_shuffle_partitions

UNDETERMINED = "und"
EM_ITERATIONS = 3
# Bounds the model size: every worker holds one parameter per language and piece.
MAX_LANGUAGES = 500
# Fraction of each language's probability mass spread uniformly, so no piece has zero probability.
SMOOTHING = 1e-3

_LATTICE_BYTES = 2**17


class LanguageModel(NamedTuple):
    """Log priors of the ``languages`` and a piece-by-language matrix of log probabilities."""

    pieces: list[bytes]
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a ``.tiktoken`` file, which has one Base64 piece and rank per line."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines()]
    return [base64.b64decode(line[0]) for line in lines if len(line) == 2]


def train_language_model(
    docs: DataFrame, vocabulary: list[bytes], iterations: int = EM_ITERATIONS
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows that lack either.

    Single bytes missing from the vocabulary are added so that any text can be segmented. Rows are
    not deduplicated. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    pieces = sorted({*vocabulary, *(bytes([byte]) for byte in range(256))} - {b""})
    word_counts = materialize_to_parquet(_count_words(docs), "word-counts")
    totals = (
        word_counts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    totals_by_lang = dict(sorted(totals))
    log_priors = np.log(
        np.array(list(totals_by_lang.values())) / max(sum(totals_by_lang.values()), 1)
    )
    initial_counts = np.ones((len(pieces), len(totals_by_lang)))
    model = LanguageModel(
        pieces, list(totals_by_lang), log_priors, _log_probabilities(initial_counts)
    )
    for _ in range(iterations if totals_by_lang else 0):
        model = model._replace(
            log_probabilities=_log_probabilities(
                _expected_piece_counts(word_counts, model)
            )
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior ``score``.

    Predictions depend only on the text, and ties go to the language that sorts first. A text that
    is null or has no letters gets ``und`` with score 0, as do all texts if the model has no
    languages. Texts and words are never truncated. Ids are passed through, even if null or
    duplicated. Other columns are ignored, and an empty input returns no rows.
    """
    if not model.languages:
        return texts(docs).selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    get_scorer = per_worker(docs.sparkSession, Scorer, model)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 2**23 // max(len(log_priors), 4)):
            log_joint = get_scorer().log_likelihoods(batch["text"]) + log_priors
            score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = np.asarray(pc.match_substring_regex(batch["text"], r"\pL"))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(
                        np.where(has_letter, log_joint.argmax(axis=1), len(log_priors))
                    ),
                    "score": score * has_letter,
                }
            )

    return texts(docs).mapInArrow(
        predict_partition, "doc_id bigint, lang_pred string, score double"
    )


class Scorer:
    """Computes likelihoods and expected piece counts over all segmentations of words."""

    def __init__(self, model: LanguageModel):
        self._trie = PieceTrie(model.pieces)
        self._weights = model.log_probabilities
        self._languages = len(model.languages)
        self._memo = WordCache(self._word_likelihoods, np.float32)

    def log_likelihoods(self, column: pa.Array) -> np.ndarray:
        """Return the log likelihood of each text under each language."""
        words = tokenize_normalized(column, digits=False)
        word_scores = self._memo(words).values.reshape(-1, self._languages)
        return Ragged(word_scores, words.bounds).sums(np.float64)

    def piece_usage(
        self, word_bytes: Ragged, lang_indices: np.ndarray, word_counts: np.ndarray
    ) -> pa.Table:
        """Return the expected count of each (piece, language) cell, weighted by ``word_counts``."""
        lattice = self._trie.lattice(word_bytes)
        word_indices = lattice.words()
        cells = lattice.pieces * self._languages + lang_indices[word_indices]
        expected_counts = word_counts[word_indices] * lattice.posteriors(
            self._weights.ravel()[cells]
        )
        return _sum_counts(pa.table({"cell": cells, "n": expected_counts}), "cell")

    def _word_likelihoods(self, word_bytes: Ragged) -> Ragged:
        chunks = []
        for rows in slice_by_size(
            word_bytes.sizes(), 4 * _LATTICE_BYTES // max(self._languages, 4)
        ):
            lattice = self._trie.lattice(word_bytes.take(rows))
            totals = lattice.totals(self._weights.take(lattice.pieces, axis=0))
            chunks.append(
                Ragged(totals.ravel(), np.arange(len(totals) + 1) * self._languages)
            )
        return concat_ragged(chunks)


def _sum_counts(table: pa.Table, *keys: str) -> pa.Table:
    totals = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return totals.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 2**22):
            words = tokenize_normalized(batch["text"], digits=False)
            rows = Ragged(words.starts, words.bounds).owners()
            key_columns = {
                "lang": batch["lang"].take(rows),
                "word": get_word_bytes(words).to_binary(),
            }
            yield from _sum_counts(
                pa.table({**key_columns, "n": np.ones_like(rows)}), *key_columns
            ).to_batches()

    labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{VALID_TEXT_EXPR} AS text"
    )
    partial_counts = labelled_docs.mapInArrow(
        count_partition, "lang string, word binary, n bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step over all word counts and return expected counts by piece and language."""
    spark = word_counts.sparkSession
    get_scorer = per_worker(spark, Scorer, model)
    labels = pa.array(model.languages)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _LATTICE_BYTES):
            data = np.frombuffer(b"".join(batch["text"].to_pylist()), np.uint8)
            word_bytes = Ragged(
                data, sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
            )
            lang_indices = pc.index_in(batch["lang"], labels).to_numpy()
            yield from get_scorer().piece_usage(
                word_bytes, lang_indices, batch["n"].to_numpy()
            ).to_batches()

    words = word_counts.selectExpr("lang", "word AS text", "n").repartition(
        get_shuffle_partitions(spark), "text"
    )
    cell_counts = words.mapInArrow(run_e_step, "cell bigint, n double")
    cell_counts = cell_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    piece_counts = np.zeros(model.log_probabilities.shape)
    piece_counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return piece_counts


def _log_probabilities(piece_counts: np.ndarray) -> np.ndarray:
    probabilities = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
        axis=0
    ) + SMOOTHING / len(piece_counts)
    return np.log(probabilities).astype(np.float32)
