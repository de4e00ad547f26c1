"""Score document quality with ordinal regression on hashed text features.

The features are words, word prefixes (stems), stems that recur within a short distance, and the
fractions of repeated n-grams and of each word shape, such as capitalized words ending in a symbol.
Spark hashes the rated texts and selects the features associated with the grades. The model is
fitted on that bounded training set and then scores documents without a shuffle. A long document
gets the grade of its lowest-scoring window, so clean text cannot mask a low-quality passage.
"""

import logging
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menumood.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    isin_sorted,
    mix64,
    to_ragged,
    rebatch_by_text_size,
)
from menumood.llm.corpus import VALID_TEXT_EXPR, materialize_to_parquet, texts
from menumood.llm.ordinal import fit, tail_probabilities
from menumood.llm.words import (
    WordSpans,
    sorted_unique_per_row,
    read_uint64_prefixes,
    tokenize_normalized,
    build_shingles,
    tokenize_whitespace,
    hash_words,
)

log = logging.getLogger(__name__)

# With fewer bits, very long texts would have hash collisions with informative features.
FEATURE_BITS = 31
MAX_TRAINING_ROWS = 30_000
MAX_GRADES = 100
MIN_PROBABILITY = 0.5
# A feature is selected if its chi-square statistic reaches this value at any grade threshold.
MIN_ASSOCIATION = 10
STEM_BYTES = 6
# A stem that recurs within this many words produces a separate burst feature.
BURST_WINDOW_WORDS = 100
# Longer texts are graded in windows of this many words, which overlap by at least half.
WINDOW_WORDS = 2000
NGRAM_WORDS = 3
# Each style count (a word shape or repeated n-grams) produces one feature for each of these
# fractions of the text's word count that it reaches, provided it is at least MIN_WORDS.
FRACTION_THRESHOLDS = (0.02, 0.08, 0.25, 0.5)
MIN_WORDS = 3

# Character classes used to build word shapes; all other characters belong to class 0.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, ".,;:", string.punctuation)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, chars in enumerate(_CHAR_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_NUM_WORD_SHAPES = _NUM_CHAR_CLASSES**3
_LOW_BITS_MASK = 2**20 - 1


class QualityModel(NamedTuple):
    """Ordinal model: ascending ``grades``, the ``thresholds`` between them and feature ``weights``.

    ``converged`` is false if fitting stopped early, in which case this is the best model found.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    converged: bool = True


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert the ``toxic`` and ``quality`` flags to grades: 0 is toxic, 1 junk and 2 clean.

    The grade is null if a flag needed to determine it is null.
    """
    grade_expr = "CASE toxic WHEN 1 THEN 0 WHEN 0 THEN 1 + quality END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id`` and a numeric ``grade``; higher is better).

    Training uses the full text of at most ``max_rows`` rated documents, sampled by ID hash. Null
    ratings and ratings of missing or blank documents are skipped. Ratings for the same ID or for
    identical texts are deduplicated, keeping the lowest. Raises ``ValueError`` if there are more
    than ``MAX_GRADES`` distinct grades, which is too many for an ordinal scale.
    """
    training_df = materialize_to_parquet(
        _build_training_set(docs, ratings, max_rows), "rated"
    )
    count_rows = training_df.groupBy("grade").count().limit(MAX_GRADES + 1).collect()
    if len(count_rows) > MAX_GRADES:
        raise ValueError(f"grade has more than {MAX_GRADES} different values")
    grade_counts = dict(sorted(count_rows))
    grades = np.array(list(grade_counts))
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int32), np.empty(0))
    features = _select_informative_features(training_df, grade_counts)
    sample = _project_features(training_df, features).toArrow().sort_by("digest")
    feature_rows = to_ragged(sample["features"].combine_chunks())
    feature_rows = Ragged(feature_rows.values.astype(np.intp), feature_rows.bounds)
    grade_indices = np.searchsorted(grades, sample["grade"])
    weights, thresholds, converged = fit(feature_rows, grade_indices, len(features))
    if not converged:
        log.warning("The quality model was cut off before it converged")
    return QualityModel(grades, thresholds, features, weights, converged)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    ``tail_probability`` is the probability of a grade of at least ``min_grade``, and a document is
    kept if it reaches ``min_probability``. Null or blank text has a null expected grade and a
    probability of 0. A model trained on no ratings returns null expected grades and keeps all
    non-blank texts. Long texts are scored in full, and the lowest-scoring window sets the result.
    Null and duplicate IDs are passed through unchanged. Other columns are ignored, and empty input
    returns no rows.
    """
    scored_df = docs.select(
        "doc_id", _build_score_column(model, min_grade).alias("graded")
    )
    return scored_df.selectExpr(
        "doc_id",
        "graded.*",
        f"graded.tail_probability >= {float(min_probability)}D AS kept",
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as kept, preserving all columns."""
    return docs.filter(
        _build_score_column(model, min_grade).tail_probability >= min_probability
    )


def extract_text_features(column: pa.Array) -> Ragged:
    """Return each text's distinct hashed features in ascending order; blank texts have none."""
    words = tokenize_normalized(column)
    row_ids = Ragged(words.starts, words.bounds).owners()
    long_indices = np.flatnonzero(words.lengths > STEM_BYTES)
    stems = mix64(
        read_uint64_prefixes(
            words.data, words.starts[long_indices], np.array(STEM_BYTES)
        )
    )
    stem_keys = _keys(row_ids[long_indices], stems)
    order = np.argsort(stem_keys, kind="stable")
    burst_indices = order[1:][
        (np.diff(stem_keys[order]) == 0)
        & (np.diff(long_indices[order]) <= BURST_WINDOW_WORDS)
    ]
    word_keys = _keys(row_ids, hash_words(words))
    burst_keys = _keys(
        row_ids[long_indices[burst_indices]], mix64(stems[burst_indices])
    )
    keys = np.sort(
        np.concatenate(
            [
                word_keys,
                stem_keys,
                burst_keys,
                *_style_features(tokenize_whitespace(column)),
            ]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    bounds = np.searchsorted(keys, np.arange(len(column) + 1) << FEATURE_BITS)
    return Ragged((keys & (2**FEATURE_BITS - 1)).astype(np.int32), bounds)


def _sample_windows(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into evenly spaced windows; return the windows and each text's offset in them."""
    windows = []
    for text in column.cast(pa.large_binary()).to_pylist():
        words = text.split() if len(text) > 2 * WINDOW_WORDS else ()
        if len(words) <= WINDOW_WORDS:
            windows.append([text])
            continue
        num_steps, last_start = (2 * len(words) - 1) // WINDOW_WORDS - 1, len(
            words
        ) - WINDOW_WORDS
        starts = (last_start * step // num_steps for step in range(num_steps + 1))
        windows.append(
            [b" ".join(words[start : start + WINDOW_WORDS]) for start in starts]
        )
    flat_windows = pa.array(windows, pa.list_(pa.binary())).flatten().cast(pa.string())
    return flat_windows, sizes_to_offsets(
        [len(text_windows) for text_windows in windows]
    )


def _keys(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each row index and feature hash into a single integer key."""
    return row_ids << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def _word_shapes(words: WordSpans) -> Ragged:
    """Encode each word's shape from the character classes of its first byte and last two bytes."""
    last_offsets = words.starts + words.lengths - 1
    shapes = np.zeros(len(last_offsets), np.int64)
    for offsets in (
        words.starts,
        np.maximum(last_offsets - 1, words.starts),
        last_offsets,
    ):
        shapes = shapes * _NUM_CHAR_CLASSES + _BYTE_TO_CLASS[words.data[offsets]]
    return Ragged(shapes, words.bounds)


def _style_features(words: WordSpans) -> Iterator[np.ndarray]:
    """Yield feature keys for the fraction thresholds reached by word shapes and n-gram repeats."""
    shapes = _word_shapes(words)
    ngrams = build_shingles(words, NGRAM_WORDS)
    repeat_counts = ngrams.sizes() - sorted_unique_per_row(ngrams).sizes()
    shape_counts = np.bincount(
        shapes.owners() * _NUM_WORD_SHAPES + shapes.values,
        minlength=len(repeat_counts) * _NUM_WORD_SHAPES,
    )
    counts = np.column_stack(
        [shape_counts.reshape(-1, _NUM_WORD_SHAPES), repeat_counts]
    )
    for level, fraction in enumerate(FRACTION_THRESHOLDS, 1):
        row_ids, style_ids = np.nonzero(
            counts >= np.maximum(fraction * shapes.sizes(), MIN_WORDS)[:, None]
        )
        yield _keys(
            row_ids, mix64((style_ids + level * counts.shape[1]).astype(np.uint64))
        )


def _build_training_set(
    docs: DataFrame, ratings: DataFrame, max_rows: int
) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features = extract_text_features(batch["text"]).to_lists()
            yield batch.drop_columns("text").append_column("features", features)

    docs = texts(docs)
    ratings = ratings.selectExpr("doc_id", "CAST(grade AS double) AS grade").dropna()
    ratings = ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sampled_ratings = (
        ratings.join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    rated_df = docs.join(F.broadcast(sampled_ratings), "doc_id")
    rated_df = rated_df.mapInArrow(
        featurize, "doc_id bigint, grade double, features array<int>"
    )
    min_aggs = [F.min(name).alias(name) for name in ("grade", "features")]
    deduplicated_df = (
        rated_df.filter("size(features) > 0").groupBy("doc_id").agg(*min_aggs)
    )
    return deduplicated_df.groupBy(F.xxhash64("features").alias("digest")).agg(
        *min_aggs
    )


def _select_informative_features(
    training_df: DataFrame, grade_counts: dict[float, int]
) -> np.ndarray:
    """Return the features associated with the grade by a chi-square test, in ascending order."""
    total = sum(grade_counts.values())
    cumulative_count = 0
    chi_square_exprs = ["0D"]
    for grade, count in list(grade_counts.items())[:-1]:
        cumulative_count += count
        fraction = cumulative_count / total
        residual = f"count_if(grade <= {grade}D) - count(*) * {fraction}D"
        chi_square_exprs.append(
            f"pow({residual}, 2) / (count(*) * {fraction * (1 - fraction)}D)"
        )
    selected_df = (
        training_df.selectExpr("grade", "explode(features) AS feature")
        .groupBy("feature")
        .agg(F.expr(f"greatest({', '.join(chi_square_exprs)}) AS association"))
        .filter(f"association >= {MIN_ASSOCIATION}")
    )
    return np.sort(selected_df.toArrow()["feature"].to_numpy())


def _reindex_features(rows: Ragged, features: np.ndarray) -> Ragged:
    """Map each row's values to their indices in the sorted ``features``, dropping all others."""
    prefilter = np.zeros(_LOW_BITS_MASK + 1, bool)
    prefilter[features & _LOW_BITS_MASK] = True
    candidates = np.flatnonzero(prefilter[rows.values & _LOW_BITS_MASK])
    matches = candidates[isin_sorted(features, rows.values[candidates])]
    feature_indices = np.searchsorted(features, rows.values[matches]).astype(np.int32)
    return Ragged(feature_indices, np.searchsorted(matches, rows.bounds))


def _project_features(training_df: DataFrame, features: np.ndarray) -> DataFrame:
    def reindex_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _reindex_features(to_ragged(batch["features"]), features)
            yield batch.drop_columns("features").append_column(
                "features", rows.to_lists()
            )

    return training_df.mapInArrow(
        reindex_batches, "digest bigint, grade double, features array<int>"
    )


def _build_score_column(model: QualityModel, min_grade: float) -> Column:
    """Score the ``text`` column as a struct of ``expected_grade`` and ``tail_probability``."""
    min_grade_index = np.searchsorted(model.grades, min_grade)

    def score_batch(column: pa.Array) -> pa.Array:
        windows, bounds = _sample_windows(column)
        features = extract_text_features(windows)
        feature_indices = _reindex_features(features, model.features)
        scores = Ragged(
            model.weights[feature_indices.values], feature_indices.bounds
        ).sums()
        scores = np.minimum.reduceat(scores, bounds[:-1])
        tail_probs = np.pad(
            tail_probabilities(scores, model.thresholds), [(0, 0), (0, 1)]
        )
        expected_grades = tail_probs[:, : len(model.grades)] @ np.diff(
            model.grades, prepend=0
        )
        is_blank = features.sizes()[bounds[:-1]] == 0
        return pa.StructArray.from_arrays(
            [
                pa.array(expected_grades, mask=is_blank | (len(model.grades) == 0)),
                tail_probs[:, min_grade_index] * ~is_blank,
            ],
            ["expected_grade", "tail_probability"],
        )

    @F.arrow_udf("expected_grade double, tail_probability double")
    def grade(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            chunks = rebatch_by_text_size([pa.record_batch({"text": column})])
            yield pa.concat_arrays([score_batch(chunk["text"]) for chunk in chunks])

    # The UDF is deterministic; the flag only stops Spark from duplicating it in downstream filters.
    return grade.asNondeterministic()(F.expr(VALID_TEXT_EXPR))
