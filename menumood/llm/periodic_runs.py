"""Detect and remove periodic word runs (tandem repeats), typical of looping generators and templates.

In a run of period ``q``, at least ``q`` consecutive words equal the word ``q`` positions later. It
is therefore enough to probe every ``q``-th word for each period, or ``n log n`` probes for ``n``
words. When a probe matches, longest common extension (LCE) queries in both directions recover the
full run. Documents are processed without a shuffle, and words are compared exactly, not by hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    slice_by_size,
    segment_positions,
    rebatch_by_text_size,
)
from menumood.llm.corpus import texts
from menumood.llm.extensions import LCEIndex
from menumood.llm.words import tokenize_whitespace, get_word_bytes

MIN_WORDS = 12

_PROBE_BATCH_SIZE = 2**17
_CHUNK_BYTES = 2**19
_RESULT_SCHEMA = """doc_id bigint, n_words bigint,
    runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"""


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs`` and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length``
    of at least ``min_words`` and at least two periods, and its smallest ``period``. Runs are
    maximal, may overlap, and are sorted by start, then period. The collapsed text drops the words
    after the first period of each run and joins the rest with single spaces.

    A null or blank text has no words or runs and collapses to an empty string. Texts of any length
    are searched in full, using linear memory. Null and duplicate ids pass through unchanged. Other
    columns are ignored, and empty input returns no rows.
    """

    def find_runs_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            tokens = tokenize_whitespace(batch["text"])
            words = get_word_bytes(tokens).to_binary()
            symbols = Ragged(
                words.dictionary_encode().indices.to_numpy(), tokens.bounds
            )
            row_indices, *run_fields = find_maximal_runs(symbols, min_words)
            run_structs = pa.StructArray.from_arrays(
                run_fields, ["start", "length", "period"]
            )
            run_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": symbols.sizes(),
                    "runs": pa.ListArray.from_arrays(run_offsets, run_structs),
                    "collapsed": _collapse_runs(
                        words, tokens.bounds, row_indices, *run_fields
                    ),
                }
            )

    return texts(docs).mapInArrow(find_runs_in_batches, _RESULT_SCHEMA)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse periodic runs in ``text`` as ``find_runs`` does, but preserve its formatting.

    Each dropped word is removed with its preceding whitespace, and no other bytes change. Line
    breaks and indentation are therefore preserved, and texts without runs, including null or blank
    ones, are unchanged. Texts of any length are searched in full. All rows and other columns pass
    through, regardless of column names.
    """

    @F.arrow_udf("binary")
    def strip_repeats(raw_texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size(
            [pa.record_batch({"text": raw_texts.fill_null(b"")})], _CHUNK_BYTES
        )
        cleaned_texts = pa.concat_arrays(
            [_strip_repeated_bytes(batch["text"], min_words) for batch in batches]
        )
        return pc.if_else(raw_texts.is_valid(), cleaned_texts, None)

    return docs.withColumn(
        "text", strip_repeats(F.col("text").cast("binary")).cast("string")
    )


def _strip_repeated_bytes(raw_texts: pa.Array, min_words: int) -> pa.Array:
    """Remove the bytes between the end of each run's first period and the end of the run."""
    tokens = tokenize_whitespace(raw_texts)
    symbols = get_word_bytes(tokens).to_binary().dictionary_encode().indices.to_numpy()
    row_indices, starts, lengths, periods = find_maximal_runs(
        Ragged(symbols, tokens.bounds), min_words
    )
    data = np.frombuffer(b"".join(raw_texts.to_pylist()), np.uint8)
    # Token offsets include a space prepended to each text, which ``data`` does not contain.
    word_ends = tokens.starts + tokens.lengths
    word_before_run = tokens.bounds[row_indices] + starts - 1
    start_counts, end_counts = (
        np.bincount(
            word_ends[word_before_run + offset] - row_indices - 1,
            minlength=len(data) + 1,
        )
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    text_bounds = sizes_to_offsets(pc.binary_length(raw_texts).to_numpy())
    return Ragged(data[keep_mask], sizes_to_offsets(keep_mask)[text_bounds]).to_binary()


def find_maximal_runs(symbols: Ragged, min_length: int) -> tuple[np.ndarray, ...]:
    """Return arrays of the row index, start, length and period of all maximal runs in ``symbols``."""
    n_rows = len(symbols.sizes())
    # A unique sentinel before each row stops extensions from crossing row boundaries.
    sentinels = symbols.values.max(initial=0) + 1 + np.arange(n_rows)
    flat_symbols = np.insert(symbols.values, symbols.bounds[:-1], sentinels)
    row_starts = symbols.bounds[:-1] + np.arange(n_rows) + 1
    forward_lce = LCEIndex(flat_symbols)
    backward_lce = LCEIndex(flat_symbols[::-1])

    run_batches = [np.empty((3, 0), np.int64)]
    for positions, periods, min_matches in _find_matching_probes(
        flat_symbols, row_starts, symbols.sizes(), min_length
    ):
        left_matches = backward_lce(
            len(flat_symbols) - positions, len(flat_symbols) - positions - periods
        )
        # Emit each run only from its first probe to avoid duplicates.
        is_first_probe = left_matches < min_matches
        starts = (positions - left_matches)[is_first_probe]
        periods = periods[is_first_probe]
        match_lengths = forward_lce(starts, starts + periods)
        run_batches.append(
            np.stack([starts, match_lengths + periods, periods])[
                :, match_lengths >= min_matches[is_first_probe]
            ]
        )

    # A run is also detected at multiples of its period; sort and keep only the smallest period.
    runs = np.unique(np.concatenate(run_batches, axis=1), axis=1)
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    row_indices = np.searchsorted(row_starts, starts, "right") - 1
    return row_indices, starts - row_starts[row_indices], lengths, periods


def _find_matching_probes(
    flat_symbols: np.ndarray,
    row_starts: np.ndarray,
    row_sizes: np.ndarray,
    min_length: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the positions, periods and strides of probes whose symbol recurs one period later.

    The stride is the minimum number of consecutive matches required for a run of that period.
    """
    periods_per_row = np.where(row_sizes >= min_length, row_sizes // 2, 0)
    row_indices = np.repeat(np.arange(len(row_sizes)), periods_per_row)
    periods = segment_positions(periods_per_row) + 1
    strides = np.maximum(periods, min_length - periods)
    grid_starts = row_starts[row_indices] + strides - 1
    probe_counts = (row_sizes[row_indices] - periods) // strides
    for batch_slice in slice_by_size(probe_counts, _PROBE_BATCH_SIZE):
        grid_indices = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), probe_counts[batch_slice]
        )
        positions = (
            grid_starts[grid_indices]
            + segment_positions(probe_counts[batch_slice]) * strides[grid_indices]
        )
        hits = np.flatnonzero(
            flat_symbols[positions] == flat_symbols[positions + periods[grid_indices]]
        )
        yield positions[hits], periods[grid_indices[hits]], strides[grid_indices[hits]]


def _collapse_runs(
    words: pa.Array,
    bounds: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    periods: np.ndarray,
) -> pa.Array:
    """Drop the words after the first period of each run and join the rest with single spaces."""
    start_counts, end_counts = (
        np.bincount(bounds[row_indices] + starts + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    word_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[bounds], words.filter(keep_mask)
    )
    return pc.binary_join(word_lists, b" ").cast(pa.string())
