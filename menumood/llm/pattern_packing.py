"""Bin-pack documents into as few training sequences as possible, splitting only oversized ones.

Each task tokenises its documents and numbers its chunks within each length. Only the length
histogram is passed to the planner in ``length_patterns``. A prefix sum over partitions then gives
each chunk its global rank among chunks of the same length, and the plan maps that rank to a slot.
Chunks are never grouped or sorted, so a skewed length distribution is not a problem.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    segment_positions,
    rebatch_by_text_size,
)
from menumood.llm.corpus import materialize_to_parquet, texts
from menumood.llm.length_patterns import Pattern, plan_patterns
from menumood.llm.tokens import append_separator, broadcast_encoder
from menumood.operators.skew import (
    checkpoint_with_count,
    lookup_join,
    with_running_totals,
)

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, length bigint, ids binary, part int, arrival bigint"
)


def pack_by_patterns(
    docs: DataFrame,
    tokenizer_file: str,
    separator: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one row per document chunk, with its assigned ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids plus ``separator``. Only documents longer than
    ``sequence_length`` are split, into full-length chunks and a remainder. ``piece`` is the
    zero-based chunk index; each chunk holds ``length`` ``ids`` beginning at ``start``, with the
    checksum ``ids_crc32``. Sequences are numbered from 0 and filled contiguously;
    ``packing.assemble_sequences`` concatenates and pads them. Chunks of equal length are assigned
    to slots in input order.

    A null or empty text yields only the separator. Every row is packed, including those with a
    null or duplicate ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be positive, not {sequence_length}")
    chunks = _split_into_pieces(texts(docs), tokenizer_file, separator, sequence_length)
    # Materialise the chunks so numbering stays stable if a retried task reads rows in a new order.
    chunks = materialize_to_parquet(
        chunks.withColumn("ids_crc32", F.crc32("ids")), "pieces"
    )
    counts, n_rows = checkpoint_with_count(chunks.groupBy("length", "part").count())

    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    rank_offsets = with_running_totals(
        counts, ["length"], "part", "count", n_rows
    ).drop("count", "n")
    ranked_chunks = lookup_join(chunks, rank_offsets, ["length", "part"])
    return _assign_slots(ranked_chunks, histogram).selectExpr(
        "doc_id",
        "piece",
        f"piece * {sequence_length}L AS start",
        "length",
        "ids_crc32",
        "place.*",
        "ids",
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_file: str, separator: int, max_length: int
) -> DataFrame:
    """Tokenise and chunk documents; ``arrival`` is the index within each ``length`` and ``part``."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        running_counts = np.zeros(max_length + 1, np.int64)
        for batch in rebatch_by_text_size(batches):
            token_ids = append_separator(get_encoder()(batch["text"]), separator)
            chunks_per_doc = -(-token_ids.sizes() // max_length)
            row_indices = np.repeat(np.arange(len(batch)), chunks_per_doc)
            chunk_indices = segment_positions(chunks_per_doc)
            lengths = np.minimum(
                token_ids.sizes()[row_indices] - chunk_indices * max_length, max_length
            )
            batch_counts = np.bincount(lengths, minlength=max_length + 1)
            local_ranks = running_counts[lengths]
            local_ranks[np.argsort(lengths, kind="stable")] += segment_positions(
                batch_counts
            )
            running_counts += batch_counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "length": lengths,
                    "ids": Ragged(
                        token_ids.values, sizes_to_offsets(lengths)
                    ).to_binary(),
                    "part": np.full(len(row_indices), partition_id, np.int32),
                    "arrival": local_ranks,
                }
            )

    return docs.mapInArrow(chunk_batches, _PIECE_SCHEMA)


def _build_slot_table(plan: Mapping[Pattern, int]) -> np.ndarray:
    """Return (length, first sequence id, offset, repeats) per pattern slot, sorted by length."""
    slots = [
        (length, first_sequence_id, offset, repeats)
        for (pattern, repeats), first_sequence_id in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for length, offset in zip(pattern, accumulate(pattern, initial=0))
    ]
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def _assign_slots(ranked_chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add the ``place`` column by matching chunks to planned slots one to one, in length order."""
    _, sequence_ids, offsets, repeats = _build_slot_table(plan_patterns(histogram)).T
    # The sequence length bounds the number of patterns, and therefore the size of this broadcast.
    plan = (
        sizes_to_offsets(histogram),
        sizes_to_offsets(repeats),
        sequence_ids,
        offsets,
    )
    broadcast_plan = ranked_chunks.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        length_starts, slot_starts, first_sequence_ids, slot_offsets = (
            broadcast_plan.value
        )
        positions = length_starts[length.to_numpy()] + rank.to_numpy()
        slots = np.searchsorted(slot_starts, positions, "right") - 1
        assignments = (
            first_sequence_ids[slots] + positions - slot_starts[slots],
            slot_offsets[slots],
        )
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    return ranked_chunks.withColumn(
        "place", lookup_slot("length", F.expr("before + arrival"))
    )
