"""Build fixed-length training sequences by concatenating documents and splitting the token stream.

The first pass tokenises each partition locally and records each document's offset within it. A
prefix sum over the partition totals converts these to global offsets, and the second pass splits
at every multiple of the sequence length. No tokens are shuffled in either pass.

Token ids are stored as little-endian uint32 bytes, the layout that training loaders memory-map.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.llm.arrays import rebatch_by_text_size
from menumood.llm.corpus import materialize_to_parquet, texts
from menumood.llm.tokens import append_separator, broadcast_encoder
from menumood.operators.skew import lookup_join, with_running_totals

SEQUENCE_LENGTH = 4096
TOKEN_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    separator: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per chunk.

    Each document is encoded as its token ids plus ``separator``, ``doc_tokens`` in total. A chunk
    holds ``length`` of these ``ids``, beginning at ``start``, and is placed at ``offset`` in
    sequence ``sequence_id``. Only the last sequence may be partial. Documents are concatenated in
    partition order.

    A null or empty text yields only the separator. Every row is packed regardless of ``doc_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be positive, not {sequence_length}")
    # Materialise the first pass so offsets stay stable if a retried task reads rows in a new order.
    tokens = materialize_to_parquet(
        _tokenise_documents(texts(docs), tokenizer_file, separator), "tokens"
    )
    partition_totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = with_running_totals(
        partition_totals, [], "part", "total"
    ).select("part", "before")
    docs_with_offsets = lookup_join(tokens, partition_offsets, ["part"]).selectExpr(
        "*", "before + place AS first"
    )
    seq_len_literal = f"{sequence_length}L"
    chunks = docs_with_offsets.selectExpr(
        "*",
        f"explode(sequence(first DIV {seq_len_literal}, (first + doc_tokens - 1) DIV {seq_len_literal})) AS sequence_id",
    )
    start_expr = f"greatest(sequence_id * {seq_len_literal} - first, 0)"
    length_expr = f"least((sequence_id + 1) * {seq_len_literal} - first, doc_tokens) - {start_expr}"
    return chunks.selectExpr(
        "doc_id",
        f"{start_expr} AS start",
        f"{length_expr} AS length",
        f"substr(ids, int({TOKEN_ID_BYTES} * {start_expr} + 1), int({TOKEN_ID_BYTES} * ({length_expr}))) AS ids",
        "doc_tokens",
        "sequence_id",
        f"greatest(first - sequence_id * {seq_len_literal}, 0) AS offset",
    )


def assemble_sequences(
    chunks: DataFrame, padding: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``ids``, ``n_tokens`` and ``boundaries``. The last sequence is padded
    with the token id ``padding``. ``boundaries`` lists each document's span in order, for building
    attention masks and position ids.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, ids))).ids AS parts"),
        F.expr("sum(length) AS n_tokens"),
        F.expr(
            "sort_array(collect_list(struct(offset, length, doc_id, start))) AS boundaries"
        ),
    )
    concat_expr = "aggregate(parts, X'', (whole, part) -> concat(whole, part))"
    padding_hex = padding.to_bytes(TOKEN_ID_BYTES, "little").hex()
    padded_expr = f"rpad({concat_expr}, {TOKEN_ID_BYTES * sequence_length}, X'{padding_hex}') AS ids"
    return grouped.selectExpr("sequence_id", padded_expr, "n_tokens", "boundaries")


def _tokenise_documents(
    docs: DataFrame, tokenizer_file: str, separator: int
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in rebatch_by_text_size(batches):
            token_ids = append_separator(get_encoder()(batch["text"]), separator)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "place": token_offset + token_ids.bounds[:-1],
                    "doc_tokens": token_ids.sizes(),
                    "ids": token_ids.to_binary(),
                }
            )
            token_offset += len(token_ids.values)

    schema = "doc_id bigint, part int, place bigint, doc_tokens bigint, ids binary"
    return docs.mapInArrow(tokenise_batches, schema)
