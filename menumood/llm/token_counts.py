"""Compute document lengths in unindexed flat token files by scanning for the separator id.

Files are split into blocks by offset, so many tasks can read one large file in parallel. Each task
finds the separators in its blocks. A prefix scan over per-block summaries then gives each block
the number of preceding documents and the start offset of its first document.
"""

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menumood.functions.sql import over
from menumood.llm.arrays import rebatch_by_text_size
from menumood.llm.corpus import resolve_filesystem, materialize_to_parquet, texts
from menumood.llm.tokens import append_separator, broadcast_encoder
from menumood.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

BLOCK_TOKENS = 2**22
_BLOCKS_PER_TASK = 32
_PRECEDING_BLOCKS_WINDOW = over(
    ["file"], "first", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    separator: int,
    token_dtype: str = "<u2",
) -> DataFrame:
    """Write one flat file per partition; return a manifest of ``doc_id``, ``name`` and ``ordinal``.

    ``separator`` should be a special token, so that no input text can encode to it. Null or empty
    text is written as just the separator, and text is never truncated. Every row is written
    regardless of its id. Other columns are ignored, and empty input produces only empty files.
    """
    get_encoder = broadcast_encoder(
        docs.sparkSession, tokenizer_file, literal_specials=True
    )
    fs, path = resolve_filesystem(output_dir)
    fs.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(output_dir)
        file_name = f"tokens-{TaskContext.get().partitionId():06}.bin"
        rows_written = 0
        # Readers skip hidden files, so a temp file left by a failed task is never counted.
        temp_path = f"{path}/.{file_name}-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for batch in rebatch_by_text_size(batches):
                file.write(
                    append_separator(
                        get_encoder()(batch["text"]), separator
                    ).values.astype(token_dtype)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "name": pa.repeat(file_name, len(batch)),
                        "ordinal": rows_written + np.arange(len(batch)),
                    }
                )
                rows_written += len(batch)
        fs.move(temp_path, f"{path}/{file_name}")

    manifest = texts(docs).mapInArrow(
        write_partition, "doc_id bigint, name string, ordinal bigint"
    )
    return materialize_to_parquet(manifest, "token-file-contents")


def with_doc_ids(counts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``doc_id`` to the ``count_tokens`` output by joining the ``write_token_files`` manifest."""
    counts = counts.selectExpr(
        "* EXCEPT (file)", "substring_index(file, '/', -1) AS name"
    )
    return counts.join(manifest, ["name", "ordinal"], "left").selectExpr(
        "doc_id", "n_tokens", "name AS file", "ordinal", "start", "terminated"
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document.

    ``path`` is a file, directory or glob on storage that both Spark and PyArrow can read, and
    ``token_dtype`` is the NumPy dtype of a token id. ``ordinal`` is the document's index within its
    file. ``start`` and ``n_tokens`` are measured in tokens; ``n_tokens`` excludes the separator, so
    two consecutive separators delimit an empty document. Tokens after a file's last separator form
    an unterminated document. Empty files have no documents, and trailing bytes that do not form a
    complete token id are ignored.
    """
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"the separator {separator} is no id of type {token_dtype}")
    blocks = checkpoint(
        _scan_document_ends(
            _blocks(spark, path, token_dtype, block_tokens), separator, token_dtype
        )
    )
    summaries = blocks.selectExpr(
        "file",
        "first",
        "size(ends) AS n",
        "first + try_element_at(ends, -1) + 1 AS next_start",
    )
    block_offsets = summaries.selectExpr(
        "file",
        "first",
        f"coalesce(sum(n) {_PRECEDING_BLOCKS_WINDOW}, 0) AS earlier",
        f"coalesce(max(next_start) {_PRECEDING_BLOCKS_WINDOW}, 0) AS open_start",
    )
    start_expr = "IF(i = 0, open_start, first + ends[i - 1] + 1)"
    documents_expr = f"""transform(ends, (stop, i) -> named_struct(
        'ordinal', earlier + i, 'start', {start_expr}, 'n_tokens', first + stop - {start_expr},
        'terminated', first + stop < file_tokens))"""
    return blocks.join(block_offsets, ["file", "first"]).selectExpr(
        "file", f"inline({documents_expr})"
    )


def summarise_by_file(counts: DataFrame) -> DataFrame:
    """Aggregate ``count_tokens`` output by ``file``: totals, maximum length and completeness."""
    return counts.groupBy("file").agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.bool_and("terminated").alias("complete"),
    )


def _blocks(
    spark: SparkSession, path: str, token_dtype: str, block_tokens: int
) -> DataFrame:
    bytes_per_token = np.dtype(token_dtype).itemsize
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length >= {bytes_per_token}")
    )
    files = files.selectExpr(
        "path AS file", f"length DIV {bytes_per_token} AS file_tokens"
    )
    blocks = files.selectExpr(
        "*", f"explode(sequence(0, file_tokens - 1, {block_tokens})) first"
    )
    blocks, metrics = checkpoint_with_metrics(blocks, "count(*) AS blocks")
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(metrics["blocks"] / _BLOCKS_PER_TASK)
    )
    return blocks.repartition(num_partitions, "file", "first").selectExpr(
        "*", f"least({block_tokens}, file_tokens - first) AS tokens"
    )


def _scan_document_ends(
    blocks: DataFrame, separator: int, token_dtype: str
) -> DataFrame:
    """Add ``ends``, the block-relative offsets where documents end (at a separator or EOF)."""
    bytes_per_token = np.dtype(token_dtype).itemsize

    def find_document_ends(
        file: str, file_tokens: int, first: int, tokens: int
    ) -> np.ndarray:
        fs, path = resolve_filesystem(file)
        with fs.open_input_file(path) as source:
            ids = np.frombuffer(
                source.read_at(tokens * bytes_per_token, first * bytes_per_token),
                token_dtype,
                tokens,
            )
        ends = np.flatnonzero(ids == separator)
        is_unterminated = first + tokens == file_tokens and ids[-1] != separator
        return (np.append(ends, tokens) if is_unterminated else ends).astype(np.int32)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                yield batch.slice(i, 1).append_column(
                    "ends", pa.array([find_document_ends(**block)])
                )

    schema = (
        "file string, file_tokens bigint, first bigint, tokens bigint, ends array<int>"
    )
    return blocks.mapInArrow(scan_partition, schema)
