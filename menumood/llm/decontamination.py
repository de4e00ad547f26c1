"""Detect benchmark contamination with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size: items of
up to ``2**k`` shingles are matched against overlapping windows of twice that length. Within a
partition, containment implies a lower bound on similarity, and so a minimum number of matching
MinHash values. Candidates are then verified against the document's full shingle set. Items with
fewer words than a shingle are partitioned further, and matched against shingles of their own width.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    isin_sorted,
    mix64,
    to_ragged,
    concat_ranges,
    segment_positions,
    rebatch_by_text_size,
)
from menumood.llm.corpus import VALID_TEXT_EXPR, broadcast_if_small, per_worker, texts
from menumood.llm.words import (
    WordSpans,
    sorted_unique_per_row,
    tokenize_normalized,
    build_shingles,
    segment_unspaced_scripts,
)
from menumood.workspace import checkpoint_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.75
NUM_HASHES = 64
# Accepted probability of missing an item whose containment is exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-4
MAX_INDEX_BYTES = 32 * 2**20

_MINHASH_SEEDS = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64))
_MULTIPLIERS = _MINHASH_SEEDS.astype(np.uint32) | 1
_SALTS = (_MINHASH_SEEDS >> 32).astype(np.uint32)
_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Find the benchmark items contained in each document.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment`` for
    each pair in which the document contains at least the fraction ``threshold`` of the distinct
    shingles of a ``benchmark`` item (``item_id``, ``text``). Case and punctuation are ignored.
    Documents are never shuffled: the items are indexed in shards of about ``max_index_bytes``, and
    the corpus is scanned once per shard.

    Null texts and texts without words match nothing. An item shorter than ``shingle_words`` is a
    single shingle and matches wherever its words appear consecutively, so exclude items that are
    common phrases. In scripts without spaces, each character is a word. Texts are never truncated.
    Ids are passed through, even if null, and duplicate rows are matched independently. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    items, metrics = checkpoint_with_metrics(
        _shingle_benchmark_items(benchmark, shingle_words),
        f"coalesce(sum(8 * size(shingles) + {8 * NUM_HASHES}), 1) AS bytes",
    )
    num_shards = math.ceil(metrics["bytes"] / max_index_bytes)
    shard_matches = []
    for shard in range(num_shards):
        shard_items = items.filter(
            f"pmod(xxhash64(number), {num_shards}) = {shard}"
        ).toArrow()
        get_indexes = per_worker(
            docs.sparkSession, _build_indexes_by_width, shard_items, threshold
        )
        shard_matches.append(_find_matches(texts(docs), get_indexes))
    matches = functools.reduce(DataFrame.unionByName, shard_matches)
    return matches.selectExpr("*", "shared_shingles / item_shingles AS containment")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that contain a benchmark item, keeping all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    row_hash = F.xxhash64(docs["doc_id"], docs["text"])
    keyed_docs = docs.select(row_hash.alias("doc_id"), "text")
    matches = find_contamination(keyed_docs, benchmark, threshold)
    contaminated_keys = broadcast_if_small(matches.select("doc_id").distinct())
    return docs.join(
        contaminated_keys, row_hash == contaminated_keys["doc_id"], "left_anti"
    )


def _tokenize_words(column: pa.Array) -> WordSpans:
    return tokenize_normalized(segment_unspaced_scripts(column))


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's distinct ``shingles`` of ``width`` words, dropping items with no words."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            widths = np.minimum(
                np.diff(_tokenize_words(batch["text"]).bounds), shingle_words
            )
            for width in np.unique(widths[widths > 0]).tolist():
                group = batch.filter(widths == width)
                shingle_sets = sorted_unique_per_row(
                    build_shingles(_tokenize_words(group["text"]), width)
                )
                shingle_lists = Ragged(
                    shingle_sets.values.view(np.int64), shingle_sets.bounds
                ).to_lists()
                columns = [
                    group["item_id"],
                    pa.repeat(width, len(group)),
                    shingle_lists,
                ]
                yield pa.record_batch(columns, ["item_id", "width", "shingles"])

    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{VALID_TEXT_EXPR} AS text"
    )
    shingled_items = items.mapInArrow(
        shingle_partition, "item_id bigint, width bigint, shingles array<bigint>"
    )
    # Items are sharded by this surrogate key, so even duplicate rows spread across shards.
    return shingled_items.withColumn("number", F.monotonically_increasing_id())


def _build_indexes_by_width(
    items: pa.Table, threshold: float
) -> dict[int, "ItemIndex"]:
    widths = items["width"].to_numpy()
    return {
        w: ItemIndex(items.filter(widths == w), threshold)
        for w in np.unique(widths).tolist()
    }


def _find_matches(
    docs: DataFrame, get_indexes: Callable[[], dict[int, "ItemIndex"]]
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = _tokenize_words(batch["text"])
            for width, index in get_indexes().items():
                for row, items, shared_counts in index.search(
                    build_shingles(words, width)
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": pa.repeat(batch["doc_id"][row], len(items)),
                            "item_id": index.ids.take(items),
                            "shared_shingles": shared_counts,
                            "item_shingles": index.sizes[items],
                        }
                    )

    return docs.mapInArrow(search_partition, _MATCH_SCHEMA)


def min_matching_hashes(size: int, window_size: int, threshold: float) -> int:
    """Return how many MinHash values an item of ``size`` shingles must share with a window.

    A contained item falls below this cutoff with probability at most ``MAX_FALSE_NEGATIVE_RATE``,
    unless even the minimum cutoff of 1 is too strict to meet that bound.
    """
    min_overlap = math.ceil(threshold * size)
    jaccard = min_overlap / (window_size + size - min_overlap)
    binomial_pmf = [
        math.comb(NUM_HASHES, k) * jaccard**k * (1 - jaccard) ** (NUM_HASHES - k)
        for k in range(NUM_HASHES)
    ]
    return max(
        1, int(np.searchsorted(np.cumsum(binomial_pmf), MAX_FALSE_NEGATIVE_RATE))
    )


def window_signatures(
    runs: Ragged, strides: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stride, yield the row index and MinHash signature of each window twice that long.

    Strides are ascending powers of two. Shingles are hashed only once: a window's signature is the
    minimum of two adjacent blocks, and every second window becomes a block of the next stride. A
    single-shingle item cannot straddle windows, so for stride 1 each shingle is its own window with
    a single hash value.
    """
    if strides[0] == 1:
        yield runs.owners(), runs.values.astype(np.uint32)[:, None] * _MULTIPLIERS[0]
        if not (strides := strides[1:]):
            return
    stride = strides[0]
    block_counts = -(-runs.sizes() // stride)
    rows = np.repeat(np.arange(len(block_counts)), block_counts)
    positions = (
        runs.bounds[rows]
        + segment_positions(block_counts) * stride
        + np.arange(stride)[:, None]
    )
    shingles = runs.values.astype(np.uint32)[
        np.minimum(positions, runs.bounds[rows + 1] - 1)
    ]
    blocks = np.stack(
        [(shingles * multiplier).min(axis=0) for multiplier in _MULTIPLIERS]
    ).T.copy()
    while stride <= strides[-1]:
        next_block = np.minimum(
            np.arange(len(rows)) + 1, sizes_to_offsets(block_counts)[rows + 1] - 1
        )
        windows = np.minimum(blocks, blocks[next_block])
        if stride in strides:
            yield rows, windows
        is_even = segment_positions(block_counts) % 2 == 0
        blocks = windows[is_even]
        rows = rows[is_even]
        block_counts = -(-block_counts // 2)
        stride = 2 * stride


class _SizePartition:
    """Sorted MinHash values of similarly sized items, with a bitmap prefilter on their low bits."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray, needed: int):
        self._salts = _SALTS[: signatures.shape[1]]
        keys = (signatures ^ self._salts).ravel()
        order = np.argsort(keys)
        self._keys, self._items = (
            keys[order],
            items.astype(np.int32)[order // len(self._salts)],
        )
        self._needed = needed
        self._mask = 2 ** min(max(len(keys).bit_length() + 6, 18), 24) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys & self._mask] = True

    def candidates(
        self, rows: np.ndarray, windows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, items)`` for items that share enough MinHash values with a row's windows."""
        keys = (windows ^ self._salts).ravel()
        hits = np.flatnonzero(self._occupied.take(keys & self._mask))
        hits = hits[isin_sorted(self._keys, keys[hits])]
        hit_rows, row_starts = np.unique(
            rows[hits // len(self._salts)], return_index=True
        )
        for row, row_keys in zip(
            hit_rows.tolist(), map(np.unique, np.split(keys[hits], row_starts[1:]))
        ):
            starts, ends = (
                np.searchsorted(self._keys, row_keys, side)
                for side in ("left", "right")
            )
            entries = concat_ranges(starts, ends - starts)
            items, match_counts = np.unique(self._items[entries], return_counts=True)
            if match_counts.max() >= self._needed:
                yield row, items[match_counts >= self._needed]


class ItemIndex:
    """MinHash index of benchmark items (``item_id``, ``shingles``), partitioned by size."""

    def __init__(self, items: pa.Table, threshold: float):
        shingle_sets = to_ragged(items["shingles"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.sizes = shingle_sets.sizes()
        self._sets = Ragged(shingle_sets.values.view(np.uint64), shingle_sets.bounds)
        self._threshold = threshold
        shingles = shingle_sets.values.astype(np.uint32)
        signatures = np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, shingle_sets.bounds[:-1])
                for multiplier in _MULTIPLIERS
            ]
        )
        strides = 2 ** np.ceil(np.log2(self.sizes)).astype(np.int64)
        self._partitions = {}
        for stride in np.unique(strides).tolist():
            indices = np.flatnonzero(strides == stride)
            if stride == 1:
                self._partitions[stride] = _SizePartition(
                    indices, signatures[indices, :1], needed=1
                )
            else:
                min_matches = min_matching_hashes(
                    int(self.sizes[indices].min()), 2 * stride, threshold
                )
                self._partitions[stride] = _SizePartition(
                    indices, signatures[indices], min_matches
                )

    def search(self, runs: Ragged) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield matching rows of ``runs`` with their contained items and shared shingle counts."""
        signatures_by_stride = window_signatures(runs, list(self._partitions))
        for partition, (rows, windows) in zip(
            self._partitions.values(), signatures_by_stride
        ):
            for row, items in partition.candidates(rows, windows):
                item_shingles = self._sets.take(items)
                is_shared = isin_sorted(np.sort(runs.row(row)), item_shingles.values)
                shared_counts = Ragged(is_shared, item_shingles.bounds).sums(np.int64)
                is_contained = shared_counts / self.sizes[items] >= self._threshold
                if is_contained.any():
                    yield row, items[is_contained], shared_counts[is_contained]
