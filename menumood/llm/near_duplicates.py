"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

1. Each text is sketched (Dahlgaard, Knudsen and Thorup, 2017) and the sketch is split into bands.
   Documents with identical shingle sets are deduplicated to one representative.
2. Documents that share a band are candidates. Candidate pairs are never enumerated: each document
   is linked to the minimum id in each of its buckets, and each connected component is a *family*.
3. Each task processes a tile (a bounded subset of a family), computes exact overlaps of the full
   shingle sets, and emits only the edges needed to preserve connectivity.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.sql import quoted
from menumood.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    concat_ragged,
    rebatch_by_text_size,
)
from menumood.llm.components import EDGE_SCHEMA, connected_components
from menumood.llm.corpus import salted_join, join_by_id, materialize_to_parquet, texts
from menumood.llm.similarity import cluster_similar_sets, similarity_sketches
from menumood.llm.words import (
    sorted_unique_per_row,
    build_shingles,
    tokenize_whitespace,
)
from menumood.operators.skew import checkpoint_with_size, lookup_join
from menumood.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# With these settings, the false negative rate for a pair at the threshold is about 5 in a million.
BANDS, BAND_WIDTH = 32, 4
BLOCK_SHINGLES = 2**20
# Short documents count as this many shingles, which also bounds the number of documents per block.
_MIN_SHINGLES = 128


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_width: int = BAND_WIDTH,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``; use more or narrower bands for a
    lower threshold. ``component_id`` is the minimum id in the connected component, and that
    document is kept. ``block_shingles`` bounds task memory and does not affect the result.

    A text with too few words forms a single shingle; a null or blank text has none and matches
    nothing. Rows that share an id count as one document. Rows with a null id are not compared and
    are kept with a null component. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    docs = texts(docs)
    sketches = materialize_to_parquet(
        _compute_sketches(docs, shingle_words, bands, band_width), "sketches"
    )
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = eligible.groupBy("fingerprint", "n_shingles").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("count"),
        F.any_value("buckets").alias("buckets"),
    )
    representatives = materialize_to_parquet(representatives, "originals")
    exact_matches = salted_join(
        eligible.select("fingerprint", "doc_id"),
        representatives,
        "fingerprint",
        sizes=representatives,
    )

    load_expr = f"least(greatest(max(n_shingles), {_MIN_SHINGLES}) / {block_shingles}, 1) AS load"
    families = (
        _include_component_roots(
            connected_components(_build_bucket_edges(representatives))
        )
        .join(representatives.selectExpr("node AS doc_id", "n_shingles"), "doc_id")
        .groupBy("doc_id", "family")
        .agg(F.expr(load_expr))
    )
    members = materialize_to_parquet(join_by_id(docs, families, "inner"), "families")
    edges = _verify_candidate_edges(members, min_similarity, shingle_words)

    components = connected_components(
        edges.unionByName(exact_matches.selectExpr("node", "doc_id AS parent"))
    )
    return sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns.

    Rows that share an id are deduplicated to the one with the longest text. Ties go to the row
    whose JSON representation sorts last.
    """
    flagged = find_near_duplicates(docs, threshold).filter("doc_id IS NOT NULL")
    duplicates = (
        flagged.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicates, metrics = checkpoint_with_metrics(
        duplicates, "count_if(kept) AS repeated"
    )
    deduplicated = join_by_id(docs, duplicates.select("doc_id"), "left_anti")
    if metrics["repeated"]:
        repeated_id_rows = join_by_id(
            docs, duplicates.filter("kept").select("doc_id"), "left_semi"
        )
        longest_row = F.expr(
            "max_by(struct(*), struct(length(text), to_json(struct(*)))) AS longest"
        )
        deduplicated = deduplicated.unionByName(
            repeated_id_rows.groupBy("doc_id").agg(longest_row).select("longest.*")
        )
    return deduplicated.select(*map(quoted, docs.columns))


def shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> Ragged:
    """Return the distinct shingles of each ``text`` in the batch."""
    return sorted_unique_per_row(
        build_shingles(
            tokenize_whitespace(pc.ascii_lower(batch["text"])), shingle_words
        )
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, bands: int, band_width: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position_salts = np.arange(bands * band_width, dtype=np.uint64) * GOLDEN_GAMMA
        for batch in rebatch_by_text_size(batches):
            shingles = shingle_sets(batch, shingle_words)
            sketch_hashes = mix64(
                similarity_sketches(shingles, len(position_salts)) + position_salts
            )
            buckets = sketch_hashes.reshape(-1, band_width).sum(axis=1).view(np.int64)
            fingerprints = np.column_stack(
                [
                    shingles.sums(),
                    Ragged(mix64(shingles.values), shingles.bounds).sums(),
                ]
            )
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingles.sizes(),
                    "fingerprint": Ragged(
                        fingerprints.ravel(), 2 * row_offsets
                    ).to_binary(),
                    "buckets": Ragged(buckets, bands * row_offsets).to_lists(),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    return docs.mapInArrow(sketch_batches, schema)


def _build_bucket_edges(representatives: DataFrame) -> DataFrame:
    """Build an edge from each member of an LSH bucket to the bucket's minimum node id."""
    node_buckets = representatives.selectExpr("node", "explode(buckets) AS bucket")
    buckets = node_buckets.groupBy("bucket").agg(
        F.expr("min(node) parent"), F.expr("count(*) count")
    )
    shared_buckets = checkpoint(buckets.filter("count > 1"))
    return (
        salted_join(node_buckets, shared_buckets, "bucket", sizes=shared_buckets)
        .select("node", "parent")
        .distinct()
    )


def _include_component_roots(components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``family`` for all component members, including the roots."""
    members = components.selectExpr(
        "explode(array(node, component)) AS doc_id", "component AS family"
    )
    return members.distinct()


def _blocks(members: DataFrame) -> tuple[DataFrame, bool]:
    """Add each family's ``blocks`` count from its ``load``, and return whether any exceeds one."""
    block_counts = members.groupBy("family").agg(F.ceil(F.sum("load")).alias("blocks"))
    large_families, size = checkpoint_with_size(block_counts.filter("blocks > 1"))
    return (
        lookup_join(members, large_families, ["family"], "left", size).fillna(
            1, "blocks"
        ),
        size > 0,
    )


def _verify_candidate_edges(
    members: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Return edges that connect exactly the family members linked by chains of similar pairs.

    A single-block family is one tile. Larger families are first split by prefix filtering, which
    separates documents linked only by boilerplate. Each block is then compared with its neighbours
    in a ring, which connects a large cluster of near-duplicates at linear cost. Only documents
    outside the largest component are compared with all other blocks.
    """
    members, has_large_families = _blocks(members)
    if has_large_families:
        split_members = _split_by_prefix_filter(
            members.filter("blocks > 1").drop("blocks"), min_similarity, shingle_words
        )
        unsplit_members = members.filter("blocks = 1").drop("blocks")
        members, has_large_families = _blocks(
            materialize_to_parquet(
                unsplit_members.unionByName(split_members), "families"
            )
        )
    blocked = members.selectExpr("*", "pmod(xxhash64(doc_id), blocks) AS block")
    neighbour_blocks_expr = (
        "array_distinct(array(pmod(block - 1, blocks), pmod(block + 1, blocks)))"
    )
    edges = _compare_block_pairs(
        blocked, neighbour_blocks_expr, min_similarity, shingle_words
    )
    if not has_large_families:
        return edges
    edges = checkpoint(edges)
    reblocked = _reblock_by_largest_component(
        members.filter("blocks > 1"), connected_components(edges)
    )
    other_blocks_expr = (
        "array_remove(sequence(0, outside + IF(block < outside, inside, 0) - 1), block)"
    )
    return edges.unionByName(
        _compare_block_pairs(
            reblocked, other_blocks_expr, min_similarity, shingle_words
        )
    )


def _split_by_prefix_filter(
    members: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Regroup documents by their rarest shingles without separating any similar pair.

    With shingles sorted by ascending frequency, a similar pair's first common shingle is preceded
    by at most ``1 - t`` of the larger set and ``(1 - t) / (1 + t)`` of the smaller (Xiao et al.,
    2008). Boilerplate sorts last, so it only groups documents that contain little else.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles = shingle_sets(batch, shingle_words)
            family_ids = batch["family"].to_numpy().view(np.uint64)[shingles.owners()]
            salted = Ragged(
                (shingles.values + mix64(family_ids)).view(np.int64), shingles.bounds
            )
            yield pa.record_batch(
                [batch["doc_id"], salted.sums(), salted.sizes(), salted.to_lists()],
                names=["node", "digest", "n", "shingles"],
            )

    members = materialize_to_parquet(members, "large-families")
    doc_shingles = members.mapInArrow(
        shingle_batches, "node long, digest long, n long, shingles array<long>"
    )
    postings = doc_shingles.selectExpr(
        "node", "digest", "n", "explode(shingles) AS shingle"
    )
    shared_shingles = checkpoint(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    sorted_shingles = (
        salted_join(postings, shared_shingles, "shingle", sizes=shared_shingles)
        .groupBy("node", "digest", "n")
        .agg(
            F.expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared")
        )
    )
    numerator, denominator = min_similarity.as_integer_ratio()
    probe_prefix_end = (
        f"n * {denominator - numerator} DIV {denominator} - (n - size(shared))"
    )
    index_prefix_end = f"n * {denominator - numerator} DIV {denominator + numerator} - (n - size(shared))"
    prefixes = sorted_shingles.selectExpr(
        "node",
        f"{index_prefix_end} AS last_early",
        f"slice(shared, 1, int(greatest({probe_prefix_end} + 1, 0))) AS rarest",
    ).selectExpr("node", "last_early", "posexplode(rarest) AS (place, shingle)")
    prefixes = materialize_to_parquet(
        prefixes.selectExpr("node", "shingle", "place <= last_early AS early"), "rarest"
    )
    shingle_parents = prefixes.groupBy("shingle").agg(
        F.expr("min(node) FILTER (WHERE early) AS parent"), F.count("*").alias("count")
    )
    shingle_parents = checkpoint(shingle_parents.filter("parent IS NOT NULL"))
    edges = salted_join(
        prefixes, shingle_parents, "shingle", sizes=shingle_parents
    ).select("node", "parent")
    return members.drop("family").join(
        _include_component_roots(connected_components(edges.distinct())), "doc_id"
    )


def _reblock_by_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Reassign each family's blocks: first ``outside`` its largest component, then ``inside`` it.

    Families that already form a single component are excluded.
    """
    members = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = materialize_to_parquet(
        members.withColumn("component", F.coalesce("component", "doc_id")), "crowds"
    )
    largest_components = (
        members.groupBy("family", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("family")
        .agg(
            F.expr("max_by(component, struct(load, component)) AS crowd"),
            F.expr("ceil(max(load)) AS inside"),
            F.expr("ceil(sum(load) - max(load)) AS outside"),
        )
    )
    hash_expr = "xxhash64(doc_id)"
    block_expr = f"IF(component = crowd, outside + pmod({hash_expr}, inside), pmod({hash_expr}, outside))"
    unresolved_members = lookup_join(
        members, largest_components.filter("outside > 0"), ["family"]
    )
    return unresolved_members.selectExpr("*", f"{block_expr} AS block")


def _compare_block_pairs(
    members: DataFrame,
    paired_blocks_expr: str,
    min_similarity: Fraction,
    shingle_words: int,
) -> DataFrame:
    """Compare documents within the union of each ``block`` and each of its paired blocks."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = concat_ragged(
            [
                shingle_sets(batch, shingle_words)
                for batch in rebatch_by_text_size(tile.to_batches())
            ]
        )
        nodes = tile["doc_id"].to_numpy()
        parents = nodes[cluster_similar_sets(shingles, min_similarity)]
        return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)

    tiles = members.selectExpr(
        "family", "doc_id", "text", "block", f"explode({paired_blocks_expr}) AS other"
    )
    tiles = tiles.selectExpr(
        "family",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "doc_id",
        "text",
    )
    # Repartition explicitly: an existing partitioning by family alone would satisfy the groupBy
    # and leave all of a family's tiles in one task.
    tiles = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), "family", "low", "high"
    )
    return tiles.groupBy("family", "low", "high").applyInArrow(
        find_tile_edges, EDGE_SCHEMA
    )
