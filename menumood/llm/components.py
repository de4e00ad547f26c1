"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.llm.corpus import salted_join
from menumood.workspace import checkpoint, checkpoint_with_metrics

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 250_000


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node from ``0`` to ``num_nodes - 1`` to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = np.maximum(src, dst)[unmerged], np.minimum(src, dst)[unmerged]
        np.minimum.at(roots, src, dst)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the result of ``find_roots`` updated with additional edges."""
    return find_roots(len(roots), roots[src], roots[dst])[roots]


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[find_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node connected to it.

    ``edges`` holds undirected edges between ``node`` and ``parent``; edges with a null endpoint are
    ignored. Each iteration contracts the edges within each task to stars, then applies the
    small-star and large-star steps of Kiveris et al. (2014), so the number of iterations is
    logarithmic in the longest path. To avoid skew, the centre of a large star is only ever used as
    the key of a salted join.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    edges = edges.select("node", "parent").filter("node <> parent")
    edges, metrics = checkpoint_with_metrics(
        edges, "count(*) AS links", "count(*) AS moved"
    )
    while metrics["moved"]:
        num_tasks = math.ceil(metrics["links"] / links_per_task)
        stars = (
            edges.select("node", "parent")
            .coalesce(num_tasks)
            .mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        edges, metrics = checkpoint_with_metrics(
            _relink_to_min_parent(stars),
            "count(*) AS links",
            "count_if(moved) AS moved",
        )
    return edges.selectExpr("node", "parent AS component")


def _relink_to_min_parent(stars: DataFrame) -> DataFrame:
    """Relink each node and its other parents to its smallest parent, then to the grandparent."""
    # A node has at most one parent from each contraction.
    nodes = stars.groupBy("node").agg(
        F.min("parent").alias("parent"), F.collect_set("parent").alias("parents")
    )
    nodes = checkpoint(nodes)
    edges = nodes.selectExpr(
        "explode(array_append(array_remove(parents, parent), node)) AS node",
        "parent",
        "size(parents) > 1 AS merged",
    )
    grandparents = nodes.selectExpr("node AS parent", "parent AS grandparent")
    child_counts = edges.groupBy("parent").count()
    return salted_join(edges, grandparents, "parent", child_counts, "left").selectExpr(
        "node",
        "coalesce(grandparent, parent) AS parent",
        "merged OR grandparent IS NOT NULL AS moved",
    )
