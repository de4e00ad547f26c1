"""Test near-duplicate embedding detection against the full cosine similarity matrix."""

import numpy as np
import pytest

from menumood.llm import queries
from menumood.llm.vector_duplicates import (
    compute_principal_axes,
    find_vector_duplicates,
)
from tests.llm.samples import find_connected_components
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_cosine_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    groups = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), min_id, i == min_id)
        for i, min_id in groups.items()
    ]


@pytest.mark.parametrize(
    ("block_bytes", "kind"), [(2**22, "float"), (30_000, "double")]
)
def test_matches_brute_force_regardless_of_block_size(frame, block_bytes, kind):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(200, 24)) * np.geomspace(3, 0.3, 24)
    vectors = centroids[rng.zipf(1.3, 1300) % 200] + 0.5 * rng.normal(size=(1300, 24))
    vectors[:40], vectors[40:60] = vectors[99], vectors[99] * np.arange(2, 22)[:, None]
    vectors = vectors.astype(np.float32).astype(float) if kind == "float" else vectors
    expected = brute_force_cosine_groups(vectors)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 1000
    df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA.replace("double", kind))
    assert_same_rows(
        find_vector_duplicates(df, block_bytes=block_bytes).collect(), expected
    )


def test_handles_high_dimensional_vectors(frame):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 5000))
    vectors = centroids[np.arange(40) % 12] + rng.normal(size=(40, 5000)) / 3
    expected = brute_force_cosine_groups(vectors)
    assert 12 < sum(is_kept for *_, is_kept in expected) < 40
    df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_same_rows(
        find_vector_duplicates(df, block_bytes=500_000).collect(), expected
    )


def test_sample_embeddings_match_brute_force(spark, medium_dir, given):
    rows = sorted(given("embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_cosine_groups(np.array([row["embedding"] for row in rows]))
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, medium_dir).collect(), expected
    )


def test_handles_threshold_boundary_and_edge_case_rows(frame):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    duplicates = [
        (1, [1e-200, 0.0]),
        (2, [1e200, 0.0]),
        *[(3, make_unit_vector(0.9 + 1e-12, 1))] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
        [1.0],
    ]
    singletons = [
        *enumerate([make_unit_vector(0.9 - 1e-12, -1), *invalid_vectors], 4),
        (None, [1.0, 0.0]),
    ]
    expected = [(i, 3, 1, i == 1) for i, _ in duplicates] + [
        (i, 0, i, True) for i, _ in singletons
    ]
    assert_same_rows(
        find_vector_duplicates(
            frame(duplicates + singletons, VECTORS_SCHEMA)
        ).collect(),
        expected,
    )
    assert find_vector_duplicates(frame([], VECTORS_SCHEMA)).collect() == []


def test_principal_axes_are_ordered_by_descending_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 3)) * [0.1, 5, 0.5]
    axes = compute_principal_axes(
        spark.createDataFrame(zip(vectors.tolist()), "vector array<double>"), 3
    )
    assert (
        np.abs(axes.directions).argmax(axis=0).tolist() == [1, 2, 0]
        and axes.stops[0] == 1
    )
