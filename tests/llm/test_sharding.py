"""Test that shards are balanced, contiguous, clustered by metadata and written as planned."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from menumood.llm import queries
from menumood.llm.sharding import plan_shards, write_shards
from menumood.operators import skew
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_same_rows

POINTS_SCHEMA = "doc_id bigint, text string, x double, y int"


def assert_balanced_and_contiguous(plan: pd.DataFrame, num_shards: int):
    sizes = plan.groupby("shard")["size"].sum().reindex(range(num_shards), fill_value=0)
    assert sizes.sum() == plan["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= plan["size"].max() + 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in plan.groupby("shard").slot
    )


def test_sample_documents_are_balanced_across_24_shards(spark, medium_dir, given):
    plan = queries.document_shards(spark, medium_dir).toPandas()
    encoded = [(row["doc_id"], row["text"].encode()) for row in given("documents")]
    actual = plan[["doc_id", "size", "text_crc32"]].to_numpy().tolist()
    assert_same_rows(
        actual, [(i, len(text) + 8, zlib.crc32(text)) for i, text in encoded]
    )
    assert_balanced_and_contiguous(plan, 24)
    duplicate_groups = plan.groupby("text_crc32").agg(
        size=("size", "sum"), shards=("shard", "nunique")
    )
    assert (
        duplicate_groups[duplicate_groups["size"] <= plan["size"].max()].shards == 1
    ).all()


def test_splits_grid_into_target_size_quadrants_regardless_of_partitioning(frame):
    docs = frame(
        [(i, f"{i:02}", float(i % 10), i // 10) for i in range(100)], POINTS_SCHEMA
    )
    plan = plan_shards(docs, ["x", "y"], target_bytes=250).collect()
    quadrants = {(row.doc_id % 10 // 5, row.doc_id // 50, row.shard) for row in plan}
    assert len(quadrants) == len({shard for *_, shard in quadrants}) == 4
    assert_same_rows(
        plan_shards(docs.repartition(7), ["x", "y"], shards=4).collect(), plan
    )


def reference_kd_tree_shards(
    points: pd.DataFrame, first_shard: int, num_shards: int, offset: int, boundaries
) -> dict:
    """Map each point to a shard by recursively sorting and splitting on the widest dimension."""
    if num_shards == 1:
        return dict.fromkeys(points.index, first_shard)
    half = num_shards // 2
    widths = points[["x", "label"]].max() - points[["x", "label"]].min()
    points = points.sort_values(widths.idxmax())
    is_left = (
        2 * (offset + points["size"].cumsum() - boundaries[first_shard + half])
        <= points["size"]
    )
    left, right = points[is_left], points[~is_left]
    right_shards = reference_kd_tree_shards(
        right,
        first_shard + half,
        num_shards - half,
        offset + left["size"].sum(),
        boundaries,
    )
    return (
        reference_kd_tree_shards(left, first_shard, half, offset, boundaries)
        | right_shards
    )


def test_shards_match_reference_kd_tree_leaves(frame):
    rng = random.Random(2)
    coordinates = zip(rng.sample(range(1000), 300), rng.sample(range(1000), 300))
    rows = [
        (i, f"{i:{rng.randint(20, 200)}}", x**1.2, f"s{s}")
        for i, (x, s) in enumerate(coordinates)
    ]
    points = pd.DataFrame(rows, columns=["doc_id", "text", "x", "label"]).sort_values(
        "label"
    )
    points["size"] = points.text.str.len() + 8
    points["label"] = points["size"].cumsum() - points["size"] / 2
    for name in ("x", "label"):
        points[name] = (points[name] - points[name].min()) / np.ptp(points[name])
    boundaries = [points["size"].sum() * shard // 7 for shard in range(7)]
    docs = frame(rows, "doc_id bigint, text string, x double, label string")
    plan = plan_shards(docs, ["x", "label"], shards=7).select("doc_id", "shard")
    assert dict(plan.collect()) == reference_kd_tree_shards(points, 0, 7, 0, boundaries)


def test_colocates_duplicates_that_fill_half_a_shard(frame):
    rows = [(i, f"{i:04}", float(i), None) for i in range(300)]
    rows += [(i, "same", 149.5, None) for i in range(300, 400)]
    plan = plan_shards(frame(rows, POINTS_SCHEMA), ["x"], shards=2).where(
        "doc_id >= 300"
    )
    assert plan.select("shard").distinct().count() == 1


def test_spreads_hot_key_across_shards(frame):
    rows = [(i, "hot" if i % 5 else f"cold {i}", 1.0, None) for i in range(500)]
    plan = plan_shards(frame(rows, POINTS_SCHEMA), ["x", "y"], shards=3)
    assert_balanced_and_contiguous(plan.toPandas(), 3)


def test_edge_case_rows_are_planned_and_written_in_slot_order(frame, tmp_path):
    metadata = [None, float("nan"), float("inf"), -1e308, -1e308, 1e308, 0.0]
    rows = [
        (*row, x, None)
        for row, x in zip([*EDGE_CASE_ROWS, (1, "é" * 1_000_000)], metadata)
    ]
    docs = frame(rows, POINTS_SCHEMA)
    plan = plan_shards(docs, ["x", "y", "size"], shards=4)
    planned = plan.toPandas().sort_values(["shard", "slot"])
    assert_balanced_and_contiguous(planned, 4)
    write_shards(docs, plan, str(tmp_path / "shards"))
    written = pd.read_parquet(tmp_path / "shards")
    assert written.slot.tolist() == planned.slot.tolist() and set(written["size"]) == {
        "extra"
    }
    assert [len((text or "").encode()) + 8 for text in written.text] == planned[
        "size"
    ].tolist()
    assert len(written) == len(rows)


def test_empty_input_returns_no_shards(frame):
    assert plan_shards(frame([], POINTS_SCHEMA), ["x"], shards=3).collect() == []


@pytest.mark.parametrize("limit", [10**6, 10])
def test_writes_all_rows_with_colliding_join_keys(frame, tmp_path, monkeypatch, limit):
    for name in ("MAX_BROADCAST_BYTES", "MAX_ROWS_PER_KEY", "MAX_ROWS_PER_WINDOW"):
        monkeypatch.setattr(skew, name, limit)
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    colliding_rows = [
        (None, "plumless"),
        (None, "buckeroo"),
        (1, None),
        (1, ""),
        *[(2, "same")] * 30,
    ]
    docs = frame(
        [(*row, 0.0, y) for y, row in enumerate([*colliding_rows, (3, "alone")])],
        POINTS_SCHEMA,
    )
    plan = plan_shards(docs, ["y"], shards=1)
    path = str(tmp_path / "shards")
    write_shards(docs, plan, path)
    written = docs.sparkSession.read.parquet(path)
    doc_cols = ("doc_id", "text", "y")
    plan_cols = ("doc_id", "shard", "slot")
    assert_same_rows(
        written.select(*doc_cols).collect(), docs.select(*doc_cols).collect()
    )
    assert_same_rows(
        written.select(*plan_cols).collect(), plan.select(*plan_cols).collect()
    )


def test_writes_distinct_rows_to_planned_shard_and_slot(frame, tmp_path):
    docs = frame([(i, f"text {i}", float(i), i) for i in range(20)], POINTS_SCHEMA)
    plan = plan_shards(docs, ["x"], shards=2)
    path = str(tmp_path / "shards")
    write_shards(docs, plan, path)
    written = docs.sparkSession.read.parquet(path).select("y", "shard", "slot")
    assert_same_rows(
        written.collect(), plan.select("doc_id", "shard", "slot").collect()
    )
