"""Tests for incremental table updates, including idempotency and crash recovery."""

import shutil

import pytest

from menumood import enrich
from menumood.jobs import incremental
from menumood.sources import files
from menumood.sources.merged import MergedTable
from tests.samples import day, make_post, make_sale
from tests.support import assert_same_rows

# Synthetic (sales, posts) batches, keyed by run ID.
DELIVERIES = {
    1: (
        [
            make_sale(0),
            make_sale(0),
            make_sale(1, "2", 3),
            make_sale(40),
            make_sale("?"),
        ],
        [make_post(0, "good"), make_post(2, "awful")],
    ),
    2: (
        [make_sale(0, "5"), make_sale(2, None, 4, restaurant_id=None)],
        [make_post(1, "slow"), make_post(1, None)],
    ),
    3: ([make_sale(1, "1")], [make_post(1, "good")]),
}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def deliver(table, lexicon, tmp_path):
    def run_batch(run_id):
        sales, posts = DELIVERIES[run_id]
        input_dfs = table("menu_sales", sales), table("social_posts", posts)
        incremental.enrich_batch(run_id, *input_dfs, lexicon, str(tmp_path))

    return run_batch


@pytest.fixture
def assert_enriched_up_to(spark, table, lexicon, tmp_path):
    def check(last_run_id):
        sales, posts = (
            sum((DELIVERIES[n + 1][i] for n in range(last_run_id)), []) for i in (0, 1)
        )
        expected_df = enrich(
            table("menu_sales", sales), table("social_posts", posts), lexicon
        )
        stored_df = incremental.enriched_table(spark, str(tmp_path)).read()
        assert_same_rows(
            stored_df.select(expected_df.columns).collect(), expected_df.collect()
        )

    return check


def inject_crash_during_publish(monkeypatch, partition_path):
    """Simulate a crash after the old partition is deleted but before its replacement is in place."""
    original_publish = MergedTable._publish

    def failing_publish(self, run, staged):
        if self.path != str(partition_path.parent):
            return original_publish(self, run, staged)
        shutil.rmtree(partition_path)
        raise SimulatedCrash

    monkeypatch.setattr(MergedTable, "_publish", failing_publish)


def test_each_run_rewrites_only_affected_partitions(
    deliver, assert_enriched_up_to, tmp_path
):
    def list_data_files():
        return set((tmp_path / "enriched" / "data").glob("*/*.parquet"))

    deliver(1)
    assert_enriched_up_to(1)
    files_before = list_data_files()
    deliver(2)
    assert_enriched_up_to(2)
    files_after = list_data_files()
    assert {file.parent.name for file in files_before & files_after} == {
        f"date={day(40)}"
    }
    deliver(2)
    deliver(1)
    assert list_data_files() == files_after


@pytest.mark.parametrize("restart", [[2, 3], [3, 2]])
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    deliver, assert_enriched_up_to, tmp_path, monkeypatch, restart
):
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_during_publish(
            patch, tmp_path / "enriched" / "data" / f"date={day(0)}"
        )
        deliver(2)
    for run_id in restart:
        deliver(run_id)
    assert_enriched_up_to(3)


def test_daily_totals_merge_each_run_exactly_once(spark, table, tmp_path, monkeypatch):
    def merge_batch(run_id):
        sales_df = table("menu_sales", DELIVERIES[run_id][0])
        incremental.merge_daily_totals(run_id, sales_df, str(tmp_path))

    merge_batch(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_during_publish(patch, tmp_path / "data" / f"month_start={day(0)}")
        merge_batch(2)
    for run_id in (2, 2, 3, 1):
        merge_batch(run_id)
    stored_df = (
        incremental.daily_totals_table(spark, str(tmp_path)).read().drop("month_start")
    )
    assert sorted(stored_df.collect()) == [
        (7, day(0), 3, 25, 3, 1, 2),
        (7, day(1), 2, 7, 4, 1, 3),
        (7, day(40), 1, 10, 1, 1, 1),
    ]


def test_first_run_retry_is_idempotent_after_crash_before_run_marker(
    spark, table, tmp_path, monkeypatch
):
    sales_df = table("menu_sales", [make_sale(0), make_sale(40)])
    original_touch = files.touch

    def crash_on_run_marker(session, path):
        if "/runs/" in path:
            raise SimulatedCrash
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", crash_on_run_marker)
        incremental.merge_daily_totals(1, sales_df, str(tmp_path))
    incremental.merge_daily_totals(1, sales_df, str(tmp_path))
    stored_df = incremental.daily_totals_table(spark, str(tmp_path)).read()
    assert [row.records for row in stored_df.collect()] == [1, 1]
