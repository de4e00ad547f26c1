"""Test incremental KPI summary loads of synthetic batches against a full recomputation."""

import pytest

from menumood import Selection, enrich, filtered_view
from menumood.cli import main
from menumood.jobs import kpis
from menumood.operators import kpi_summary, performance
from menumood.operators.sentiment import score_posts
from menumood.sources.versions import VersionStore
from tests.samples import day, make_post, make_sale, write_config
from tests.support import assert_same_rows


def make_dish_sales(day_offset, dish_ids):
    return [
        make_sale(day_offset, menu_item_name=f"dish {dish_id}") for dish_id in dish_ids
    ]


# The second batch repeats items, adds new ones for an earlier day and has a late-arriving post.
SALES = {
    1: [
        *make_dish_sales(1, range(70)),
        make_sale(2, menu_item_name=None),
        make_sale(None),
    ],
    2: [*make_dish_sales(1, range(60, 100)), *make_dish_sales(0, range(90, 140))],
    3: [],
}
POSTS = {
    1: [make_post(1, "good")],
    2: [make_post(1, "awful"), make_post(2, "fine")],
    3: [],
}


class SimulatedCrash(Exception):
    """Simulates the job's process terminating unexpectedly."""


@pytest.fixture
def deliver(table, lexicon, tmp_path):
    def append_batch(run_id):
        scored_df = score_posts(table("social_posts", POSTS[run_id]), lexicon)
        kpis.append_batch(
            run_id, table("menu_sales", SALES[run_id]), scored_df, str(tmp_path)
        )

    return append_batch


@pytest.fixture
def received(table, lexicon):
    def enrich_through_run(run_id):
        sales, posts = (
            sum((rows_by_run[k + 1] for k in range(run_id)), [])
            for rows_by_run in (SALES, POSTS)
        )
        return enrich(table("menu_sales", sales), table("social_posts", posts), lexicon)

    return enrich_through_run


def test_batch_appends_are_idempotent_and_atomic(
    spark, deliver, received, tmp_path, monkeypatch
):
    def assert_kpis_match(summary_df, run_id):
        actual_df = kpi_summary.compute_summary_kpis(summary_df, ["date"])
        assert_same_rows(
            actual_df.collect(), performance.kpis(received(run_id), ["date"]).collect()
        )

    def simulate_crash(*_):
        raise SimulatedCrash

    summary_dir = str(tmp_path)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionStore, "publish", simulate_crash)
        deliver(2)
    snapshot_df = kpis.read_summary(spark, summary_dir)
    for run_id in (2, 2, 3, 1):
        deliver(run_id)
    assert_kpis_match(snapshot_df, 1)
    assert_kpis_match(kpis.read_summary(spark, summary_dir), 3)

    both_days = Selection(day(0), day(1))
    actual_rows = kpis.query_kpis(spark, summary_dir, both_days).collect()
    assert_same_rows(
        actual_rows, performance.kpis(filtered_view(received(3), both_days)).collect()
    )
    assert actual_rows[0].unique_items == 140
    with pytest.raises(ValueError, match="grows by deliveries"):
        kpis.write_summary(received(1), summary_dir)


def test_append_to_full_table_summary_is_rejected(deliver, received, tmp_path):
    kpis.write_summary(received(1), str(tmp_path))
    with pytest.raises(ValueError, match="whole table"):
        deliver(2)


def test_summarise_command_appends_files_and_refreshes_trailing_kpis(
    spark, delivered, tmp_path
):
    sales_csv = (
        "date,menu_item_name,actual_selling_price,quantity_sold\n2024-01-01,Soup,2,3\n"
    )
    config = delivered(
        {"a.csv": sales_csv}, {"a.csv": "date,post_text\n2024-01-01,good\n"}
    )
    for run_id in ("1", "2"):
        main(
            [
                "summarise",
                write_config(tmp_path, config),
                "--run",
                run_id,
                "--windows",
                "7",
            ]
        )
    trailing_df = spark.read.parquet(f"{config.reports}/kpis/trailing")
    assert trailing_df.collect() == [("all", None, 7, day(0), 2, 12, 6, 0.5, 1)]
