"""Test atomic publishing of enriched table versions, crash recovery and data skipping."""

import pytest

from menumood import Selection, enrich, filtered_view, read_enriched, write_enriched
from menumood.cli import main
from menumood.jobs import publishing
from menumood.operators.sentiment import score_posts
from menumood.sources import files
from menumood.sources.enriched import DATA_SKIPPING_OPTIONS, read_version
from menumood.sources.versions import VersionStore
from tests.samples import day, make_post, make_sale, write_config
from tests.support import assert_same_rows, measured

# Synthetic batches: the second has a duplicate sale and a late-arriving post; the third is empty.
SALES = {
    1: [make_sale(0), make_sale(1), make_sale(None)],
    2: [make_sale(0), make_sale(2, None)],
    3: [],
}
POSTS = {
    1: [make_post(0, "good"), make_post(2, "slow")],
    2: [make_post(0, "awful"), make_post(1, None)],
    3: [],
}


class SimulatedCrash(Exception):
    """Raised to simulate a job's process terminating mid-run."""


@pytest.fixture
def versions(spark, tmp_path):
    return VersionStore(spark, str(tmp_path / "table"))


@pytest.fixture
def deliver(table, lexicon, versions):
    def publish(batch_id):
        scored_df = score_posts(table("social_posts", POSTS[batch_id]), lexicon)
        publishing.publish_batch(
            batch_id, table("menu_sales", SALES[batch_id]), scored_df, versions
        )

    return publish


@pytest.fixture
def assert_is_version(table, lexicon):
    def check(actual_df, version_number):
        sales, posts = (
            sum((batches[k + 1] for k in range(version_number)), [])
            for batches in (SALES, POSTS)
        )
        expected_df = enrich(
            table("menu_sales", sales), table("social_posts", posts), lexicon
        )
        assert_same_rows(actual_df.collect(), expected_df.collect())

    return check


def test_readers_have_snapshot_isolation(spark, versions, deliver, assert_is_version):
    with pytest.raises(FileNotFoundError):
        read_enriched(spark, versions.folder, "published")
    deliver(1)
    snapshot_df = read_enriched(spark, versions.folder, "published")
    for batch_id in (2, 1, 2, 3):
        deliver(batch_id)
    assert [version.number for version in versions.published()] == [1, 2, 3]
    assert_is_version(snapshot_df, 1)
    assert_is_version(read_version(spark, versions.get(2)), 2)
    assert_is_version(read_enriched(spark, versions.folder, "published"), 3)


def test_crash_after_any_step_leaves_complete_version(
    spark, versions, deliver, assert_is_version, monkeypatch
):
    deliver(1)
    steps = [
        (publishing, "write_table", 1),
        (publishing, "write_version", 1),
        (files, "touch", 2),
    ]
    for module, name, expected_version in steps:

        def run_then_crash(*args, step=getattr(module, name)):
            step(*args)
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(module, name, run_then_crash)
            deliver(2)
        assert_is_version(
            read_enriched(spark, versions.folder, "published"), expected_version
        )
    deliver(2)
    assert_is_version(read_enriched(spark, versions.folder, "published"), 2)
    assert [version.number for version in versions.abandoned()] == [2, 2]


def test_failed_write_preserves_previous_version(spark, versions):
    df = spark.range(100).selectExpr("DATE '2024-01-01' AS date", "id")
    write_enriched(df, versions.folder, "published")
    failing_df = df.selectExpr("date", "1 DIV (id - 99) AS id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_enriched(failing_df, versions.folder, "published")
    assert_same_rows(
        read_enriched(spark, versions.folder, "published").collect(), df.collect()
    )


def test_publish_rejects_stale_draft(versions):
    stale_draft = versions.draft()
    committed_draft = versions.draft()
    versions.publish(committed_draft)
    with pytest.raises(ValueError, match="cannot follow"):
        versions.publish(stale_draft)
    assert versions.published() == [committed_draft]


def count_scanned_rows(df) -> int:
    """Execute the query and return its file scan's ``numOutputRows`` metric."""
    df.toArrow()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_filtered_view_skips_most_rows_of_clustered_table(spark, tmp_path):
    # Unclustered synthetic sales, skewed so that restaurant 7 has a third of the rows.
    sales_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 365)) AS date",
        "IF(id % 3 = 0, 7, pmod(xxhash64(id), 200)) AS restaurant_id",
        "IF(id % 97 = 0, NULL, 'type ' || restaurant_id % 8) AS restaurant_type",
        "IF(id % 7 < 2, 'Lunch', 'Dinner') AS meal_type",
        "bigint(id % 5 = 0) AS has_promotion",
    )
    tables = []
    for file_format in ("parquet", "published"):
        write_enriched(sales_df, str(tmp_path / file_format), file_format)
        tables.append(read_enriched(spark, str(tmp_path / file_format), file_format))
    for selection in [
        Selection(restaurant_id=42),
        Selection(restaurant_type="type 3"),
        Selection(day(0), day(30), 7, meal_type="Dinner", has_promotion=False),
    ]:
        unclustered_df, clustered_df = (filtered_view(df, selection) for df in tables)
        assert (
            count_scanned_rows(unclustered_df) == 300_000
            and 0 < count_scanned_rows(clustered_df) < 300_000 / 4
        )
        assert_same_rows(clustered_df.collect(), unclustered_df.collect())


def test_existing_rows_are_reclustered_only_after_batches_accumulate(
    spark, table, lexicon, versions
):
    def make_sales_df(start, end):
        # Unclustered synthetic sales.
        return spark.range(start, end).selectExpr(
            "string(date_add(DATE '2024-01-01', int(id % 3))) AS date",
            "pmod(xxhash64(id), 200) AS restaurant_id",
            "2 AS actual_selling_price",
            "id AS quantity_sold",
            *(["'later' AS note"] if start else []),
        )

    def publish_and_count_shuffled_rows(batch_id, start, end):
        scored_df = score_posts(table("social_posts", POSTS[batch_id]), lexicon)
        with measured(spark) as metrics:
            publishing.publish_batch(
                batch_id, make_sales_df(start, end), scored_df, versions
            )
        return metrics["shuffled_rows"]

    publish_and_count_shuffled_rows(1, 0, 100_000)
    assert 15_000 <= publish_and_count_shuffled_rows(2, 100_000, 115_000) < 16_000
    assert publish_and_count_shuffled_rows(3, 115_000, 130_000) >= 130_000
    v2_df = read_version(spark, versions.get(2))
    combined_sales_df = make_sales_df(0, 100_000).unionByName(
        make_sales_df(100_000, 115_000), allowMissingColumns=True
    )
    expected_df = enrich(
        combined_sales_df, table("social_posts", POSTS[1] + POSTS[2]), lexicon
    )
    assert v2_df.columns[-4:] == ["sales", "note", "sentiment", "num_posts"]
    expected_df = expected_df.select(v2_df.columns)
    assert v2_df.dtypes == expected_df.dtypes
    assert v2_df.count() == 115_000 and expected_df.exceptAll(v2_df).isEmpty()
    assert (
        0
        < count_scanned_rows(filtered_view(v2_df, Selection(restaurant_id=42)))
        < 115_000 / 4
    )


@pytest.mark.parametrize(
    ("rows_each", "bloom_filter", "skipped"),
    [(100, False, True), (1, True, True), (1, False, False)],
    ids=["dictionary", "Bloom filter", "neither"],
)
def test_dictionary_or_bloom_filter_skips_absent_id_within_min_max_range(
    spark, tmp_path, monkeypatch, rows_each, bloom_filter, skipped
):
    if not bloom_filter:
        for option in [name for name in DATA_SKIPPING_OPTIONS if "bloom" in name]:
            monkeypatch.delitem(DATA_SKIPPING_OPTIONS, option)
    even_id_expr = f"id DIV {rows_each} * 2 AS restaurant_id"
    df = spark.range(20_000).selectExpr("DATE '2024-01-01' AS date", even_id_expr)
    write_enriched(df, str(tmp_path), "published")
    published_df = read_enriched(spark, str(tmp_path), "published")
    assert (
        count_scanned_rows(filtered_view(published_df, Selection(restaurant_id=11)))
        == 0
    ) == skipped
    assert filtered_view(published_df, Selection(restaurant_id=12)).count() == rows_each


def test_cli_publishes_and_lists_versions(spark, delivered, tmp_path, capsys):
    sales_files = {"a.csv": "date,actual_selling_price,quantity_sold\n2024-01-01,2,3\n"}
    config = delivered(sales_files, {"a.csv": "date,post_text\n"})
    config_path = write_config(tmp_path, config)
    for run_id in ("1", "2", "2"):
        main(["publish", config_path, "--run", run_id, "--output", config.enriched])
    main(["versions", config.enriched])
    assert capsys.readouterr().out.count("published ") == 2
    assert read_enriched(spark, config.enriched, "published").count() == 2
