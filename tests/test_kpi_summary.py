"""Compare KPIs from the bitmap summary table with KPIs computed from synthetic records."""

import random

import pytest

from menumood import Config, Selection, filtered_view, write_enriched
from menumood.cli import main
from menumood.jobs.kpis import run_trailing_kpis, write_summary, query_kpis
from menumood.operators import kpi_summary, panels, performance
from menumood.operators.enrichment import enrich
from tests.samples import SELECTIONS, day, make_post, make_sale, write_config
from tests.support import assert_same_rows

ITEMS = [None, "", *(f"dish {number}" for number in range(300))]


@pytest.fixture(scope="module")
def enriched(table, lexicon):
    choice = random.Random(4).choice
    day_offsets = [0, 1, 2, 4, 7, 11, 12, 20, 21, 40]
    sales = [
        make_sale(
            choice(day_offsets),
            choice(["0.1", "7.0001", None]),
            choice([1, -2, None]),
            menu_item_name=choice(ITEMS),
            restaurant_id=choice([7, 7, 7, 2, None]),
            meal_type=choice(["Lunch", "Dinner"]),
        )
        for _ in range(6000)
    ]
    sales.append(make_sale(4, restaurant_id=3, menu_item_name=None))
    posts = [
        make_post(choice(day_offsets), choice(["good", "fine", "awful"]))
        for _ in range(25)
    ]
    return enrich(table("menu_sales", sales), table("social_posts", posts), lexicon)


@pytest.fixture(scope="module")
def folder(enriched, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("kpis"))
    write_summary(enriched, path)
    return path


def test_item_codes_are_dense_and_ordered_by_first_sale_date(enriched, as_if_large):
    first_dates_df = (
        enriched.dropna(subset="menu_item_name")
        .groupBy("menu_item_name")
        .agg({"date": "min"})
    )
    names = [
        name for name, _ in sorted(first_dates_df.collect(), key=lambda row: row[::-1])
    ]
    assert_same_rows(kpi_summary.item_codes(enriched).collect(), zip(names, range(301)))


def test_trailing_kpis_match_brute_force_aggregation(spark, enriched, folder):
    records, expected = enriched.collect(), []
    for scope, restaurant_id in [
        ("all", None),
        *(("restaurant", number) for number in (2, 3, 7)),
    ]:
        scope_rows = [
            row
            for row in records
            if scope == "all" or row.restaurant_id == restaurant_id
        ]
        for length, end in (
            (length, end) for length in (1, 3, 8, 400) for end in range(41)
        ):
            if rows := [
                row for row in scope_rows if day(end - length) < row[0] <= day(end)
            ]:
                sums = [
                    sum(row[name] or 0 for row in rows)
                    for name in ("sales", "quantity_sold")
                ]
                avg_sentiment = sum(row.sentiment for row in rows) / len(rows)
                unique_items = len({row.menu_item_name for row in rows} - {None})
                window_key = scope, restaurant_id, length, day(end)
                expected.append(
                    (*window_key, len(rows), *sums, avg_sentiment, unique_items)
                )
    assert_same_rows(
        run_trailing_kpis(spark, folder, [8, 1, 3, 400, 3]).collect(), expected
    )


@pytest.mark.parametrize(
    "selection",
    [Selection(day(1), day(11), 7, meal_type="Lunch"), Selection(day(50), day(60))],
)
def test_query_kpis_reads_only_summary_and_matches_filtered_view(
    spark, enriched, folder, selection
):
    actual_df = query_kpis(spark, folder, selection)
    assert all("/summary/" in file for file in actual_df.inputFiles())
    expected_df = performance.kpis(filtered_view(enriched, selection))
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_bitmaps_reduce_rows_joined_to_selections(
    spark, enriched, folder, table, monkeypatch
):
    selections_df = table("dashboard_filters", SELECTIONS)
    input_counts = []
    original_match = kpi_summary.match_selections
    for module in (kpi_summary, panels):
        monkeypatch.setattr(
            module,
            "match_selections",
            lambda df, selections_df: input_counts.append(df.count())
            or original_match(df, selections_df),
        )
    actual = kpi_summary.compute_selection_kpis(
        spark.read.parquet(f"{folder}/summary"), selections_df
    ).collect()
    assert_same_rows(actual, panels.selection_kpis(enriched, selections_df).collect())
    assert 20 * input_counts[0] < input_counts[1]


def test_cli_writes_and_queries_summary(spark, enriched, tmp_path, capsys):
    config = Config("s", "p", f"{tmp_path}/enriched", "parquet", f"{tmp_path}/reports")
    write_enriched(enriched, config.enriched)
    config_path = write_config(tmp_path, config)
    with pytest.raises(ValueError, match="windows"):
        main(["trailing", config_path, "--windows", "0"])
    main(["trailing", config_path, "--windows", "2"])
    trailing_df = spark.read.parquet(f"{config.reports}/kpis/trailing").filter(
        "restaurant_id = 3"
    )
    assert sorted(trailing_df.select("date", "unique_items").collect()) == [
        (day(4), 0),
        (day(5), 0),
    ]
    main(["kpis", config_path])
    assert "|6001|" in capsys.readouterr().out.replace(" ", "")
