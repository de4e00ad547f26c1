"""Test the physical plan properties that determine whether a query scales."""

import pytest

from menumood import Selection, filtered_view, read_enriched, read_posts
from menumood.jobs import dashboard, results
from menumood.operators import panels, selections
from menumood.plans.catalog import get_named_queries
from menumood.plans.dataset import Dataset
from tests.samples import day, write_files


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query, mode="simple"):
        df = (
            get_named_queries()[query](spark, small_dir)
            if isinstance(query, str)
            else query
        )
        df.explain(mode)
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scoring_uses_no_shuffle_or_python_udf(plan_of):
    plan = plan_of("score_posts")
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_enrichment_shuffles_only_daily_post_aggregates(spark, small_dir, plan_of):
    plan = plan_of(Dataset(spark, small_dir).enriched())
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan


def test_dates_are_parsed_once_per_row(plan_of):
    assert plan_of("monthly_revenue").count("regexp_replace") == 1


def test_equality_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of("filtered_view", "formatted")
    predicates = (
        "restaurant_id,7",
        "restaurant_type,Cantina",
        "meal_type,Dinner",
        "has_promotion,1",
    )
    for predicate in predicates:
        assert f"EqualTo({predicate})" in plan


def test_date_range_is_pushed_down_to_enriched_table_scan(spark, odd_dir, plan_of):
    enriched_df = read_enriched(spark, Dataset(spark, odd_dir).store_enriched())
    plan = plan_of(filtered_view(enriched_df, Selection(day(0), day(9))), "formatted")
    assert f"GreaterThanOrEqual(date,{day(0)}), LessThanOrEqual(date,{day(9)})" in plan


def test_raw_csv_is_parsed_in_one_scan_without_shuffle(spark, tmp_path, plan_of):
    plan = plan_of(read_posts(spark, write_files(tmp_path, {"a.csv": "date\n1\n"})))
    assert plan.count("FileScan csv") == 1 and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["filter_kpis", "filter_revenue_box"])
def test_records_are_aggregated_before_selection_join(
    spark, odd_dir, plan_of, monkeypatch, name
):
    join_input_plans = []

    def spy_match_selections(df, selections_df):
        join_input_plans.append(plan_of(df))
        return selections.match_selections(df, selections_df)

    monkeypatch.setattr(panels, "match_selections", spy_match_selections)
    get_named_queries()[name](spark, odd_dir)
    assert ["HashAggregate" in plan.splitlines()[2] for plan in join_input_plans] == [
        True
    ]


def test_dashboard_scans_records_twice_and_joins_only_aggregates(
    spark, odd_dir, tmp_path, monkeypatch
):
    dataset = Dataset(spark, odd_dir)
    scan_flags = []
    join_flags = []
    enriched_path = dataset.store_enriched()
    original_checkpoint = type(dataset.sales()).checkpoint

    def reads_enriched_table(df):
        return any(enriched_path in file for file in df.inputFiles())

    def make_spy(flags, func):
        return lambda df, *args: flags.append(reads_enriched_table(df)) or func(
            df, *args
        )

    monkeypatch.setattr(
        type(dataset.sales()), "checkpoint", make_spy(scan_flags, original_checkpoint)
    )
    monkeypatch.setattr(
        results, "write_table", make_spy(scan_flags, results.write_table)
    )
    monkeypatch.setattr(
        dashboard, "match_selections", make_spy(join_flags, selections.match_selections)
    )
    dashboard.run_dashboard(
        spark, enriched_path, dataset.table("dashboard_filters"), str(tmp_path)
    )
    assert sum(scan_flags) == 2 and join_flags == [False, False]


def test_unused_columns_are_pruned(plan_of):
    read_schema = "struct<date:string,menu_item_name:string,quantity_sold:bigint>"
    assert f"ReadSchema: {read_schema}" in plan_of("top_items", "formatted")


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_items")
    assert "TakeOrderedAndProject" in plan_of("unknown_words")
    assert "row_number(), 10, Partial" in plan_of("restaurant_top_items")


@pytest.mark.parametrize(
    "name",
    [
        "filter_kpis",
        "filter_sentiment_correlation",
        "dashboard_cube",
        "item_sentiment_correlation",
        "lagged_sentiment_correlation",
        "baseline_backtest_errors",
    ],
)
def test_statistics_scan_sales_once_and_avoid_expensive_operators(plan_of, name):
    plan = plan_of(name, "formatted")
    assert plan.count("menu_sales.parquet") == 1
    for forbidden_operator in ("NestedLoop", "Cartesian", "Python", "collect_list"):
        assert forbidden_operator not in plan


@pytest.mark.parametrize(
    "name",
    [
        "units_backtest",
        "item_demand_outlook",
        "rolling_revenue_backtest",
        "robust_sentiment_trend",
    ],
)
def test_each_series_is_fitted_once(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


def test_small_series_are_fitted_across_multiple_partitions(spark, odd_dir):
    models_df = get_named_queries()["item_demand_outlook"](spark, odd_dir)
    assert (
        len(
            {
                row[0]
                for row in models_df.selectExpr("spark_partition_id()", "ar1").collect()
            }
        )
        == 4
    )
