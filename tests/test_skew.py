"""Test that the code paths for large inputs return the same results as those for small inputs."""

import pytest

from menumood.operators import quantiles, skew
from menumood.operators.grouping import totals
from menumood.plans.catalog import get_named_queries
from menumood.plans.sql import load_statements
from menumood.sources.merged import MergedTable
from tests.support import assert_same_rows, assert_same_table, run_sql


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_WINDOW", 20)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("name", ["describe_enriched", "filter_options"])
def test_queries_match_reference_sql_without_small_input_optimizations(
    spark, odd_dir, name
):
    result = get_named_queries()[name](spark, odd_dir).toArrow()
    assert_same_table(result, run_sql(load_statements()[name], odd_dir))


@pytest.mark.usefixtures("everything_is_large")
def test_running_totals_carry_across_window_partitions(spark):
    df = spark.range(300).selectExpr("int(id >= 290) AS k", "id", "2 AS w")
    expected = [(0, i, 2, 2 * i, 580) for i in range(290)]
    expected += [(1, 290 + i, 2, 2 * i, 20) for i in range(10)]
    assert_same_rows(skew.with_running_totals(df, ["k"], "id", "w").collect(), expected)


@pytest.mark.usefixtures("everything_is_large")
def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("IF(id < 3990, 0, id) AS k", "id")
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (3995, "cold")], "k bigint, name string"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = skew.lookup_join(skewed_df, lookup_df, ["k"], "left")
        joined_pdf = joined_df.selectExpr(
            "name", "spark_partition_id() AS task"
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    match_counts = joined_pdf.name.fillna("none").value_counts().to_dict()
    assert match_counts == {"hot": 3990, "none": 9, "cold": 1}
    assert joined_pdf.task.value_counts().max() < 2000


@pytest.mark.usefixtures("everything_is_large")
def test_salts_only_hot_keys_in_proportion_to_row_count(spark):
    df = spark.range(2000).selectExpr(
        "IF(id < 950, 0, IF(id > 1200, id, NULL)) AS k", "id"
    )
    hot_keys_df = skew.find_hot_keys(df, ["k"])
    assert sorted(row["_salts"] for row in hot_keys_df.collect()) == [3, 10]
    salt_counts = (
        skew.salt_hot_keys(df, ["k"], hot_keys_df)
        .toPandas()
        .fillna(-1)
        .groupby("k")["_salt"]
        .nunique()
    )
    assert salt_counts[salt_counts > 1].to_dict() == {-1: 3, 0: 10}


@pytest.mark.usefixtures("everything_is_large")
def test_skewed_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, tmp_path
):
    df = spark.range(0, 2000, 1, 8).selectExpr(
        "int(id % 100 = 0) AS day", "'same' AS item"
    )
    table = MergedTable(spark, str(tmp_path), "day", records=True)
    table.rewrite(1, [0, 1], df, lambda merged_df: merged_df)
    hot_files, cold_files = (
        list((tmp_path / "data" / f"day={day}").glob("*.parquet")) for day in (0, 1)
    )
    assert len(hot_files) > 1 and len(cold_files) == 1
    assert_same_rows(table.read().select(df.columns).collect(), df.collect())


@pytest.mark.parametrize(
    "name", ["filter_kpis", "learn_post_polarity", "adjusted_sales_effects"]
)
def test_salted_joins_match_broadcast_joins(request, spark, small_dir, name):
    broadcast_rows = get_named_queries()[name](spark, small_dir).collect()
    request.getfixturevalue("everything_is_large")
    assert_same_rows(
        get_named_queries()[name](spark, small_dir).collect(), broadcast_rows
    )


def test_compressing_value_counts_reduces_rows_and_preserves_box_stats(spark):
    value_expr = (
        "CAST(sinh(hash(id) / 3e8) + 40 * (id % 7 - 2) AS decimal(18, 2)) AS value"
    )
    records_df = spark.range(30_000).selectExpr("id % 7 AS k", value_expr)
    counts_df = quantiles.value_counts(records_df, ["k"], "value")

    def explode_groups(df):
        return df.selectExpr("*", "explode(sequence(k, k + 4)) AS g")

    full_df = totals(explode_groups(counts_df), ["g", "value"], "weight")
    compressed_df = quantiles.compress_value_counts(
        counts_df, ["k"], explode_groups, ["g"]
    )
    assert compressed_df.count() < full_df.count() / 4
    assert_same_rows(
        *(
            quantiles.compute_box_stats(df, ["g"]).collect()
            for df in (compressed_df, full_df)
        )
    )
