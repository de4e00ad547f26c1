"""Tests for exporting the rows that match each saved dashboard selection."""

from menumood import read_enriched
from menumood.jobs import dashboard
from menumood.operators.cleaning import with_calendar_columns
from menumood.operators.selections import match_selections
from menumood.plans.dataset import Dataset
from tests.support import assert_same_rows


def assert_exports_all_matches(spark, data_dir, output_dir):
    dataset = Dataset(spark, data_dir)
    enriched_path = dataset.store_enriched()
    selections_df = dataset.table("dashboard_filters")
    exported_df = dashboard.run_export(
        spark, enriched_path, selections_df, str(output_dir)
    )["rows"]
    expected_df = match_selections(
        with_calendar_columns(read_enriched(spark, enriched_path)), selections_df
    )
    assert_same_rows(
        exported_df.collect(), expected_df.select(exported_df.columns).collect()
    )


def test_export_write_plan_has_no_sort(spark, small_dir, tmp_path):
    assert_exports_all_matches(spark, small_dir, tmp_path)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(20)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    (write_plan,) = (
        plan for plan in plans if f"Arguments: file:{tmp_path}/rows," in plan
    )
    assert "Sort" not in write_plan


def test_export_is_complete_when_max_open_extracts_is_exceeded(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dashboard, "MAX_OPEN_EXTRACTS", 2)
    assert_exports_all_matches(spark, small_dir, tmp_path)
