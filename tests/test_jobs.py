"""End-to-end tests for the batch jobs, run through the CLI as a scheduler would run them."""

import dataclasses

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from menumood import Config, read_enriched, write_enriched
from menumood.cli import main
from menumood.jobs.analysis import run_analysis, run_restaurant_analysis
from menumood.jobs.dashboard import run_dashboard, run_highlights
from menumood.jobs.enrichment import run_enrichment
from menumood.plans import forecasting
from menumood.plans.dataset import Dataset, published
from menumood.plans.sql import load_statements
from menumood.schemas import MissingColumnsError
from menumood.sources.enriched import materialize_if_csv
from tests.samples import day, write_files
from tests.support import assert_same_rows, arrow_to_rows, run_sql

# Synthetic input files.
SALES_CSV = """date,restaurant_id,restaurant_type,menu_item_name,actual_selling_price,quantity_sold
2024-01-01,1,Cafe," Tea, ""hot"" ",10,5
1/2/2024,2,Bar,Stew,12,3
someday,2,Bar,Stew,12,3
"""
POSTS_CSV = "post_text,date\nexcelente,2024-01-01\nNA,2024-01-01\nhorrible,2024-03-01\n"


@pytest.fixture
def config_file(tmp_path):
    settings = {
        "sales": write_files(tmp_path / "sales", {"a.csv": SALES_CSV}),
        "posts": write_files(
            tmp_path / "posts", {"a.csv": POSTS_CSV, "b.csv": "date\n"}
        ),
        "enriched": tmp_path / "enriched",
        "reports": tmp_path / "reports",
    }
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "".join(f"{name} = '{value}'\n" for name, value in settings.items())
    )
    return str(config_path)


@pytest.fixture(scope="module")
def enriched_path(spark, odd_dir):
    return Dataset(spark, odd_dir).store_enriched()


def test_enrichment_is_idempotent_and_logs_summary(spark, config_file, caplog):
    for _ in range(2):
        main(["enrich", config_file])
    stored_df = read_enriched(spark, Config.load(config_file).enriched, "csv")
    actual_df = stored_df.select(
        "date", "menu_item_name", "sales", "sentiment", "num_posts"
    )
    assert sorted(actual_df.collect()) == [
        (day(0), ' Tea, "hot" ', 50, 0.5, 1),
        (day(1), "Stew", 36, 0, 0),
    ]
    for message in (
        "Read 3 records",
        "Wrote 2 rows",
        "Columns: date,",
        "Preview",
        "6 null cells",
    ):
        assert message in caplog.text


def test_missing_input_preserves_existing_output(spark, config_file, tmp_path):
    config = Config.load(config_file)
    run_enrichment(spark, config)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_enrichment(
            spark, dataclasses.replace(config, posts=str(tmp_path / "absent"))
        )
    assert read_enriched(spark, config.enriched, "csv").count() == 2


def test_date_formats_and_extra_columns_are_configurable(spark, config_file, tmp_path):
    sales_csv = "date,till no,quantity_sold\n2/1/2024,T1,5\n2024-01-03,T2,5\n"
    config = dataclasses.replace(
        Config.load(config_file),
        sales=write_files(tmp_path / "abroad", {"a.csv": sales_csv}),
        date_formats=["d/M/yyyy"],
        extra_columns={"till no": "string"},
    )
    stored_df = run_enrichment(spark, config).select("date", "till no")
    assert sorted(stored_df.collect()) == [(day(1), "T1"), (day(2), "T2")]


def test_keep_all_columns_preserves_undeclared_column_names(
    spark, config_file, tmp_path, caplog
):
    # Synthetic files whose extra column names resemble declared or internal columns.
    files = {
        "a.csv": 'date,Date, a.b ,status,sales,Date\n2024-01-01,x," two\nlines",NA,9,second\n',
        "b.csv": "received_at,date,file_name\nyesterday,2024-01-02\n",
    }
    config = dataclasses.replace(
        Config.load(config_file),
        sales=write_files(tmp_path / "wide", files),
        keep_all_columns=True,
    )
    with caplog.at_level("INFO", "menumood"):
        stored_df = run_enrichment(spark, config)
    assert stored_df.columns[12:] == [
        " a.b ",
        "Date",
        "file_name",
        "received_at",
        "status",
    ]
    assert [
        (row.date, row.sales, *row[12:]) for row in sorted(stored_df.collect())
    ] == [
        (day(0), None, " two\nlines", "x", None, None, None),
        (day(1), None, None, None, None, "yesterday", None),
    ]
    assert (
        "25 null cells" in caplog.text and "quantity_sold,  a.b , Date" in caplog.text
    )


def test_run_command_builds_report_from_raw_files(spark, config_file, tmp_path):
    main(["run", config_file])
    report_df = spark.read.parquet(str(tmp_path / "reports/analysis/report"))
    counts = dict(
        report_df.where("section = 'run'").select("metric", "value").collect()
    )
    assert counts == {
        "sales_records": 3,
        "post_records": 3,
        "enriched_records": 2,
        "null_cells": 6,
    }
    assert report_df.count() == 10


def test_export_applies_cli_filters_and_overwrites_previous_output(
    spark, config_file, tmp_path
):
    main(["enrich", config_file])
    for filter_args, expected_count in [
        ([], 2),
        (["--restaurant-type", "Bar"], 1),
        (["--meal-type", "Tea"], 0),
    ]:
        main(["export", config_file, *filter_args])
        assert spark.read.parquet(
            str(tmp_path / "reports/export/counts")
        ).collect() == [(0, expected_count)]
        assert len(pd.read_parquet(tmp_path / "reports/export/rows")) == expected_count


def test_all_commands_run_with_same_config(spark, config_file, tmp_path, capsys):
    for command in ("check-headers", "enrich", "analyse", "scorecards", "dashboard"):
        main([command, config_file])
    main(["fit-models", config_file, "--before", "2024-01-02"])
    main(["monitor", config_file])
    main(["deliver", config_file, "--run", "1", "--output", str(tmp_path / "kept")])
    main(["watch", config_file, "--output", str(tmp_path / "landed")])
    assert "|b.csv    |post_text" in capsys.readouterr().out
    row_counts = {
        "reports/analysis/report": 6,
        "reports/analysis/type_box": 2,
        "reports/monitoring/models": 2,
        "reports/monitoring/checked": 0,
        "reports/scorecards": 2,
        "reports/dashboard/highlights": 1,
        "reports/dashboard/kpis": 1,
        "kept/enriched/data": 2,
        "kept/daily_totals/data": 2,
        "landed/records": 3,
    }
    assert {
        path: spark.read.parquet(str(tmp_path / path)).count() for path in row_counts
    } == row_counts


@pytest.mark.usefixtures("spark")
def test_query_command_prints_or_writes_result(odd_dir, tmp_path, capsys):
    main(["query", "weekday_revenue", odd_dir])
    assert "Wednesday" in capsys.readouterr().out
    main(["query", "weekday_revenue", odd_dir, "--output", str(tmp_path / "result")])
    assert len(pd.read_parquet(tmp_path / "result")) == 7


@pytest.mark.parametrize(
    ("text", "message"),
    [("sales = 'a'", "missing settings: enriched, posts"), ("sale = 'a'", "unknown")],
)
def test_invalid_config_exits_with_error_message(tmp_path, capsys, text, message):
    (tmp_path / "bad.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["enrich", str(tmp_path / "bad.toml")])
    assert message in capsys.readouterr().err


def test_only_csv_input_is_materialized_as_parquet(spark, enriched_path, tmp_path):
    parquet_df = read_enriched(spark, enriched_path)
    path = str(tmp_path / "enriched")
    assert materialize_if_csv(parquet_df, "parquet") is parquet_df
    write_enriched(parquet_df, path, "csv")
    csv_df = read_enriched(spark, path, "csv")
    materialized_df = materialize_if_csv(csv_df, "csv")
    assert {file.rpartition(".")[2] for file in materialized_df.inputFiles()} == {
        "parquet"
    }
    assert_same_rows(materialized_df.collect(), csv_df.collect())


def test_analysis_jobs_raise_on_missing_columns(spark, enriched_path, tmp_path):
    incomplete_df = read_enriched(spark, enriched_path).drop("sentiment")
    write_enriched(incomplete_df, str(tmp_path / "partial"))
    with pytest.raises(MissingColumnsError, match="sentiment"):
        run_analysis(spark, str(tmp_path / "partial"), str(tmp_path / "out"))
    with pytest.raises(MissingColumnsError, match="sentiment"):
        run_restaurant_analysis(incomplete_df, str(tmp_path / "out"))


def test_highlights_include_box_plots_and_forecast_metrics(
    spark, odd_dir, enriched_path, tmp_path
):
    selections_df = Dataset(spark, odd_dir).table("dashboard_filters")
    outputs = run_highlights(spark, enriched_path, selections_df, str(tmp_path))
    expected_box_plots = run_sql(load_statements()["filter_revenue_box"], odd_dir)
    assert_same_rows(outputs["box_plots"].collect(), arrow_to_rows(expected_box_plots))
    model = forecasting.revenue_model(spark, odd_dir).first()
    forecast = forecasting.revenue_forecast_table(spark, odd_dir).toPandas().forecast
    expected_metrics = (
        "fitted",
        forecast.mean(),
        forecast.max(),
        forecast.min(),
        model.aic,
        model.bic,
        True,
    )
    assert_same_rows(outputs["forecast_figures"].collect(), [expected_metrics])
