"""Tests for enrichment, the null audit, and reading and writing the enriched table."""

import itertools
import logging

import pytest
from pyspark.errors import AnalysisException

from menumood import enrich, read_enriched, validate, write_enriched
from menumood.jobs.ingestion import quarantine_undated
from menumood.operators.cleaning import clean_sales, with_calendar_columns
from menumood.operators.quality import profile_nulls
from menumood.schemas import MissingColumnsError
from tests.samples import day, make_post, make_sale, write_files
from tests.support import assert_same_rows


def test_enrich_adds_revenue_and_daily_sentiment(table, lexicon):
    sales_df = table(
        "menu_sales",
        [
            make_sale(0, "10", 5),
            make_sale(0, "12", 3),
            make_sale(1, None, 2),
            make_sale("?"),
        ],
    )
    posts_df = table(
        "social_posts",
        [make_post(0, "good"), make_post(0, "soup"), make_post(2, "awful")],
    )
    enriched_df = enrich(sales_df, posts_df, lexicon).select(
        "date", "sales", "sentiment", "num_posts"
    )
    assert enriched_df.collect() == [
        (day(0), 50, 0.25, 2),
        (day(0), 36, 0.25, 2),
        (day(1), None, 0, 0),
    ]


def test_enrich_requires_three_sales_columns_and_preserves_extras(
    spark, table, lexicon
):
    schema = (
        "date string, actual_selling_price double, quantity_sold int, `till.no` string"
    )
    rows = [("1/1/2024", 2.5, 2, "a"), ("1/1/2024", float("nan"), 2, "b")]
    sales_df = spark.createDataFrame(rows, schema)
    enriched_df = enrich(sales_df, table("social_posts", []), lexicon)
    assert enriched_df.select("`till.no`", "sales").collect() == [
        ("a", 5.0),
        ("b", None),
    ]
    assert dict(profile_nulls(enriched_df).collect()) == {
        "actual_selling_price": 1,
        "sales": 1,
    }
    with pytest.raises(MissingColumnsError, match="quantity_sold"):
        clean_sales(sales_df.drop("quantity_sold"))


def test_clean_sales_normalizes_pandas_types(spark):
    schema = "date date, has_promotion boolean, actual_selling_price int, quantity_sold double"
    sales_df = spark.createDataFrame([(day(0), True, 3, float("nan"))], schema)
    assert clean_sales(sales_df).where("has_promotion = 1").collect() == [
        (day(0), 1, 3, None, None)
    ]


def test_calendar_columns_use_calendar_year_and_iso_week(table):
    row = with_calendar_columns(
        clean_sales(table("menu_sales", [make_sale("2024-12-30")]))
    ).first()
    assert (row.day_of_week, row.month, row.year, row.week) == (
        "Monday",
        "December",
        2024,
        1,
    )


@pytest.mark.parametrize(
    ("values", "audit", "level"),
    [
        ([1.0, None, float("nan")], (3, 2, False), "WARNING"),
        ([1.0, 2.0], (2, 0, True), "INFO"),
    ],
)
def test_validate_warns_on_nulls_without_raising(spark, caplog, values, audit, level):
    with caplog.at_level(logging.INFO, "menumood"):
        result_df = validate(
            spark.createDataFrame([(value,) for value in values], "a double")
        )
    assert result_df.collect() == [audit]
    assert [record.levelname for record in caplog.records] == [level]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_enriched_table_round_trips(spark, table, lexicon, tmp_path, file_format):
    names = [
        " edge ",
        "a,b",
        '"',
        '""x',
        "end\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
    ]
    names += ["#", "🌮", None]
    # Also cover every three-character combination of CSV special characters.
    names += map("".join, itertools.product('a ,"\\\r\n\t\0\ufeff', repeat=3))
    sales_df = table(
        "menu_sales",
        [make_sale(0, "0.0001", -3, menu_item_name=name) for name in names],
    )
    enriched_df = enrich(
        sales_df, table("social_posts", [make_post(0, "fine good slow")]), lexicon
    )
    path = str(tmp_path / "new" / "enriched")
    write_enriched(enriched_df.limit(1), path, file_format)
    assert write_enriched(enriched_df, path, file_format) == {
        "records": len(names),
        "null_cells": 1,
    }
    stored_df = read_enriched(spark, path, file_format)
    assert stored_df.dtypes == enriched_df.dtypes
    assert_same_rows(stored_df.collect(), enriched_df.collect())


def test_csv_output_respects_max_records_per_file(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr("menumood.sources.enriched.MAX_RECORDS_PER_CSV_FILE", 4)
    rows = [make_sale(offset, menu_item_name="two\nlines") for offset in range(10)]
    sales_df = clean_sales(table("menu_sales", rows)).coalesce(1)
    write_enriched(sales_df, str(tmp_path / "out"), "csv")
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert_same_rows(
        read_enriched(spark, str(tmp_path / "out"), "csv").collect(), sales_df.collect()
    )


def test_read_enriched_raises_on_null_date_in_parquet(spark, tmp_path):
    path = str(tmp_path / "out")
    write_enriched(
        spark.createDataFrame([(day(0), 1), (None, 2)], "date date, sales int"), path
    )
    with pytest.raises(Exception, match="Unreadable date: null"):
        read_enriched(spark, path).collect()


def test_read_enriched_accepts_externally_written_csv(spark, tmp_path):
    content = "num_posts,date,has_promotion,sentiment\r\n2.0,2024-01-01,True,1e-05\r\n"
    path = write_files(tmp_path, {"table.csv": content})
    assert read_enriched(spark, path, "csv").collect() == [(2, day(0), 1, 1e-5)]


def test_read_enriched_raises_on_missing_path_or_invalid_date(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_enriched(spark, str(tmp_path / "absent"), "csv")
    path = write_files(tmp_path, {"table.csv": "date,sales\n2024-02-30,1\n"})
    with pytest.raises(Exception, match="Unreadable date: 2024-02-30"):
        read_enriched(spark, path, "csv").collect()


def test_undated_rows_are_quarantined_unchanged(spark, table, tmp_path):
    sales_df = table("menu_sales", [make_sale(" soon ", "2", 3), make_sale(0)])
    posts_df = table("social_posts", [make_post(None, "good"), make_post(0, "good")])
    summary_df = quarantine_undated(sales_df, posts_df, str(tmp_path))
    assert sorted(summary_df.collect()) == [
        ("posts", "", 1, None),
        ("sales", "soon", 1, 6),
    ]
    assert spark.read.parquet(str(tmp_path / "sales")).collect() == sales_df.take(1)
    assert spark.read.parquet(str(tmp_path / "posts")).collect() == posts_df.take(1)
