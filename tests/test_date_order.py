"""Per-file date order inference, checked against a Python reference. All data is synthetic."""

import datetime
import random

from menumood.jobs.enrichment import run_enrichment
from menumood.operators.date_order import (
    infer_date_orders,
    count_records_by_file_and_day,
    month_first,
)
from tests import brute_force
from tests.support import assert_same_rows


def make_sales_csv(*dates: str) -> str:
    return "date,actual_selling_price,quantity_sold\n" + "".join(
        f"{d},2,1\n" for d in dates
    )


def test_sales_and_posts_join_on_dates_parsed_with_per_file_order(
    spark, delivered, caplog
):
    sales = {
        "day.csv": make_sales_csv(
            "31/01/2024", " 13/1/2024 ", "03/04/2024", "1/31/2024", "2024-03-04"
        ),
        "month.csv": make_sales_csv("1/31/2024", "03/04/2024"),
        "tie.csv": make_sales_csv("1/31/2024", "31/1/2024", "03/04/2024"),
        "unknown.csv": make_sales_csv("03/04/2024", "31/02/2024", "31/01/1500", "NA"),
        "no records.csv": make_sales_csv(),
    }
    posts = {"month.csv": "date,post_text\n3/4/2024,excelente\n25/12/2024,horrible\n"}
    config = delivered(sales, posts, detect_date_order=True)
    for _ in range(2):
        stored_df = run_enrichment(spark, config)

    metrics_by_day = {
        (1, 31): (0.0, 3),
        (1, 13): (0.0, 1),
        (4, 3): (1.0, 1),
        (3, 4): (0.0, 4),
    }
    expected = [
        (datetime.date(2024, *day), *metrics) for day, metrics in metrics_by_day.items()
    ]
    assert_same_rows(stored_df.groupBy("date", "sentiment").count().collect(), expected)
    assert sorted(
        spark.read.parquet(f"{config.reports}/inputs/date_orders").collect()
    ) == [
        ("posts", "month.csv", "day_first", 0, 1),
        ("sales", "day.csv", "day_first", 1, 2),
        ("sales", "month.csv", "month_first", 1, 0),
        ("sales", "tie.csv", "tie", 1, 1),
        ("sales", "unknown.csv", "unknown", 0, 0),
    ]
    assert "1 files is a tie; reading the month first in: sales/tie.csv" in caplog.text


def test_inferred_date_orders_match_reference_after_repartition(spark, as_if_large):
    choice = random.Random(2).choice

    def random_date():
        parts = ["0", "1", "02", "4", "12", "13", "29", "30", "31", "32", "001"]
        slash_date = (
            f"{choice(parts)}/{choice(parts)}/{choice([2023, 2024, 2024, 1677, 24])}"
        )
        return choice(
            [
                *[slash_date] * 6,
                f" {slash_date} ",
                f"{slash_date} 10:00:00",
                "2024-01-13",
                "",
            ]
        )

    dates_by_file = {
        f"{n}.csv": [random_date() for _ in range(600 if n == 1 else n % 25)]
        for n in range(120)
    }
    expected = brute_force.count_records_by_file_day(
        {name: make_sales_csv(*dates) for name, dates in dates_by_file.items()}
    )
    assert {row[3] for row in expected} == {
        "month_first",
        "day_first",
        "tie",
        "unknown",
    }
    rows = [
        (name, text or None) for name, dates in dates_by_file.items() for text in dates
    ]
    records_df = spark.createDataFrame(
        rows, "file_name string, date string"
    ).repartition(5)
    orders_df = infer_date_orders(records_df)
    assert_same_rows(
        count_records_by_file_and_day(
            month_first(records_df, orders_df), orders_df
        ).collect(),
        expected,
    )
