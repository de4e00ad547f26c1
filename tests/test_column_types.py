"""Column type inference and profiling, checked against Python. Inline CSV data is synthetic."""

import pyarrow.parquet as pq
import pytest

from menumood import read_enriched
from menumood.cli import main
from menumood.jobs.enrichment import run_enrichment
from menumood.schemas import SALE_FIELDS
from menumood.session import case_sensitive_session
from tests import brute_force
from tests.samples import write_config
from tests.support import assert_same_rows, collect_by_key, arrow_to_rows

# Column name -> (values in the first file, values in the second file, SQL type inferred from both).
COLUMNS = {
    "covers": (["2", " -4 "], ["NA", "9223372036854775807"], "bigint"),
    "tip": (["5", "007"], ["5.0", "-0"], "double"),
    "serial": (["1", "2"], ["9223372036854775808", ""], "double"),
    "takeaway": (["True", "False"], ["", "True"], "boolean"),
    "member": (["True", "False"], ["1", "0"], "string"),
    "cost": (["1.5", "2"], ["1e3", "inf"], "string"),
    "unused": (["", "NULL"], ["NaN", "N/A"], "string"),
    "Date": (["1", "2"], ["3", "4"], "bigint"),
    "weight": (["1", "2"], ["3", ".5"], "string"),
    "a.b `c`": (["1", "2"], ["3", "4.25"], "double"),
    "received_at": (["1", "2"], ["3", "4"], "bigint"),
}
POSTS = {
    "a.csv": "date,post_text,likes,likes,\n2024-01-01,bueno,3,x,y\n,,4\n1,2,3,4,5,6\n"
}


def make_sales_csv(file_index: int, column_step: int = 1) -> str:
    base_columns = {
        "date": ["2024-01-01"] * 2,
        "quantity_sold": ["1", "2"],
        "sales": ["x", "y"],
    }
    columns = {
        **base_columns,
        **{name: values[file_index] for name, values in COLUMNS.items()},
    }
    return "\n".join(
        ",".join(row[::column_step]) for row in [list(columns), *zip(*columns.values())]
    )


def assert_profile_matches_reference(spark, config, sales, posts):
    expected = [("sales", *row) for row in brute_force.profile_columns(sales)]
    expected += [("posts", *row) for row in brute_force.profile_columns(posts)]
    profile_df = spark.read.parquet(f"{config.reports}/inputs/column_profile")
    assert_same_rows(profile_df.collect(), expected)


@pytest.mark.parametrize(("file_format", "names"), [("csv", "ab"), ("published", "ba")])
def test_undeclared_columns_are_stored_and_profiled_with_inferred_types(
    spark, delivered, file_format, names
):
    sales = dict(zip(names, [make_sales_csv(0), make_sales_csv(1, -1)])) | {
        "c": "tip,late\n",
        "d": "",
    }
    config = delivered(sales, POSTS, infer_types=True, enriched_format=file_format)
    run_enrichment(spark, config)
    assert_profile_matches_reference(spark, config, sales, POSTS)

    stored_df = read_enriched(
        case_sensitive_session(spark), config.enriched, file_format
    )
    dtypes = {name: dtype for name, (_, _, dtype) in COLUMNS.items()}
    assert dict(stored_df.dtypes[12:]) == dtypes | {"late": "string"}
    expected = [(2, 5.0, True, "1.5"), (-4, 7.0, False, "2"), (None, 5.0, None, "1e3")]
    actual = stored_df.select("covers", "tip", "takeaway", "cost").collect()
    assert_same_rows(actual, [*expected, (2**63 - 1, 0.0, True, "inf")])

    summary = collect_by_key(
        spark.read.parquet(f"{config.reports}/inputs/numeric_summary")
    )
    assert summary.keys() & dtypes == {
        name for name in dtypes if dtypes[name] in ("bigint", "double")
    }
    assert (summary["tip"].n, summary["tip"].mean, summary["tip"].p25) == (
        4,
        4.25,
        3.75,
    )


def test_sample_file_profile_matches_reference(spark, medium_dir, delivered):
    sales, posts = (
        dict(arrow_to_rows(pq.read_table(f"{medium_dir}/{name}_csv_files.parquet")))
        for name in ("sales", "post")
    )
    config = delivered(sales, posts, infer_types=True, enriched_format="parquet")
    run_enrichment(spark, config)
    assert_profile_matches_reference(spark, config, sales, posts)


def test_dashboard_numeric_summary_includes_inferred_column(spark, delivered, tmp_path):
    rows = [f"2024-01-01,1,Cafe,Tea,Lunch,fog,1,2.5,3,{tip}" for tip in (1, 2.5)]
    sales = {"a.csv": "\n".join([",".join([*SALE_FIELDS, "tip"]), *rows])}
    config = delivered(sales, {"a.csv": ""}, infer_types=True)
    for command in ("enrich", "dashboard"):
        main([command, write_config(tmp_path, config)])
    summary_df = spark.read.parquet(f"{config.reports}/dashboard/numeric_summary")
    assert summary_df.filter("column_name = 'tip'").select("n", "mean").collect() == [
        (2, 1.75)
    ]
