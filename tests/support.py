"""Test helpers for comparing results and collecting Spark metrics."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from menumood.schemas import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-10)
    return a == b


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors cannot reorder them."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_by_key(df: DataFrame) -> dict[object, Row]:
    """Collect a DataFrame into a dict of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield task and shuffled-row totals for the stages run in the block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return (stages_newest_first.apply(i) for i in range(stages_newest_first.size()))

    baseline_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(
            tasks=stage.numCompleteTasks(), shuffled_rows=stage.shuffleWriteRecords()
        )
