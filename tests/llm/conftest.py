"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import CLASHING_NAMES


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that adds columns whose names collide with the operators' own."""

    def create_df(rows, schema="doc_id bigint, text string"):
        df = spark.createDataFrame(list(rows), schema)
        extra_columns = [
            F.lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ]
        return df.select("*", *extra_columns)

    return create_df


@pytest.fixture(scope="session")
def given(medium_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name, folder=medium_dir: pq.read_table(
        f"{folder}/{name}.parquet"
    ).to_pylist()
