"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from menumood import Config, build_session
from menumood.operators import skew
from menumood.schemas import TABLE_SCHEMAS, to_ddl
from tests import samples

pytest.register_assert_rewrite("tests.support", "tests.brute_force")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    return samples.write_tables(data_dir, dashboard_filters=samples.SELECTIONS)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from dict rows using a named table's schema."""
    return lambda name, rows: spark.createDataFrame(
        samples.to_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


@pytest.fixture(scope="session")
def lexicon(table):
    return table("sentiment_lexicon", samples.LEXICON)


@pytest.fixture
def delivered(tmp_path):
    """Return a factory that writes synthetic sales and post files and builds a Config for them."""

    def make_config(sales: dict[str, str], posts: dict[str, str], **settings) -> Config:
        input_dirs = [
            samples.write_files(tmp_path / name, files)
            for name, files in (("s", sales), ("p", posts))
        ]
        return Config(
            *input_dirs,
            f"{tmp_path}/enriched",
            reports=f"{tmp_path}/reports",
            **settings,
        )

    return make_config


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so joins and running totals use their large-table code paths."""
    for name in ("MAX_BROADCAST_BYTES", "MAX_ROWS_PER_KEY", "MAX_ROWS_PER_WINDOW"):
        monkeypatch.setattr(skew, name, 100)
