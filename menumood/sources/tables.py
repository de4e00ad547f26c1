"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from menumood.schemas import TABLE_SCHEMAS, to_ddl


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        get_table_path(data_dir, name)
    )


def create_single_selection(spark: SparkSession, **choices: object) -> DataFrame:
    """Create a single-row dashboard filter table with ``filter_id`` 0 and the given ``choices``."""
    return spark.createDataFrame(
        [{"filter_id": 0, **choices}], to_ddl(TABLE_SCHEMAS["dashboard_filters"])
    )


def read_selections(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the dashboard filters at ``path``, or return a match-all filter (ID 0) if it is unset."""
    if path:
        return spark.read.schema(to_ddl(TABLE_SCHEMAS["dashboard_filters"])).parquet(
            path
        )
    return create_single_selection(spark)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
