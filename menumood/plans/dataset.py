"""Base DataFrames shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from menumood.functions.sql import quoted
from menumood.operators.cleaning import clean_sales
from menumood.operators.enrichment import join_daily_sentiment, compute_daily_totals
from menumood.operators.grouping import Keys, aggregate_by
from menumood.operators.selections import (
    MATCHED_COLUMNS,
    index_selections,
    match_selections,
    mask_unreferenced_restaurants,
)
from menumood.operators.sentiment import compute_daily_social, score_posts
from menumood.operators.series import pack_series
from menumood.sources.enriched import write_enriched
from menumood.sources.tables import read_table, get_table_path
from menumood.workspace import new_scratch_path


class Dataset:
    """Access to the tables in a data directory and the derived views most queries build on."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with its source schema, for queries that check or keep every column."""
        return self.spark.read.parquet(get_table_path(self.data_dir, name))

    def sales(self) -> DataFrame:
        """Return the sales that have a valid date, with their revenue."""
        return clean_sales(self.table("menu_sales"))

    def selected_sums(self, keys: Keys, *aggregates: str) -> DataFrame:
        """Compute partial ``aggregates`` of ``sales``, repeated per matching saved selection."""
        selections = index_selections(self.table("dashboard_filters"))
        masked_sales = mask_unreferenced_restaurants(self.sales(), selections)
        return match_selections(
            aggregate_by(masked_sales, [*MATCHED_COLUMNS, *keys], *aggregates),
            selections,
        )

    def scored_posts(self) -> DataFrame:
        """Return the posts that have a valid date, with their sentiment scores."""
        return score_posts(self.table("social_posts"), self.table("sentiment_lexicon"))

    def social(self) -> DataFrame:
        """Return the sentiment and post count per day."""
        return compute_daily_social(self.scored_posts())

    def enriched(self) -> DataFrame:
        """Return ``sales`` joined with daily sentiment."""
        return join_daily_sentiment(self.sales(), self.social())

    def enriched_as_delivered(self) -> DataFrame:
        """Return ``enriched`` with all source columns of the sales files."""
        return join_daily_sentiment(
            clean_sales(self.as_delivered("menu_sales")), self.social()
        )

    def store_enriched(self) -> str:
        """Audit and write the enriched table for downstream jobs, and return its path."""
        path = new_scratch_path(self.spark, "enriched")
        write_enriched(self.enriched_as_delivered(), path)
        return path

    def daily(self, keys: Keys = ()) -> DataFrame:
        """Return daily metrics per key. Sales are aggregated before the sentiment join."""
        return join_daily_sentiment(
            compute_daily_totals(self.sales(), keys), self.social()
        )

    def series(self, measure: str, keys: Keys = ()) -> DataFrame:
        """Return one packed, gap-filled daily series of ``measure`` per key."""
        return pack_series(compute_daily_totals(self.sales(), keys), keys, measure)


def published(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (default: all) for output, casting exact decimals to doubles."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"double({quoted(name)}) AS {quoted(name)}"
                if dtypes[name].startswith("decimal")
                else quoted(name)
            )
            for name in columns or dtypes
        )
    )
