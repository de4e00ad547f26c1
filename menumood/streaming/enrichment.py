"""Streaming enrichment of sales with daily sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from menumood.operators.cleaning import clean_sales
from menumood.operators.enrichment import join_daily_sentiment
from menumood.sources.enriched import read_enriched, write_enriched
from menumood.streaming.batches import start
from menumood.workspace import checkpoint


def start_enrichment(
    sales: DataFrame,
    daily_sentiment_df: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join a sales stream with static daily sentiment and append the result to ``output/data``.

    Each micro-batch is audited for nulls and written to its own partition, which a retry overwrites.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_enriched(batch_df, f"{output}/data/batch={batch_id}")

    enriched_df = join_daily_sentiment(
        clean_sales(sales), checkpoint(daily_sentiment_df)
    )
    return start(enriched_df, write_batch, output, interval)


def read_streamed_sales(spark: SparkSession, output: str) -> DataFrame:
    """Read the enriched table that ``start_enrichment`` writes to ``output``."""
    return read_enriched(spark, f"{output}/data").drop("batch")
