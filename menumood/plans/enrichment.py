"""Queries for data cleaning, sentiment scoring and enrichment."""

from pyspark.sql import DataFrame, SparkSession

from menumood.operators import polarity, sentiment
from menumood.operators.cleaning import with_calendar_columns
from menumood.plans.dataset import Dataset, published
from menumood.sources.enriched import read_enriched, write_enriched
from menumood.workspace import new_scratch_path


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that have a valid date, with the parsed date and revenue."""
    return published(Dataset(spark, data_dir).sales().drop("received_at"))


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that have a valid date, with a polarity score from -1 to 1."""
    return (
        Dataset(spark, data_dir)
        .scored_posts()
        .select("date", "post_text", "post_sentiment")
    )


def daily_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment and post count for each day with posts."""
    return Dataset(spark, data_dir).social()


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and write the enriched table: validly dated sales with revenue and sentiment."""
    return published(read_enriched(spark, Dataset(spark, data_dir).store_enriched()))


def reload_enriched_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the enriched table through CSV with strict parsing and add calendar columns."""
    path = new_scratch_path(spark, "enriched-csv")
    write_enriched(Dataset(spark, data_dir).enriched().drop("received_at"), path, "csv")
    return published(with_calendar_columns(read_enriched(spark, path, "csv")))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and public sentiment for each day with sales."""
    daily = Dataset(spark, data_dir).daily()
    return published(daily, "date", "sales", "quantity_sold", "sentiment")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that the lexicon can score, per month."""
    return sentiment.compute_lexicon_coverage(Dataset(spark, data_dir).scored_posts())


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the lexicon score's sign against human ratings."""
    dataset = Dataset(spark, data_dir)
    return sentiment.compute_lexicon_confusion_matrix(
        dataset.table("rated_posts"), dataset.table("sentiment_lexicon")
    )


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 out-of-vocabulary words and emoji to add to the lexicon."""
    dataset = Dataset(spark, data_dir)
    return sentiment.unknown_words(
        dataset.scored_posts(), dataset.table("sentiment_lexicon")
    )


def learn_post_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a polarity model on the training split of the rated posts and score all of them."""
    rated_posts = polarity.with_train_test_split(
        Dataset(spark, data_dir).table("rated_posts")
    )
    model = polarity.train(rated_posts.filter("split = 'train'"))
    return polarity.predict(rated_posts, model, ["post_id", "split"])
