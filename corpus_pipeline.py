"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages except the last preserve the schema of ``docs``. The first stage
drops null and blank texts; later stages pass them through. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menumood import build_session
from menumood.llm.corpus import read, materialize_to_parquet
from menumood.llm.decontamination import drop_contaminated
from menumood.llm.near_duplicates import drop_near_duplicates
from menumood.llm.personal_data import redact_text
from menumood.llm.quality import drop_low_quality
from menumood.llm.queries import CLEAN_GRADE, fit_quality_model, pack_training_pieces


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop junk or toxic documents."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir), CLEAN_GRADE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for changed rows."""
    redacted_df = docs.select(F.struct("*").alias("old"), redact_text().alias("new"))
    original_row = F.col("old")
    redacted_text = F.col("new")
    n_chars = F.when(
        redacted_text != original_row["text"], F.length(redacted_text)
    ).otherwise(original_row["n_chars"])
    updates = {"text": redacted_text, "n_chars": n_chars}
    return redacted_df.select(
        *(updates.get(name, original_row[name]).alias(name) for name in docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per chunk with its ids."""
    return pack_training_pieces(docs)


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
