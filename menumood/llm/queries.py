"""Corpus operators exposed as ``(spark, data_dir)`` queries with production settings.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Vocabularies are loaded from the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession

from menumood.llm import language, packing, quality, url_filter
from menumood.llm.corpus import read
from menumood.llm.decontamination import find_contamination
from menumood.llm.fill_in_middle import fill_in_middle, restore
from menumood.llm.near_duplicates import find_near_duplicates
from menumood.llm.pattern_packing import pack_by_patterns
from menumood.llm.personal_data import find_personal_data
from menumood.llm.sharding import plan_shards
from menumood.llm.tokens import tokenizer_path
from menumood.llm.url_filter import ALLOW, BLOCK, Rule
from menumood.llm.vector_duplicates import find_vector_duplicates

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
HOLDOUT_PREDICATE = "coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false)"
CLEAN_GRADE = 2
NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_SEPARATOR = 2
BEST_FIT_SEPARATOR = 0
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its containment ratio."""
    docs = read(spark, data_dir, "documents")
    return find_contamination(docs, read(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four common kinds.

    Spans are formatted as comma-separated ``kind:start:end``; ``top_score`` is their highest score.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
        for k in COUNTED_PII_KINDS
    ]
    return find_personal_data(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {COUNTED_PII_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "array_max(spans.score) AS top_score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` third is excluded from training."""
    docs = read(spark, data_dir, "documents")
    vocabulary = language.read_vocabulary(tokenizer_path(LANGUAGE_VOCABULARY))
    model = language.train_language_model(
        docs.filter(f"NOT {HOLDOUT_PREDICATE}"), vocabulary
    )
    predictions = language.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a model that grades text as toxic, junk or clean on the labeled rows of ``docs``."""
    labels = read(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, quality.labels_to_grades(labels))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and keep flag."""
    docs = read(spark, data_dir, "documents")
    return quality.grade_documents(docs, fit_quality_model(docs, data_dir), CLEAN_GRADE)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count, near-duplicate cluster, and keep flag."""
    return find_vector_duplicates(read(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards and to a slot within it.

    Shards are balanced by bytes, so adding one would move every boundary. ``grown_shard`` is
    therefore always null.
    """
    plan = plan_shards(
        read(spark, data_dir, "documents"), SHARD_DIMENSIONS, shards=NUM_SHARDS
    )
    return plan.selectExpr(
        "* EXCEPT (shard, slot)",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL based on the rules or its template's garbled-page rate."""
    return url_filter.filter_urls(
        read(spark, data_dir, "pages"), url_filter.is_garbled(), URL_RULES
    )


def pack_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences; return each piece with its token IDs and CRC32."""
    pieces = packing.pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_SEPARATOR
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_training_pieces(read(spark, data_dir, "documents")).drop("ids")


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document positions in 2048-token sequences, splitting only oversized documents."""
    docs = read(spark, data_dir, "documents")
    return pack_by_patterns(
        docs, tokenizer_path(PACKING_TOKENIZER), BEST_FIT_SEPARATOR
    ).drop("ids")


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM format, split points, and example and restored-text digests."""
    return restore(fill_in_middle(read(spark, data_dir, "documents"))).drop(
        "output", "restored"
    )
