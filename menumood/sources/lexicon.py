"""Default Spanish and English sentiment lexicon for posts about restaurants."""

from pyspark.sql import DataFrame, SparkSession

from menumood.schemas import TABLE_SCHEMAS, to_ddl

# Sentiment terms, keyed by polarity.
POLAR_TERMS = {
    1.0: "excelente espectacular perfecto perfecta excellent perfect outstanding 😍",
    0.75: "delicioso deliciosa increíble encanta encantó recomendado recomiendo mejor"
    " delicious amazing love loved great best recommend 😋 ❤",
    0.5: "buen bueno buena rico rica fresco fresca amable agradable gustó feliz"
    " good tasty fresh friendly pleasant liked happy 👍",
    0.25: "rápido rápida barato barata limpio limpia fast cheap clean fine",
    -0.25: "lento lenta caro cara frío fría salado salada slow expensive cold salty",
    -0.5: "mal malo mala soso sosa grosero grosera bad bland rude greasy stale 👎",
    -0.75: "sucio sucia decepcionante peor dirty disappointing worst 😡",
    -1.0: "pésimo pésima horrible terrible asqueroso asquerosa awful disgusting 🤢",
}
# Intensifiers, keyed by multiplier.
INTENSIFIERS = {
    1.5: "muy súper demasiado very extremely too",
    1.25: "tan bastante realmente so really",
    0.5: "algo somewhat slightly",
}
NEGATORS = "no nada nunca ni not never hardly"

# Used only with phrase matching: sentiment phrases keyed by polarity, and additional negators.
POLAR_PHRASES = {
    1.0: ("10/10", "five stars", "cinco estrellas"),
    0.75: ("vale la pena", "worth it", "<3", ":d"),
    0.5: (":)", ":-)", ";)", "not bad", "nada mal", "come back"),
    -0.5: (":(", ":-(", "long wait", "mucha espera"),
    -1.0: ("0/10", "never again", "nunca más", "rip-off"),
}
CONTRACTIONS = "isn't aren't wasn't weren't don't doesn't didn't can't won't wouldn't"


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Return the default lexicon as a DataFrame of ``term``, ``kind`` and ``weight``."""
    negators = f"{NEGATORS} {CONTRACTIONS}"
    terms_by_kind = {
        "polar": POLAR_TERMS,
        "intensifier": INTENSIFIERS,
        "negator": {None: negators},
    }
    rows = [
        (term, kind, weight)
        for kind, terms_by_weight in terms_by_kind.items()
        for weight, terms in terms_by_weight.items()
        for term in terms.split()
    ]
    rows += [
        (term, "polar", weight)
        for weight, terms in POLAR_PHRASES.items()
        for term in terms
    ]
    return spark.createDataFrame(rows, to_ddl(TABLE_SCHEMAS["sentiment_lexicon"]))


def extended(lexicon: DataFrame, additions: DataFrame) -> DataFrame:
    """Upsert ``additions`` into ``lexicon``, keyed by ``term``."""
    return lexicon.join(additions, "term", "left_anti").unionByName(additions)


def read_lexicon(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the Parquet lexicon at ``path``, or return the default lexicon if no path is given."""
    return spark.read.parquet(path) if path else default_lexicon(spark)
