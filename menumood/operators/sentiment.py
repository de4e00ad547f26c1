"""Lexicon-based sentiment scoring of posts, and daily aggregation of the scores.

A lexicon has one row per ``term``, with a ``kind`` and a ``weight``. Each ``polar`` token in a post
is scored from its weight. An immediately preceding ``intensifier`` scales the score, a ``negator``
before either token flips its sign and halves it, and a following ``!`` amplifies it. A post's score
is the mean of its token scores, each clamped to [-1, 1], or 0 if it has no polar tokens.
"""

import zlib

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from menumood.functions.dates import month_start
from menumood.functions.numbers import finite_or_null
from menumood.functions.sql import is_in, literal, over
from menumood.functions.text import tokens
from menumood.operators.cleaning import filter_valid_dates
from menumood.operators.grouping import drop_null_keys, with_rank, aggregate_by
from menumood.operators.phrases import with_phrase_tokens
from menumood.operators.skew import checkpoint_with_size, lookup_join
from menumood.schemas import require_columns

NEGATION_MULTIPLIER = -0.5
EXCLAMATION_MULTIPLIER = 1.25
# Scores within this tolerance of zero are neutral.
NEUTRAL_TOLERANCE = 1e-12
# Lexicons up to this size are inlined into the query plan, so scoring needs no shuffle.
MAX_INLINE_TERMS = 5_000
_TERMS_PER_MAP = 8

# Sum scores as decimals so that daily totals do not depend on row order.
EXACT_SCORE_EXPR = "CAST(post_sentiment AS DECIMAL(28, 18))"


def _token_score_expr(
    weight: str, factor: str, negated_boost: str, following: str
) -> str:
    """Return a SQL expression for the score of a polar token.

    ``factor`` is the weight of an immediately preceding intensifier or negator. ``negated_boost``
    is true if the preceding token is an intensifier that itself follows a negator.
    """
    return f"""greatest(-1D, least(1D, {weight} * coalesce({factor}, 1D)
        * IF({negated_boost}, {NEGATION_MULTIPLIER}D, 1D) * IF({following} = '!', {EXCLAMATION_MULTIPLIER}D, 1D)))"""


def _weight_lookup_expr(token: str, weights: dict[str, float]) -> str:
    """Return a SQL expression that looks up a token's weight.

    Terms are hash-bucketed into small maps because Spark's map lookup is a linear scan.
    """
    buckets = [[] for _ in range(len(weights) // _TERMS_PER_MAP + 1)]
    for term, weight in weights.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)].append(
            f"{literal(term)}, {weight!r}D"
        )
    maps = ", ".join(
        f"CAST(map({', '.join(pairs)}) AS map<string, double>)" for pairs in buckets
    )
    return f"array({maps})[int(crc32({token}) % {len(buckets)})][{token}]"


def _score_inline(posts: DataFrame, lexicon_rows: list[Row]) -> DataFrame:
    polar_terms, intensifiers, negators = (
        {row.term: row.weight for row in lexicon_rows if row.kind == kind}
        for kind in ("polar", "intensifier", "negator")
    )

    prev_token = "get(tokens, i - 1)"
    second_prev_token = "get(tokens, i - 2)"
    token_score = _token_score_expr(
        weight=_weight_lookup_expr("token", polar_terms),
        factor=_weight_lookup_expr(prev_token, intensifiers | negators),
        negated_boost=f"{is_in(prev_token, intensifiers)} AND {is_in(second_prev_token, negators)}",
        following="get(tokens, i + 1)",
    )
    token_scores = f"transform(tokens, (token, i) -> IF({is_in('token', polar_terms)}, {token_score}, NULL))"
    return (
        posts.selectExpr(
            "*", f"coalesce(array_compact({token_scores}), array()) AS _values"
        )
        .selectExpr(
            "*",
            "size(_values) AS polar_tokens",
            "aggregate(_values, 0D, (a, b) -> a + b) / greatest(size(_values), 1)"
            " AS post_sentiment",
        )
        .drop("_values")
    )


def _score_by_join(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each distinct text once by joining its tokens to a lexicon of any size."""
    posts = posts.selectExpr("*", "unhex(sha2(post_text, 256)) AS _text")
    token_contexts_df = posts.dropDuplicates(["_text"]).selectExpr(
        "_text",
        """inline(transform(tokens, (term, i) -> struct(term, get(tokens, i - 1) AS term_1,
            get(tokens, i - 2) AS term_2, get(tokens, i + 1) AS following)))""",
    )
    lexicon, size = checkpoint_with_size(lexicon)
    matches_df = lookup_join(
        token_contexts_df, lexicon.filter("kind = 'polar'"), ["term"], size=size
    )
    for lag in (1, 2):
        lag_lexicon_df = lexicon.toDF(*(f"{name}_{lag}" for name in lexicon.columns))
        matches_df = lookup_join(
            matches_df, lag_lexicon_df, [f"term_{lag}"], "left", size
        )
    token_score = _token_score_expr(
        weight="weight",
        factor="IF(kind_1 IN ('intensifier', 'negator'), weight_1, NULL)",
        negated_boost="kind_1 = 'intensifier' AND kind_2 = 'negator'",
        following="following",
    )
    text_scores_df = aggregate_by(
        matches_df,
        ["_text"],
        "int(count(*)) AS polar_tokens",
        f"avg({token_score}) AS post_sentiment",
    )
    scored_df = lookup_join(posts, text_scores_df, ["_text"], "left").drop("_text")
    return scored_df.fillna(0, ["polar_tokens", "post_sentiment"])


def score_posts(
    posts: DataFrame, lexicon: DataFrame, phrases: bool = False
) -> DataFrame:
    """Apply ``score_texts`` to the posts that have a valid date."""
    require_columns(posts, ["date", "post_text"])
    return score_texts(filter_valid_dates(posts), lexicon, phrases)


def score_texts(
    posts: DataFrame, lexicon: DataFrame, phrases: bool = False
) -> DataFrame:
    """Add ``tokens``, the ``polar_tokens`` count and ``post_sentiment`` to each post.

    Terms that span multiple words or emoji, such as ``isn't``, match only if ``phrases`` is true.
    """
    weight = f"IF(kind = 'negator', {NEGATION_MULTIPLIER}D, {finite_or_null('double(weight)')}) AS weight"
    valid_lexicon_df = drop_null_keys(
        lexicon.selectExpr("term", "kind", weight), "term", "weight"
    )
    if phrases:
        tokenized_df = with_phrase_tokens(posts, valid_lexicon_df)
    else:
        tokenized_df = posts.withColumn("tokens", F.expr(tokens("post_text")))
    lexicon_rows = valid_lexicon_df.take(MAX_INLINE_TERMS + 1)
    if len(lexicon_rows) <= MAX_INLINE_TERMS:
        return _score_inline(tokenized_df, lexicon_rows)
    return _score_by_join(tokenized_df, valid_lexicon_df)


def mean_score(score_total: str, posts: str) -> str:
    """Return a SQL expression for ``score_total`` divided by the ``posts`` count, or 0 if none."""
    return f"coalesce(double(try_divide({score_total}, {posts})), 0)"


def compute_daily_post_totals(scored_df: DataFrame) -> DataFrame:
    """Compute the daily totals used by ``compute_daily_social``, additive across batches."""
    return aggregate_by(
        scored_df,
        ["date"],
        f"sum({EXACT_SCORE_EXPR}) AS score_total",
        "count(*) AS post_records",
        "count(post_text) AS num_posts",
    )


def daily_social_from_totals(post_totals_df: DataFrame) -> DataFrame:
    """Derive daily sentiment and post counts from the output of ``compute_daily_post_totals``."""
    sentiment = mean_score("score_total", "post_records")
    return post_totals_df.selectExpr("date", f"{sentiment} AS sentiment", "num_posts")


def compute_daily_social(scored_df: DataFrame) -> DataFrame:
    """Compute the mean sentiment score and post count for each day.

    Posts with null text count as neutral in the mean but are excluded from ``num_posts``.
    """
    return daily_social_from_totals(compute_daily_post_totals(scored_df))


def compute_lexicon_coverage(scored_df: DataFrame) -> DataFrame:
    """Compute the monthly count and share of posts that contain a polar token.

    This distinguishes a lack of sentiment from vocabulary that the lexicon does not cover.
    """
    return aggregate_by(
        scored_df,
        [f"{month_start('date')} AS month_start"],
        "count(*) AS posts",
        "count(post_text) AS with_text",
        "count_if(polar_tokens > 0) AS scored",
        f"count_if(post_sentiment > {NEUTRAL_TOLERANCE}) AS positive",
        f"count_if(post_sentiment < -{NEUTRAL_TOLERANCE}) AS negative",
        "try_divide(count_if(polar_tokens > 0), count(post_text)) AS coverage",
    )


def compute_lexicon_confusion_matrix(
    labeled_df: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the 3x3 confusion matrix of human ``rating`` against the ``predicted`` polarity.

    Posts with null text or a rating other than -1, 0 or 1 are excluded.
    """
    scored_df = score_texts(
        drop_null_keys(labeled_df, "post_text").filter("rating IN (-1, 0, 1)"), lexicon
    )
    sign = (
        f"int(IF(abs(post_sentiment) > {NEUTRAL_TOLERANCE}, sign(post_sentiment), 0))"
    )
    predictions_df = scored_df.selectExpr(
        "rating", f"{sign} AS predicted", "polar_tokens", "post_sentiment"
    )
    label_pairs_df = labeled_df.sparkSession.range(9, numPartitions=1).selectExpr(
        "int(id DIV 3 - 1) AS rating", "int(id % 3 - 1) AS predicted"
    )
    matrix_df = aggregate_by(
        predictions_df.unionByName(label_pairs_df, allowMissingColumns=True),
        ["rating", "predicted"],
        "count(post_sentiment) AS posts",
        "count_if(polar_tokens = 0) AS unscored_posts",
        f"double(round(avg({EXACT_SCORE_EXPR}), 12)) AS mean_score",
    )
    share_exprs = [
        f"try_divide(posts, sum(posts) {over([axis])}) AS {axis}_share"
        for axis in ("rating", "predicted")
    ]
    return matrix_df.selectExpr("*", *share_exprs)


def unknown_words(scored_df: DataFrame, lexicon: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` out-of-vocabulary tokens that occur in the most posts with no polar token."""
    tokens_df = scored_df.selectExpr(
        "explode(array_distinct(tokens)) AS token", "polar_tokens = 0 AS unscored"
    )
    counts_df = aggregate_by(
        tokens_df.filter("token != '!'"),
        ["token"],
        "count(*) AS posts",
        "count_if(unscored) AS unscored_posts",
    )
    unknown_df = counts_df.join(
        lexicon.selectExpr("term AS token"), "token", "left_anti"
    )
    return (
        with_rank(unknown_df, (), "unscored_posts DESC, posts DESC, token")
        .filter(f"rank <= {k:d}")
        .selectExpr("token", "rank", "posts", "unscored_posts")
    )
