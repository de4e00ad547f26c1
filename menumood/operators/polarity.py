"""A sentiment classifier trained on rated posts, for language that the lexicon does not cover.

The model is multinomial naive Bayes with add-one smoothing. It is stored as a DataFrame with one
row per token, so neither training nor prediction limits the vocabulary size.
"""

from pyspark.sql import DataFrame

from menumood.functions.numbers import total
from menumood.functions.text import tokens
from menumood.operators.grouping import Keys, aggregate_by
from menumood.operators.skew import lookup_join
from menumood.workspace import checkpoint_with_metrics

# Class labels and their ratings, in tie-breaking order.
RATINGS = {"neutral": 0, "favourable": 1, "unfavourable": -1}
# One in this many rated posts is held out to test the model.
TEST_SPLIT_MODULUS = 5
# Log-probabilities are fixed-point (multiples of 1 / SCALE), so sums are exact in any order.
SCALE = 1e9

# Prepend an empty sentinel token to every text; its row counts posts and stores the class prior.
_FEATURES_EXPR = f"array_prepend({tokens('post_text')}, '')"


def with_train_test_split(rated_posts: DataFrame) -> DataFrame:
    """Add ``split``: ``train``, ``test``, or ``unused`` for posts without text or valid rating."""
    is_usable = f"post_text IS NOT NULL AND rating IN {tuple(RATINGS.values())}"
    split_expr = f"IF(post_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train')"
    return rated_posts.selectExpr(
        "*", f"IF({is_usable}, {split_expr}, 'unused') AS split"
    )


def train(posts: DataFrame) -> DataFrame:
    """Return the log-probability of each ``token`` per class; null for a class with no posts."""
    token_counts, metrics = checkpoint_with_metrics(
        aggregate_by(
            posts.selectExpr("rating", f"explode({_FEATURES_EXPR}) AS token"),
            ["token"],
            *(
                f"count_if(rating = {rating}) AS {label}"
                for label, rating in RATINGS.items()
            ),
        ),
        "count_if(token != '') AS vocabulary",
        *(
            f"{total(f'IF(length(token) > 0, {label}, 0)')} AS {label}_tokens"
            for label in RATINGS
        ),
        *(
            f"{total(f'IF(length(token) = 0, {label}, 0)')} AS {label}_posts"
            for label in RATINGS
        ),
    )
    log_prob_exprs = []
    for label in RATINGS:
        smoothed = f"({label} + 1) / {max(1, metrics[f'{label}_tokens'] + metrics['vocabulary'])}"
        probability = (
            f"IF(token = '', {label}, {smoothed})"
            if metrics[f"{label}_posts"]
            else "NULL"
        )
        log_prob_exprs.append(f"bigint(ln({probability}) * {SCALE}) AS {label}")
    return token_counts.selectExpr("token", *log_prob_exprs)


def predict(posts: DataFrame, model: DataFrame, keys: Keys) -> DataFrame:
    """Return the ``predicted`` rating and ``polarity`` of each post, identified by ``keys``.

    Polarity is P(favourable) - P(unfavourable). Both columns are 0 if the post has no text or
    the model was trained on no posts.
    """
    post_tokens = posts.selectExpr(*keys, f"explode_outer({_FEATURES_EXPR}) AS token")
    scores = aggregate_by(
        lookup_join(post_tokens, model, ["token"], "left"),
        keys,
        *(f"sum({label}) AS {label}" for label in RATINGS),
    )
    max_score = f"greatest({', '.join(RATINGS)})"
    when_clauses = " ".join(
        f"WHEN {label} THEN {rating}" for label, rating in RATINGS.items()
    )
    odds = {label: f"exp(({label} - {max_score}) / {SCALE}D)" for label in RATINGS}
    polarity = f"({odds['favourable']} - {odds['unfavourable']}) / ({' + '.join(odds.values())})"
    return scores.selectExpr(
        *keys,
        f"CASE {max_score} {when_clauses} ELSE 0 END AS predicted",
        f"coalesce({polarity}, 0) AS polarity",
    )
