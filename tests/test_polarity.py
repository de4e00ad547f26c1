"""Test the trained polarity classifier. The hand-written posts are synthetic."""

import math
from collections import Counter

from menumood.plans.enrichment import learn_post_polarity
from tests import brute_force
from tests.samples import write_tables


def learn_and_collect(spark, data_dir, posts):
    rows = [
        {"post_id": post_id, "post_text": text, "rating": rating}
        for post_id, text, rating in posts
    ]
    data_dir.mkdir(exist_ok=True)
    result_df = learn_post_polarity(spark, write_tables(data_dir, rated_posts=rows))
    return {row.post_id: row[1:] for row in result_df.collect()}


def test_held_out_accuracy_meets_naive_bayes_baseline(spark, medium_dir):
    posts = brute_force.run_reference_sql(
        r"""SELECT post_id, rating,
            regexp_extract_all(lower(post_text), '\p{L}+|!|\p{So}') AS tokens
        FROM rated_posts WHERE post_text IS NOT NULL AND rating IN (-1, 0, 1)""",
        medium_dir,
    )
    train = posts[posts.post_id % 5 != 0]
    test = posts[posts.post_id % 5 == 0]
    token_counts = {
        rating: Counter(rows.tokens.explode().dropna())
        for rating, rows in train.groupby("rating")
    }
    vocabulary = set().union(*token_counts.values())
    priors = train.rating.value_counts()

    def score(tokens, rating):
        denominator = token_counts[rating].total() + len(vocabulary)
        log_likelihoods = [
            math.log((token_counts[rating][t] + 1) / denominator)
            for t in tokens
            if t in vocabulary
        ]
        return math.log(priors[rating]) + sum(log_likelihoods)

    baseline_predictions = [
        max(token_counts, key=lambda rating: score(tokens, rating))
        for tokens in test.tokens
    ]
    result = learn_post_polarity(spark, medium_dir).toPandas().set_index("post_id")
    result = result.loc[test.post_id]
    assert set(result.split) == {"test"}
    accuracy = (result.predicted.to_numpy() == test.rating).mean()
    assert accuracy >= (baseline_predictions == test.rating).mean() > 0.6
    assert result.polarity.between(-1, 1).all()
    assert (
        result.polarity.groupby(test.rating.to_numpy()).mean().is_monotonic_increasing
    )


def test_classifier_handles_edge_cases_without_label_leakage(spark, tmp_path):
    posts = [
        (1, "yummy", 1),
        (2, "yucky", -1),
        (3, "Yummy soup", 1),
        (4, None, 1),
        (6, "", None),
    ]
    result = learn_and_collect(
        spark, tmp_path / "a", [*posts, (-5, "YUCKY", 1), (7, "yucky", 9)]
    )
    assert [result[post_id][0] for post_id in (1, -5, 4, 6, 7)] == [
        "train",
        "test",
        *["unused"] * 3,
    ]
    assert result[1][1] == 1 and result[2][1] == -1 and result[4][1:] == (0, 0)
    assert result[2][1:] == result[-5][1:] == result[7][1:]
    assert result == learn_and_collect(
        spark, tmp_path / "b", [*posts, (-5, "YUCKY", 0), (7, "yucky", 9)]
    )


def test_predicts_neutral_without_training_data(spark, tmp_path):
    result = learn_and_collect(spark, tmp_path, [(5, "yummy", 1), (6, "yummy", None)])
    assert result == {5: ("test", 0, 0), 6: ("unused", 0, 0)}
