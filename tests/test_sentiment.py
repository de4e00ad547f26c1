"""Test lexicon-based sentiment scoring. All posts are synthetic."""

import pytest

from menumood import default_lexicon
from menumood.operators import sentiment
from menumood.plans.dataset import Dataset
from tests.samples import day, make_post
from tests.support import assert_same_rows

EXPECTED_SCORES = {
    "Good soup": 0.5,
    "Very good bread, slow queue": 0.25,
    "Not good today": -0.25,
    "Awful!": -1.0,
    "good!!!": 0.625,
    "Café RIQUÍSIMO👍": 0.75,
    "riqui\u0301simo": 0.0,
    "We sat by the window": 0.0,
    "Not very slow": 0.1875,
    "not soup good": 0.5,
    "very not good": -0.25,
    "not 3, ... good": -0.25,
    "good but plain": 0.25,
    "odd blank good": 0.5,
    "not endlessly good": 0.5,
    "filler " * 20_000 + "awful": -0.875,
    "": 0.0,
    None: 0.0,
}


@pytest.fixture(params=["inline", "joined"])
def any_lexicon_size(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(sentiment, "MAX_INLINE_TERMS", 2)


@pytest.mark.usefixtures("any_lexicon_size")
def test_score_posts_returns_expected_scores(table, lexicon):
    posts_df = table(
        "social_posts",
        [make_post(0, text) for text in EXPECTED_SCORES] * 2
        + [make_post("soon", "good")],
    )
    scored_df = sentiment.score_posts(posts_df, lexicon).select(
        "post_text", "post_sentiment"
    )
    assert_same_rows(scored_df.collect(), list(EXPECTED_SCORES.items()) * 2)


def test_joined_lexicon_scores_match_inline_scores(spark, small_dir, monkeypatch):
    inline_rows = Dataset(spark, small_dir).scored_posts().collect()
    monkeypatch.setattr(sentiment, "MAX_INLINE_TERMS", 2)
    assert_same_rows(Dataset(spark, small_dir).scored_posts().collect(), inline_rows)


def test_null_text_is_neutral_and_excluded_from_post_count(table, lexicon):
    posts_df = table("social_posts", [make_post(0, "good"), make_post(0, None)])
    daily_df = sentiment.compute_daily_social(sentiment.score_posts(posts_df, lexicon))
    assert daily_df.collect() == [(day(0), 0.25, 1)]


def test_daily_mean_of_constant_scores_is_exact(table, lexicon):
    posts_df = table(
        "social_posts", [make_post(n, "fine") for n in range(1, 20) for _ in range(n)]
    )
    daily_df = sentiment.compute_daily_social(
        sentiment.score_posts(posts_df.repartition(3), lexicon)
    )
    assert {row.sentiment for row in daily_df.collect()} == {0.1}


def test_default_lexicon_scores_spanish_and_english(spark, table):
    lexicon_df = default_lexicon(spark)
    assert lexicon_df.count() == lexicon_df.select("term").distinct().count()
    posts_df = table(
        "social_posts", [make_post(0, "Un flan muy rico"), make_post(1, "Not friendly")]
    )
    scored_rows = sentiment.score_posts(posts_df, lexicon_df).collect()
    assert [row.post_sentiment for row in scored_rows] == [0.75, -0.25]
