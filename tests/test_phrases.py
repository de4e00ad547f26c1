"""Test phrase, contraction and emoticon matching against a reference. All posts are synthetic."""

import random

import pytest

from menumood.jobs.enrichment import run_enrichment
from menumood.operators import phrases, sentiment
from menumood.operators.sentiment import score_texts
from tests import brute_force
from tests.samples import LEXICON, make_edge_case_tables
from tests.support import assert_same_rows

TERMS = [
    *(tuple(entry.values()) for entry in LEXICON),
    ("isn't", "negator", None),
    ("a bit", "intensifier", 0.5),
    *(
        (term, "polar", 0.5)
        for term in ("not bad", ":)", "10/10", "👍👍", "𝐚 𝐛", "7", "(?i)|\\e")
    ),
    *(
        (term, "polar", -0.5)
        for term in ("not very good", ":))", "good good", "bit slow", "")
    ),
    ("very good", "polar", 0.875),
    ("very slow", "polar", float("nan")),
]


@pytest.fixture(params=["in the plan", "by joins"])
def scored(request, spark, monkeypatch):
    if request.param == "by joins":
        monkeypatch.setattr(phrases, "MAX_INLINE_PHRASES", 0)
        monkeypatch.setattr(sentiment, "MAX_INLINE_TERMS", 0)
    lexicon_df = spark.createDataFrame(TERMS, "term string, kind string, weight double")

    def score(texts):
        scored_df = score_texts(
            spark.createDataFrame(zip(texts), "post_text string"), lexicon_df, True
        )
        return scored_df.select("post_text", "post_sentiment", "polar_tokens").collect()

    return score


def test_uses_leftmost_longest_match(scored):
    expected = [
        ("Isn't good :)", 0.125, 2),
        ("ISN’T a\u00a0\n bit good!", -0.15625, 1),
        ("not very good", -0.5, 1),
        ("not, very good", -0.4375, 1),
        ("not very goodness, knot bad", 0.0, 0),
        ("good good good", 0.0, 2),
        ("a bit slow", -0.125, 1),
        ("very slow", -0.375, 1),
        ("110/100x:)))", 0.0, 2),
        ("", 0.0, 0),
        (None, 0.0, 0),
    ]
    assert_same_rows(scored(row[0] for row in expected), expected)


def test_random_post_scores_match_reference(scored):
    rng = random.Random(9)
    fragments = [term for term, _, _ in TERMS]
    fragments += [*" " * 20, *"\t\u2003\x1c’'!):x𝐚É\u0301", "NOT", "isn"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [None, *texts[:50], "isn't very good :) " * 1000]
    assert_same_rows(
        scored(texts),
        [(text, *brute_force.score_phrases(text, TERMS)) for text in texts],
    )


def test_phrase_matching_has_no_effect_with_single_word_lexicon(table, lexicon):
    posts_df = table("social_posts", make_edge_case_tables()["social_posts"])
    single_words_df = lexicon.filter("term NOT LIKE '% %'")
    without_phrases, with_phrases = (
        score_texts(posts_df, single_words_df, enabled).collect()
        for enabled in (False, True)
    )
    assert_same_rows(with_phrases, without_phrases)


@pytest.mark.parametrize(("match_phrases", "expected"), [(False, 0.5), (True, -0.375)])
def test_enrichment_matches_phrases_only_when_enabled(
    spark, delivered, match_phrases, expected
):
    sales_files = {"a.csv": "date,actual_selling_price,quantity_sold\n2024-01-01,2,3\n"}
    post_files = {"a.csv": "date,post_text\n2024-01-01,It wasn't good :(\n"}
    enriched_df = run_enrichment(
        spark, delivered(sales_files, post_files, match_phrases=match_phrases)
    )
    assert enriched_df.first().sentiment == expected
