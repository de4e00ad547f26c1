"""Tokenization that preserves multi-token terms: phrases, contractions and emoticons.

Text is normalized by lowercasing it, replacing curly apostrophes and collapsing whitespace.
Matching is leftmost-longest: the longest term that neither starts nor ends between two letters
becomes a single token. The text between matches is split with the standard token pattern.

A match therefore always covers whole *atoms*: runs of letters, or single non-letter characters.
"""

from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from menumood.functions.sql import literal
from menumood.functions.text import TOKEN_PATTERN
from menumood.operators.grouping import aggregate_by
from menumood.operators.skew import lookup_join
from menumood.workspace import checkpoint_with_metrics

# Up to this many phrases are inlined into the query plan as a single regex to avoid a shuffle.
MAX_INLINE_PHRASES = 1_000

_WHITESPACE_PATTERN = literal(r"\p{IsWhite_Space}+")
_APOSTROPHES = ", ".join(map(literal, "’'"))
_ATOM_PATTERN = literal(r"(?s)\p{L}+|.")
_SINGLE_TOKEN_PATTERN = literal(rf"\A(?:{TOKEN_PATTERN})\z")
_TRAILING_LETTER_PATTERN = literal(r"\p{L}\z")
_NORMALIZED_TEXT_EXPR = f"regexp_replace(replace(lower(post_text), {_APOSTROPHES}), {_WHITESPACE_PATTERN}, ' ')"


def with_phrase_tokens(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize ``post_text`` into a ``tokens`` column, keeping each lexicon term as one token.

    Terms must already be normalized the same way as the text. If no term spans multiple atoms,
    this is equivalent to standard tokenization. Null text yields null ``tokens``.
    """
    phrases = lexicon.filter(
        f"term <> '' AND term NOT RLIKE {_SINGLE_TOKEN_PATTERN}"
    ).select("term")
    flagged_phrases = phrases.selectExpr(
        "term", f"term RLIKE {_TRAILING_LETTER_PATTERN} AS ends_in_letter"
    )
    phrase_rows = flagged_phrases.take(MAX_INLINE_PHRASES + 1)
    if len(phrase_rows) > MAX_INLINE_PHRASES:
        return _tokenize_by_join(posts, phrases)
    tokens_expr = f"regexp_extract_all({_NORMALIZED_TEXT_EXPR}, {literal(_build_token_pattern(phrase_rows))}, 0)"
    return posts.withColumn("tokens", F.expr(tokens_expr))


def _build_token_pattern(phrases: list[Row]) -> str:
    """Build a regex that matches phrases and falls back to the standard token pattern.

    Phrases are grouped by first character and tried longest first. The fallback consumes whole
    runs of letters, so a match never starts between two letters.
    """

    def escape_regex(text: str) -> str:
        return "".join(
            char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text
        )

    sorted_phrases = sorted(
        phrases, key=lambda phrase: (phrase.term[0], -len(phrase.term))
    )
    alternatives = []
    for first_char, group in groupby(sorted_phrases, key=lambda phrase: phrase.term[0]):
        suffixes = (
            escape_regex(term[1:]) + r"(?!\p{L})" * ends_in_letter
            for term, ends_in_letter in group
        )
        alternatives.append(f"{escape_regex(first_char)}(?:{'|'.join(suffixes)})")
    return "|".join([*alternatives, TOKEN_PATTERN])


def _tokenize_by_join(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Tokenize posts using a join, which scales to any number of phrases.

    Texts are deduplicated before matching, and each post is then split at the match boundaries.
    """
    posts = posts.selectExpr(
        "*",
        "unhex(sha2(post_text, 256)) AS _text",
        f"regexp_extract_all({_NORMALIZED_TEXT_EXPR}, {_ATOM_PATTERN}, 0) AS _atoms",
    )
    matches = _find_phrase_matches(
        posts.select("_text", "_atoms").dropDuplicates(["_text"]), phrases
    )
    leftmost_longest_expr = """aggregate(
        sort_array(collect_list(struct(place, -length AS shortness))), array(0),
        (cuts, next) -> IF(next.place < element_at(cuts, -1), cuts,
            cuts || array(next.place, next.place - next.shortness))) AS _cuts"""
    joined = lookup_join(
        posts,
        aggregate_by(matches, ["_text"], leftmost_longest_expr),
        ["_text"],
        "left",
    )
    # The segments between split offsets alternate between unmatched text and phrases.
    segment = "array_join(slice(_atoms, cut + 1, coalesce(get(_cuts, k + 1), size(_atoms)) - cut), '')"
    segment_tokens = f"IF(k % 2 = 1, array({segment}), regexp_extract_all({segment}, {literal(TOKEN_PATTERN)}, 0))"
    tokens_expr = (
        f"flatten(transform(coalesce(_cuts, array(0)), (cut, k) -> {segment_tokens}))"
    )
    return joined.withColumn("tokens", F.expr(tokens_expr)).drop(
        "_text", "_atoms", "_cuts"
    )


def _find_phrase_matches(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the offset (``place``) and ``length``, in atoms, of each phrase match per ``_text``.

    Each offset generates one candidate per distinct length of the phrases that start with its
    atom, regardless of how many phrases share that first atom.
    """
    phrases, metrics = checkpoint_with_metrics(
        phrases.selectExpr(
            "term", f"regexp_extract_all(term, {_ATOM_PATTERN}, 0) AS atoms"
        ),
        "max(size(atoms)) AS longest",
    )
    offsets = texts.selectExpr(
        "_text",
        f"""inline(transform(_atoms, (head, place) ->
            struct(head, place, slice(_atoms, place + 1, {metrics["longest"]}) AS ahead)))""",
    )
    phrase_lengths = phrases.selectExpr(
        "atoms[0] AS head", "size(atoms) AS length"
    ).distinct()
    spans = lookup_join(offsets, phrase_lengths, ["head"]).filter(
        "length <= size(ahead)"
    )
    term_expr = "array_join(slice(ahead, 1, length), '') AS term"
    candidates = spans.selectExpr("_text", "place", "length", term_expr)
    return lookup_join(candidates, phrases.select("term"), ["term"])
