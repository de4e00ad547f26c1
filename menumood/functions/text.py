"""Tokenization of post text."""

from menumood.functions.sql import literal

# A token is a run of letters, an exclamation mark or one symbol such as an emoji.
TOKEN_PATTERN = r"\p{L}+|[!\p{So}]"


def tokens(text: str) -> str:
    """Split the text into an ordered array of lowercase tokens; null text returns null."""
    return f"regexp_extract_all(lower({text}), {literal(TOKEN_PATTERN)}, 0)"
