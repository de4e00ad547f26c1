"""Detect PII and secrets using regex matching, validation and context-based scoring.

Detection is a single SQL expression per row, so it needs no shuffle and no Python worker.
Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menumood.functions.sql import literal
from menumood.llm.corpus import VALID_TEXT_EXPR

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.25
_SCAN_BLOCK_SIZE = 256


class Recognizer(NamedTuple):
    """Detection rule for one kind of personal data.

    ``clue`` is a cheap SQL prefilter on the text ``whole``; ``pattern`` only runs if it passes.
    The SQL predicate ``check`` validates each ``match`` and may also reference its ``digits``.
    The base ``score`` increases by ``SUPPORT`` near a ``supporting`` keyword and decreases by
    ``DOUBT`` near a ``doubting`` keyword.
    """

    kind: str
    clue: str
    pattern: str
    check: str
    score: float
    supporting: str
    doubting: str


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL expression ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


_LUHN_CHECK = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0"""
_MOD_97_CHECK = _let(
    "code",
    "replace(match, ' ', '')",
    """aggregate(
        transform(split(substr(code, 5) || left(code, 4), ''), sign -> int(conv(sign, 36, 10))),
        0, (rest, term) -> (rest * IF(term > 9, 100, 10) + term) % 97) = 1""",
)
_IPV4_OCTET_CHECK = (
    "forall(split(match, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)

# Maps each IBAN length to the country codes that use it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_PHONE_KEYWORDS = "phone tel telephone call mobile fax whatsapp teléfono móvil téléphone telefon handy"
_SERIAL_KEYWORDS = (
    "order invoice serial tracking isbn sku pedido factura commande rechnung"
)
_SECRET_KEYWORDS = """token accesstoken authtoken secret secretkey key apikey password passwd pwd
    bearer authorization credential credentials contraseña clave passwort"""
# Documented formats of cloud, source hosting, chat and payment API keys, JWTs and private keys.
# Each entry maps a literal substring, used as a prefilter, to the full regex.
_API_KEY_PATTERNS = {
    "AKIA": r"AKIA[0-9A-Z]{16}(?![0-9A-Z])",
    "AIza": r"AIza[\w-]{35}",
    "_": r"gh[pousr]_[A-Za-z0-9]{36,}+|[rs]k_live_[A-Za-z0-9]{20,}+",
    "xox": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "eyJ": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    "PRIVATE KEY": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]++-----)?+",
}
_HAS_DIGIT = "whole RLIKE '[0-9]'"

# Lookarounds and possessive quantifiers keep matching linear in the text length. The first six
# recognizers reach MIN_SCORE in any context; the last three need a supporting keyword nearby.
RECOGNIZERS = (
    Recognizer(
        "email",
        "contains(whole, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.9,
        "email mail contact write correo courriel kontakt",
        "sample placeholder git ssh",
    ),
    Recognizer(
        "ip",
        _HAS_DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _IPV4_OCTET_CHECK,
        0.8,
        "ip address host client server login dirección adresse",
        "version release build section versión",
    ),
    Recognizer(
        "card",
        _HAS_DIGIT,
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        _LUHN_CHECK,
        0.85,
        "card credit debit visa mastercard amex tarjeta carte karte kreditkarte",
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "phone",
        _HAS_DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) >= 9 AND length(digits) <= 15",
        0.8,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "iban",
        _HAS_DIGIT,
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        _MOD_97_CHECK,
        0.85,
        "iban account bank transfer cuenta compte konto",
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "key",
        " OR ".join(
            f"contains(whole, {literal(substring)})" for substring in _API_KEY_PATTERNS
        ),
        rf"(?<![\w-])(?:{'|'.join(_API_KEY_PATTERNS.values())})",
        "true",
        0.9,
        _SECRET_KEYWORDS,
        "sample placeholder",
    ),
    Recognizer(
        "ssn",
        _HAS_DIGIT,
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "digits NOT RLIKE '^(000|666|9|...00|.....0000)'",
        0.4,
        "ssn social security taxpayer",
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "telephone",
        _HAS_DIGIT,
        r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-]?)(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]\d{2,}+)++",
        "length(digits) >= 9 AND length(digits) <= 11",
        0.3,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "secret",
        _HAS_DIGIT,
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}+",
        "digits <> '' AND match RLIKE '[A-Za-z]' AND size(array_distinct(split(match, ''))) >= 8",
        0.3,
        _SECRET_KEYWORDS,
        "",
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row.

    ``spans`` is an array of ``kind``, ``start``, ``end`` and ``score`` structs, ordered by
    recognizer and then by start offset. Each recognizer yields its leftmost non-overlapping
    matches, excluding those that fail validation. Spans of different kinds may overlap.

    Null or empty text has no spans, and long text is never truncated. Null and duplicate IDs are
    passed through unchanged. Other columns are ignored, and empty input returns no rows.
    """
    spans = _let("whole", VALID_TEXT_EXPR, _all_spans_expr(min_score, recognizers))
    return docs.selectExpr("doc_id", f"{spans} AS spans")


def redact_text(
    min_score: float = MIN_SCORE, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Column:
    """Return the ``text`` column with each span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labeled with the kind that starts first.
    Text without spans, including null, is returned unchanged.
    """
    sorted_spans = f"""sort_array(transform({_all_spans_expr(min_score, recognizers)},
        span -> named_struct('start', span.start, 'end', span.end, 'kind', span.kind)))"""
    prev_max_end = "coalesce(get(reach, i - 1), 0)"
    redacted_prefix = f"""array_join(transform(ordered, (span, i) -> IF(span.start < {prev_max_end}, '',
        concat({_utf32_substring(prev_max_end, "span.start")}, '[', upper(span.kind), ']'))), '')"""
    suffix = _utf32_substring("element_at(reach, -1)", "length(whole)")
    redacted = _let(
        "reach",
        _prefix_scan("ordered.end", "greatest(a, b)"),
        f"{redacted_prefix} || {suffix}",
    )
    body = f"IF(size(ordered) = 0, text, {_with_utf32_text(redacted)})"
    return F.expr(_let("whole", VALID_TEXT_EXPR, _let("ordered", sorted_spans, body)))


def _all_spans_expr(min_score: float, recognizers: Sequence[Recognizer]) -> str:
    """Build SQL for all spans in the text ``whole`` that score at least ``min_score``."""
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    span_exprs = [
        f"IF(clues[{prefilters.index(recognizer.clue)}], {_recognizer_spans_expr(recognizer)}, array())"
        for recognizer in recognizers
    ]
    return _let(
        "clues",
        f"array({', '.join(prefilters)})",
        f"filter(concat({', '.join(span_exprs)}), span -> span.score >= {float(min_score)}D)",
    )


def _recognizer_spans_expr(recognizer: Recognizer) -> str:
    """Build SQL for the scored spans of one recognizer.

    Splitting on the pattern yields the gaps between matches. The cumulative sum of the gap and
    match lengths gives each match's end offset.
    """
    pattern = literal(recognizer.pattern)
    offset_deltas = f"""zip_with(matches, slice(split(whole, {pattern}), 1, size(matches)),
        (match, gap) -> length(gap) + length(match))"""
    is_valid = _let("digits", "regexp_replace(match, '[^0-9]', '')", recognizer.check)
    start = "stop - length(match)"
    left_context = _utf32_substring(
        f"greatest({start} - {CONTEXT_CHARACTERS}, 0)", start
    )
    right_context = _utf32_substring("stop", f"stop + {CONTEXT_CHARACTERS}")
    score = f"""round(least(1D, {recognizer.score}D
        + IF({_context_contains_any(recognizer.supporting)}, {SUPPORT}D, 0D)
        - IF({_context_contains_any(recognizer.doubting)}, {DOUBT}D, 0D)), 6)"""
    span = f"""named_struct('kind', {literal(recognizer.kind)}, 'start', {start}, 'end', stop,
        'score', {_let("nearby", f"concat({left_context}, ' ', {right_context})", score)})"""
    end_offsets = _prefix_scan(offset_deltas, "a + b")
    spans = f"zip_with(matches, {end_offsets}, (match, stop) -> IF({is_valid}, {span}, NULL))"
    return _let(
        "matches",
        f"regexp_extract_all(whole, {pattern}, 0)",
        f"IF(size(matches) = 0, array(), {_with_utf32_text(spans)})",
    )


def _context_contains_any(keywords: str) -> str:
    """Build a predicate that tests ``nearby`` for any of the space-separated ``keywords``."""
    pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})"
    return f"nearby RLIKE {literal(pattern)}" if keywords else "false"


def _with_utf32_text(body: str) -> str:
    """Bind the UTF-32 encoded text so that ``body`` can use ``_utf32_substring``.

    Taking substrings of UTF-8 would rescan the text from the start every time.
    """
    return _let("wide", "encode(whole, 'UTF-32')", body)


def _utf32_substring(start: str, end: str) -> str:
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    byte_slice = f"substr(wide, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"
    return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"


def _prefix_scan(array_expr: str, combine_expr: str) -> str:
    """Build SQL for an inclusive prefix scan of a non-empty array, starting from 0.

    ``combine_expr`` merges the accumulator ``a`` with the element ``b``. Scanning in blocks limits
    the cost for texts with very many matches.
    """

    def fold(values: str, initial: str = "0") -> str:
        return f"aggregate({values}, {initial}, (a, b) -> {combine_expr})"

    blocks = f"""transform(
        sequence(1, size(numbers), {_SCAN_BLOCK_SIZE}), first -> slice(numbers, first, {_SCAN_BLOCK_SIZE}))"""
    block_scan = (
        f"transform(block, (number, k) -> {fold('slice(block, 1, k + 1)', 'base')})"
    )
    seeded_scan = _let("base", fold("slice(totals, 1, j)"), block_scan)
    full_scan = f"flatten(transform(blocks, (block, j) -> {seeded_scan}))"
    block_totals = f"transform(blocks, block -> {fold('block')})"
    return _let(
        "numbers",
        array_expr,
        _let("blocks", blocks, _let("totals", block_totals, full_scan)),
    )
