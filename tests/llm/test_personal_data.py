"""Test PII detection and redaction against reference regular expressions.

All addresses, card numbers, account numbers, phone numbers and secrets here are synthetic.
"""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from menumood.llm import queries
from menumood.llm.personal_data import find_personal_data, redact_text
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_same_rows

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19
        and passes_luhn_check(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def reference_row(doc_id, text):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    ]
    serialized = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def redact_texts(frame, *texts, **options):
    rows = frame(enumerate(texts)).select("doc_id", redact_text(**options)).collect()
    return [text for _, text in sorted(rows)]


def test_email_ip_card_and_phone_spans_match_reference_regexes(spark, given, tmp_path):
    rng = random.Random(5)
    parts = [
        *"0123456789  ..--++@@()a_é🌮\n\ufeff",
        "255",
        "256",
        "0000",
        "1.2.",
        "x@y.z",
        CARD,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(4000)]
    texts += [row["text"] for row in given("documents")]
    texts += [
        None,
        "",
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.99999999999",
    ]
    texts += [
        "7" * 3000,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é 10.0.0.1 x@y.z " * 3000,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = sorted(queries.personal_data_spans(spark, str(tmp_path)).collect())
    expected = [reference_row(*row) for row in enumerate(texts)]
    assert [row[:6] for row in actual] == [row[:6] for row in expected]
    assert all(
        row.spans.startswith(expected_row[6])
        for row, expected_row in zip(actual, expected)
    )
    assert all(sum(row[kind] > 0 for row in expected) > 20 for kind in range(1, 5))


def test_cards_and_ibans_require_valid_checksums(frame):
    texts = [
        CARD,
        CARD[:-1] + "2",
        f"({IBAN})",
        IBAN.replace(" ", ""),
        IBAN.replace("82", "83"),
    ]
    assert redact_texts(frame, *texts) == [
        "[CARD]",
        texts[1],
        "([IBAN])",
        "[IBAN]",
        texts[4],
    ]


def test_context_words_raise_and_lower_score(frame):
    texts = ["Server 10.0.0.1", "10.0.0.1", "10.0.0.1 (VERSION)", "ship 10.0.0.1"]
    texts += [f"server{' ' * 40}10.0.0.1"]
    actual = sorted(find_personal_data(frame(enumerate(texts))).collect())
    assert [row.spans[0].score for row in actual] == [1, 0.8, 0.55, 0.8, 0.8]
    assert redact_texts(frame, *texts[1:3], min_score=0.6) == ["[IP]", texts[2]]


def test_ambiguous_numbers_require_context_word(frame):
    non_matches = [
        "219-09-9999",
        "SSN 000-09-9999",
        "(555) 010-0199",
        "call on 2024-01-02",
    ]
    assert redact_texts(frame, *non_matches) == non_matches
    redacted = redact_texts(frame, "SSN 219-09-9999", "TELÉFONO: (555) 010-0199.")
    assert redacted == ["SSN [SSN]", "TELÉFONO: [TELEPHONE]."]


def test_secrets_require_known_format_or_context_word(frame):
    digest = hashlib.sha1(b"made up").hexdigest()
    body = "MADEUP0123456789"
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    non_secrets = [
        f"commit {digest}",
        "token = " + "a1" * 20,
        "key internationalisations",
        "AKIA1",
    ]
    assert redact_texts(frame, *non_secrets) == non_secrets
    secrets = [
        f'API_KEY="{digest.upper()}"',
        f"Bearer {body}/+{body}==",
        f"AKIA{body}.",
        private_key,
    ]
    assert redact_texts(frame, *secrets) == [
        'API_KEY="[SECRET]"',
        "Bearer [SECRET]",
        "[KEY].",
        "[KEY]",
    ]


def test_redacts_all_secret_tokens_in_sample_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    contains_token = """text RLIKE '(?i)token = "[0-9a-f]{8}'"""
    assert docs.filter(contains_token).count() > 100
    assert docs.select(redact_text().alias("text")).filter(contains_token).count() == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(frame):
    texts = [
        "\ufeff🌮 a@b.cd\ufeff, me@10.0.0.1 or +1 (555) 010-0199!",
        "x@y.z " * 600,
        None,
        "",
    ]
    expected = [
        "\ufeff🌮 [EMAIL]\ufeff, [EMAIL] or [PHONE]!",
        "[EMAIL] " * 600,
        None,
        "",
    ]
    assert redact_texts(frame, *texts) == expected


def test_edge_case_rows_have_no_spans_and_long_runs_take_linear_time(frame):
    rows = [*EDGE_CASE_ROWS, (1, "a" * 1_000_000 + "@"), (2, "1" * 1_000_000)]
    assert_same_rows(
        find_personal_data(frame(rows)).collect(), [(i, []) for i, _ in rows]
    )
    assert find_personal_data(frame([])).collect() == []


def test_query_plan_has_no_shuffle_or_python_udf(spark, small_dir, capsys):
    queries.personal_data_spans(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
