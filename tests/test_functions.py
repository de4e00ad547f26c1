"""Tests for scalar SQL expressions."""

import datetime
import math
import random
from decimal import Decimal

import pytest

from menumood.functions import dates, distributions, labels, numbers, sql
from tests import brute_force


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each given value of column ``x``."""

    def evaluate_expression(expression, dtype, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_parse_date_accepts_supported_formats(evaluate):
    texts = ["2024-02-29", " 2024-02-29 ", "2/29/2024"]
    texts += ["2024-02-29 23:59:59", "2024-02-29T00:00:00"]
    assert (
        evaluate(dates.parse_date("x"), "string", texts)
        == [datetime.date(2024, 2, 29)] * 5
    )


def test_parse_date_matches_reference_on_malformed_input(evaluate):
    # Fuzz synthetic dates by replacing, inserting or deleting characters.
    rng = random.Random(1)
    seeds = ["2024-06-07", "1678-01-01", "2261-12-31", "2023-02-28 23:59:59"]
    seeds += ["12/31/2261", "1/1/1678"]
    texts = [
        None,
        "2024",
        "2024-6-7  ",
        "2024-06-7T",
        "20245-6-07",
        "+2024-6-07",
        "1900-02-29",
    ]
    for _ in range(6000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice([*"0123456789-/ T:+\t\n٣", ""])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
        texts.append(text)
    parsed = evaluate(dates.parse_date("x"), "string", texts)
    assert dict(zip(texts, parsed)) == {
        text: brute_force.parse_day(text) for text in texts
    }


def test_timestamps_are_truncated_to_dates(evaluate):
    timestamps = [datetime.datetime(2024, 3, 1, 23, 59), datetime.datetime(9999, 1, 1)]
    actual = evaluate(
        dates.to_date_or_null("x", "timestamp_ntz"), "timestamp_ntz", timestamps
    )
    assert actual == [datetime.date(2024, 3, 1), None]


def test_correlation_thresholds_are_exclusive_and_zero_is_labeled_negative(evaluate):
    values = [-0.71, 0.7, 0.5, 0.3, 0.1, 0.0, None]
    strengths = [
        "very_strong",
        "strong",
        "moderate",
        "weak",
        "negligible",
        "negligible",
        None,
    ]
    assert evaluate(labels.correlation_strength("x"), "double", values) == strengths
    assert evaluate(labels.correlation_direction("x"), "double", values[-3:]) == [
        "positive",
        "negative",
        None,
    ]


def test_format_currency_rounds_half_to_even(evaluate):
    amounts = map(Decimal, ["1234.5", "-7", "0.125", "0.135", "-0.001"])
    expected = ["$1,234.50", "$-7.00", "$0.12", "$0.14", "$0.00"]
    assert evaluate(labels.format_currency("x"), "decimal(38,4)", amounts) == expected


def test_exact_mean_returns_identical_doubles_for_equal_means(evaluate):
    means = evaluate(
        numbers.exact_mean("(0.1 * x)", "x"), "bigint", [1, 3, 7, 1000003, 0]
    )
    assert means == [0.1, 0.1, 0.1, 0.1, None]


def test_sql_literal_escapes_special_characters(evaluate):
    for text in ["it's", "back\\slash\\", "${spark.app.name}", "100%_\n🌮", ""]:
        assert evaluate(sql.literal(text), "int", [0]) == [text]


@pytest.mark.parametrize("df_error", [6, 600_000, 10**9])
def test_f_test_p_value_matches_closed_form_for_five_groups(evaluate, df_error):
    f_statistics = [0.0, 1e-9, 0.4, 1.0, 2.5, 21.0, 200.0]
    p_value_expr = distributions.f_test_p_value(
        "(x * 4)", f"{df_error}D", "4", f"{df_error}L"
    )
    for f, p_value in zip(f_statistics, evaluate(p_value_expr, "double", f_statistics)):
        eta_squared = 4 * f / (df_error + 4 * f)
        expected = math.exp(df_error / 2 * math.log1p(-eta_squared)) * (
            1 + df_error / 2 * eta_squared
        )
        assert p_value == pytest.approx(expected, rel=1e-6, abs=0)


def test_correlation_p_value_matches_closed_form_for_four_points(evaluate):
    actual = evaluate(
        distributions.correlation_p_value("x", "4"), "double", [0.6, -0.6, 0.0, 1.0]
    )
    assert actual == pytest.approx([0.4, 0.4, 1.0, 0.0])
    assert evaluate(
        distributions.correlation_p_value("x", "2"), "double", [1.0, None]
    ) == [1.0, None]
