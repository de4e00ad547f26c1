"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import csv
import datetime
import io
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from menumood.plans.sql import expand_fragments, load_statements
from tests.support import run_sql

AR_COLUMNS = ["ar1", "ar2", "ar3", "ar4", "ar5"]
MA_COLUMNS = ["ma1", "ma2"]


def run_reference_sql(statement: str, data_dir: str) -> pd.DataFrame:
    """Expand the shared SQL fragments in a statement and run it in DuckDB."""
    return run_sql(expand_fragments(statement), data_dir).to_pandas()


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the reference SQL statement for a named query."""
    return run_reference_sql(load_statements()[name], data_dir)


def parse_day(text: str | None, slash_format: str = "%m/%d/%Y") -> datetime.date | None:
    """Parse a date string, returning None if it is invalid or out of range."""
    formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
        r"\d\d?/\d\d?/\d{4}": slash_format,
    }
    text = (text or "").strip(" ")
    for pattern, date_format in formats.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                parsed = datetime.datetime.strptime(text, date_format).date()
            except ValueError:
                return None
            return parsed if 1678 <= parsed.year <= 2261 else None
    return None


def _parse_field(text: str | None, name: str, data_type: str):
    if text in (None, "", "NA", "N/A", "NULL", "null", "NaN"):
        return None
    if data_type == "string":
        return text
    if name == "has_promotion" and text in ("True", "False"):
        return int(text == "True")
    if (
        not re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", text)
        or abs(number := Decimal(text)) > 2**63
    ):
        return None
    if data_type == "bigint":
        return int(number) if number == int(number) and number < 2**63 else None
    rounded = number.quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0
    return rounded if abs(rounded) < 10**14 else None


def read_csv(content: str, schema: dict[str, str]) -> tuple[list[tuple], int]:
    """Parse CSV content and return the accepted records and the rejected record count."""
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    accepted = []
    for record in records:
        if len(record) <= len(header):
            raw_values = dict(reversed(list(zip(header, record))))
            values = (
                _parse_field(raw_values.get(name), name, data_type)
                for name, data_type in schema.items()
            )
            accepted.append(tuple(values))
    return accepted, len(records) - len(accepted)


def _compute_column_stats(raw_values: list[str]) -> tuple:
    numbers = [
        text for text in raw_values if re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", text)
    ]
    integers = [
        text for text in numbers if "." not in text and -(2**63) <= int(text) < 2**63
    ]
    type_matches = {
        "empty": not raw_values,
        "boolean": set(raw_values) <= {"True", "False"},
        "integer": integers == raw_values,
        "double": numbers == raw_values,
        "text": True,
    }
    values = list(map(float, numbers))
    stats = [None] * 7
    if values:
        stddev = statistics.stdev(values) if len(values) > 1 else None
        quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
        stats = [statistics.mean(values), stddev, *quartiles]
    return (
        next(filter(type_matches.get, type_matches)),
        len(raw_values),
        len(numbers),
        *stats,
    )


def profile_columns(files: dict[str, str]) -> list[tuple]:
    """Return file, name, inferred type, counts and summary statistics for each column.

    Columns are profiled per file and across all files; the overall rows have None as the file.
    """
    columns = defaultdict(list)
    for file, content in files.items():
        lines = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        schema = dict.fromkeys(filter(None, next(filter(None, lines), [])), "string")
        rows, _ = read_csv(content, schema)
        for index, name in enumerate(schema):
            for scope in (file, None):
                columns[scope, name] += [
                    row[index] for row in rows if row[index] is not None
                ]
    return [
        (*column, *_compute_column_stats(raw_values))
        for column, raw_values in columns.items()
    ]


def count_records_by_file_day(files: dict[str, str]) -> list[tuple]:
    """Return (file, day, record count, date order, month-first votes, day-first votes) rows.

    The date order is inferred independently for each file.
    """
    results = []
    for file, content in files.items():
        raw_dates = [text or "" for (text,) in read_csv(content, {"date": "string"})[0]]
        month_first = [parse_day(text) for text in raw_dates]
        day_first = [parse_day(text, "%d/%m/%Y") for text in raw_dates]
        month_votes = sum(
            bool(mdy and not dmy) for mdy, dmy in zip(month_first, day_first)
        )
        day_votes = sum(
            bool(dmy and not mdy) for mdy, dmy in zip(month_first, day_first)
        )
        order = "day_first" if day_votes > month_votes else "month_first"
        if day_votes == month_votes:
            order = "tie" if day_votes else "unknown"
        daily_counts = Counter(day_first if order == "day_first" else month_first)
        results += [
            (file, *day_count, order, month_votes, day_votes)
            for day_count in daily_counts.items()
        ]
    return results


def tokenize_phrases(text: str, terms) -> list[str]:
    """Tokenize text by longest match against ``terms``, falling back to regular tokens."""
    text = re.sub(r"[^\S\x1c-\x1f]+", " ", text.lower().replace("’", "'"))
    sorted_terms, tokens, start = (
        sorted(filter(None, terms), key=len, reverse=True),
        [],
        0,
    )

    def is_inside_word(position: int) -> bool:
        return 0 < position < len(text) and text[position - 1 : position + 1].isalpha()

    while start < len(text):
        ends = (
            start + len(term) for term in sorted_terms if text.startswith(term, start)
        )
        term_end = next((end for end in ends if not is_inside_word(end)), None)
        end = term_end or start + 1
        while is_inside_word(end):
            end += 1
        if (
            term_end
            or text[start] == "!"
            or re.match("L|So", unicodedata.category(text[start]))
        ):
            tokens.append(text[start:end])
        start = end
    return tokens


def score_phrases(text: str | None, lexicon: list[tuple]) -> tuple[float, int]:
    """Return the sentiment score and polar term count, given (term, kind, weight) lexicon rows."""
    entries = {
        t: (k, w) for t, k, w in lexicon if k == "negator" or np.isfinite(np.float64(w))
    }
    tokens = ["", "", *tokenize_phrases(text or "", entries), ""]
    kinds, weights = zip(
        *(entries.get(token or None, (None, None)) for token in tokens)
    )
    scores = []
    for i in (i for i, kind in enumerate(kinds) if kind == "polar"):
        is_intensified = kinds[i - 1] == "intensifier"
        score = weights[i] * (weights[i - 1] if is_intensified else 1)
        score *= -0.5 if kinds[i - 1 - is_intensified] == "negator" else 1
        scores.append(max(-1, min(1, score * (1.25 if tokens[i + 1] == "!" else 1))))
    return sum(scores) / max(len(scores), 1), len(scores)


def _build_covariance_matrix(ar, ma, size: int) -> np.ndarray:
    """Build the covariance matrix for ``size`` days of an ARMA process with unit noise variance."""
    state_dim = max(len(ar), len(ma) + 1)
    transition = np.eye(state_dim, k=1)
    transition[: len(ar), 0] = ar
    noise_loading = np.r_[1, ma, np.zeros(state_dim - len(ma) - 1)]
    stationary_cov = np.linalg.solve(
        np.eye(state_dim**2) - np.kron(transition, transition),
        np.outer(noise_loading, noise_loading).ravel(),
    )
    column = stationary_cov.reshape(state_dim, state_dim)[:, 0]
    autocovariances = []
    for _ in range(size):
        autocovariances.append(column[0])
        column = transition @ column
    return np.array(autocovariances)[
        np.abs(np.subtract.outer(range(size), range(size)))
    ]


def is_stationary_and_invertible(ar, ma) -> bool:
    """Check that all inverse roots of the AR and MA polynomials lie inside the unit circle."""
    roots = np.r_[np.roots(np.r_[1, -np.asarray(ar)]), np.roots(np.r_[1, ma])]
    return bool(np.all(np.abs(roots) < 1))


def compute_arma_likelihood(diffs, ar, ma) -> tuple[float, float]:
    """Return the exact Gaussian log-likelihood at the MLE noise variance, and that variance."""
    n = len(diffs)
    covariances = _build_covariance_matrix(ar, ma, n)
    sigma2 = diffs @ np.linalg.solve(covariances, diffs) / n
    log_determinant = 2 * np.log(np.linalg.cholesky(covariances).diagonal()).sum()
    return -(n * np.log(2 * np.pi * np.e * sigma2) + log_determinant) / 2, sigma2


def is_local_optimum(values, ar, ma) -> bool:
    """Check that neither a small perturbation nor the Yule-Walker fit improves the likelihood.

    Log-likelihood gains of up to 0.05 are tolerated. The model must be stationary and invertible.
    """
    diffs, p = np.diff(values), len(ar)
    assert is_stationary_and_invertible(ar, ma)
    autocovariances = np.correlate(diffs, diffs, "full")[len(diffs) - 1 :]
    toeplitz = autocovariances[np.abs(np.subtract.outer(range(p), range(p)))]
    candidates = [
        np.r_[np.linalg.solve(toeplitz, autocovariances[1 : p + 1]), np.zeros(len(ma))]
    ]
    perturbations = 0.01 * np.eye(p + len(ma))
    candidates += [*(np.r_[ar, ma] + perturbations), *(np.r_[ar, ma] - perturbations)]
    log_likelihood = compute_arma_likelihood(diffs, ar, ma)[0]
    return all(
        compute_arma_likelihood(diffs, candidate[:p], candidate[p:])[0]
        <= log_likelihood + 0.05
        for candidate in candidates
        if is_stationary_and_invertible(candidate[:p], candidate[p:])
    )


def assert_local_optimum(values, ar, ma) -> None:
    """Assert that the model satisfies ``is_local_optimum``."""
    assert is_local_optimum(values, ar, ma)


def compute_next_day_variance(days: int, ar, ma) -> float:
    """Return the one-step forecast variance after ``days`` observed days, assuming unit noise."""
    return np.linalg.cholesky(_build_covariance_matrix(ar, ma, days))[-1, -1] ** 2


def compute_expected_forecast(values, ar, ma, horizon: int):
    """Return the conditional means of the next ``horizon`` days under an ARIMA(p, 1, q) model."""
    diffs, n = np.diff(values), len(values) - 1
    covariances = _build_covariance_matrix(ar, ma, n + horizon)
    forecast_diffs = covariances[n:, :n] @ np.linalg.solve(covariances[:n, :n], diffs)
    return values[-1] + np.cumsum(forecast_diffs)


def approx_to_scale(expected, values):
    """Return ``pytest.approx`` with a tolerance of 1e-6 times the series' mean absolute value."""
    return pytest.approx(expected, abs=1e-6 * np.abs(values).mean())


def get_arma_coefficients(row) -> tuple[np.ndarray, np.ndarray]:
    """Extract the AR and MA coefficients from a result row."""
    return tuple(
        np.array([row[name] for name in names]) for names in (AR_COLUMNS, MA_COLUMNS)
    )


def load_daily_series(data_dir: str, key: str, measure: str) -> dict[object, pd.Series]:
    """Load the gap-filled daily series of a measure for each value of SQL expression ``key``."""
    records_sql = "SELECT " + key + " AS k, * FROM {{sales}} WHERE k IS NOT NULL"
    daily_df = run_reference_sql(
        "WITH records AS (" + records_sql + ") FROM {{regular}} ORDER BY date", data_dir
    )
    return {
        k: rows.set_index("date")[measure].astype(float)
        for k, rows in daily_df.groupby("k")
    }
