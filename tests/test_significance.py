"""Test multiple-testing corrections (adjusted p-values, Tukey-Kramer) against reference results."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from menumood import Config
from menumood.cli import main
from menumood.functions.studentized import studentized_range_quantile
from menumood.operators import significance, skew
from menumood.operators.comparison import compute_moments
from menumood.operators.pairwise import run_tukey_kramer
from menumood.operators.significance import with_adjusted_p
from menumood.plans.dataset import Dataset
from tests import brute_force
from tests.samples import write_config
from tests.support import assert_same_rows

P_VALUES_SCHEMA = "family string, p_value double"


def test_benjamini_hochberg_adjusts_small_family(spark):
    p_values_df = spark.createDataFrame(
        zip([0.5, 0.04, None, 0.01, 0.045]), "p_value double"
    )
    expected = [(0.01, 4, 0.04, True, True), (0.04, 4, 0.06, True, False)]
    expected += [(0.045, 4, 0.06, True, False), (0.5, 4, 0.5, False, False)]
    assert_same_rows(with_adjusted_p(p_values_df).collect(), expected)


def test_families_spanning_range_partitions_match_reference(
    spark, as_if_large, monkeypatch
):
    rng, slice_sizes = random.Random(1), []
    families = {
        "ties": [
            rng.choice([0.0, 0.01, 0.01, 0.01, 1.0, rng.random()]) for _ in range(900)
        ],
        "last decides": [0.04 + rng.random() / 1000 for _ in range(400)],
        "mixed": [rng.random() ** 4 for _ in range(500)],
        "alone": [0.03],
    }
    expected = []
    for family, p_values in families.items():
        p_values.sort()
        scaled = [len(p_values) * p / rank for rank, p in enumerate(p_values, 1)]
        expected += [
            (family, p, len(p_values), min(scaled[i:])) for i, p in enumerate(p_values)
        ]

    def spy_in_ranges(*args):
        sliced_df = skew.in_ranges(*args)
        slice_sizes.extend(
            count for _, count in sliced_df.groupBy("_slice").count().collect()
        )
        return sliced_df

    monkeypatch.setattr(significance, "in_ranges", spy_in_ranges)
    rows = [(family, p) for family, p_values in families.items() for p in p_values]
    rng.shuffle(rows)
    actual = with_adjusted_p(
        spark.createDataFrame(rows, P_VALUES_SCHEMA), ["family"]
    ).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.p_value <= row.adjusted_p <= 1 for row in actual)
    assert len({row[:4] for row in actual}) == len(set(rows)) and max(slice_sizes) < 200


def test_cli_confirm_reports_every_family(spark, odd_dir, tmp_path, caplog):
    config = Config(
        "s", "p", Dataset(spark, odd_dir).store_enriched(), "parquet", str(tmp_path)
    )
    main(["confirm", write_config(tmp_path, config)])
    findings_by_family = brute_force.run_reference_query(
        "confirmed_findings_job", odd_dir
    ).groupby("family")
    expected = findings_by_family.agg(
        {"tests": "max", "significant": "sum", "confirmed": "sum"}
    ).itertuples()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/findings/families").collect(), expected
    )
    assert caplog.text.count(" confirmed") == 3


# Textbook 0.95 quantiles of the studentized range, by group count and degrees of freedom.
@pytest.mark.parametrize(
    ("groups", "df", "expected"),
    [
        (3, 1, 26.976),
        (3, 10, 3.877),
        (5, 20, 4.232),
        (10, 120, 4.560),
        (100, 10**12, 6.085),
    ],
)
def test_studentized_range_quantile_matches_published_tables(groups, df, expected):
    assert studentized_range_quantile(0.95, groups, df) == pytest.approx(
        expected, abs=6e-4
    )


def test_two_group_studentized_range_matches_scaled_t_quantile():
    t_quantiles = {
        1: math.tan(0.475 * math.pi),
        2: 0.95 / math.sqrt(0.04875),
        10**14: 1.959963984540054,
    }
    for dof, t in t_quantiles.items():
        assert studentized_range_quantile(0.95, 2, dof) == pytest.approx(
            t * math.sqrt(2), rel=1e-9
        )


def test_tukey_kramer_margin_is_null_for_zero_variance_groups(spark):
    rows = [
        (0, "a", 1),
        (0, "a", 1),
        (0, "b", 9),
        (0, "c", None),
        (0, None, 3),
        (0, None, 4),
    ]
    records_df = spark.createDataFrame(rows, "id int, level string, x int")
    moments_df = compute_moments(records_df, ["id", "level"], "x")
    assert run_tukey_kramer(moments_df, ["id"]).collect() == [
        (0, "a", "b", 2, 1, -8, None, False)
    ]
