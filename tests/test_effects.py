"""Adjusted effects, checked against dense least squares with dummy-encoded fixed effects."""

import numpy as np
import pandas as pd
import pytest

from menumood.operators.effects import estimate_adjusted_effects
from menumood.plans.correlation import adjusted_sales_effects
from tests import brute_force
from tests.samples import day


def reference_coefficients(pdf: pd.DataFrame) -> list[float]:
    groups = pdf[["restaurant_id", "menu_item_name"]].assign(
        month=[d.month for d in pdf.date]
    )
    design = np.hstack(
        [pdf[["sentiment", "has_promotion"]], pd.get_dummies(groups.astype(str))]
    )
    units = pdf.quantity_sold.to_numpy(float)
    return list(np.linalg.lstsq(design.astype(float), units, rcond=1e-10)[0][:2])


def collect_coefficients(spark, pdf: pd.DataFrame) -> list[float | None]:
    return [
        row.coefficient
        for row in estimate_adjusted_effects(spark.createDataFrame(pdf)).collect()
    ]


@pytest.fixture
def chain() -> pd.DataFrame:
    """Return sales where each restaurant shares one item with the next, plus an isolated one."""
    rng = np.random.default_rng(3)
    restaurant_ids = rng.choice([0, 1, 2, 3, 4, 5, 50], 400)
    return pd.DataFrame(
        {
            "date": [day(int(offset)) for offset in rng.integers(100, size=400)],
            "restaurant_id": restaurant_ids,
            "menu_item_name": (restaurant_ids + rng.integers(2, size=400)).astype(str),
            "sentiment": rng.normal(size=400) + restaurant_ids % 3,
            "has_promotion": rng.integers(2, size=400),
            "quantity_sold": rng.integers(20, size=400) + 10**6 * (restaurant_ids == 2),
        }
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_coefficients_match_dense_least_squares(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = brute_force.run_reference_sql(
        """FROM {{enriched}} WHERE restaurant_id IS NOT NULL AND menu_item_name IS NOT NULL
        AND quantity_sold IS NOT NULL AND has_promotion IN (0, 1)""",
        data_dir,
    )
    result = adjusted_sales_effects(spark, data_dir).collect()
    assert [row[:2] for row in result] == [
        ("sentiment", len(pdf)),
        ("has_promotion", len(pdf)),
    ]
    assert [row.coefficient for row in result] == pytest.approx(
        reference_coefficients(pdf), rel=1e-7
    )


def test_coefficients_match_reference_for_sparsely_connected_restaurants(spark, chain):
    assert collect_coefficients(spark, chain) == pytest.approx(
        reference_coefficients(chain), rel=1e-6
    )


def test_coefficient_is_null_when_collinear_with_fixed_effects(spark, chain):
    chain["has_promotion"] = chain.menu_item_name.astype(int) % 2
    sentiment, promotion = collect_coefficients(spark, chain)
    assert promotion is None
    assert sentiment == pytest.approx(reference_coefficients(chain)[0], rel=1e-6)


def test_sentiment_coefficient_is_null_when_collinear_with_month(spark, chain):
    chain["sentiment"] = [date.month / 10 for date in chain.date]
    pdf = chain[chain.restaurant_id == 1]
    assert collect_coefficients(spark, pdf) == [
        None,
        pytest.approx(reference_coefficients(pdf)[1]),
    ]


def test_empty_input_returns_null_coefficients(spark, empty_dir):
    result = adjusted_sales_effects(spark, empty_dir).collect()
    assert result == [("sentiment", 0, None), ("has_promotion", 0, None)]
