"""Check that an operator grouped by key matches the same operator run on one key's rows."""

import pytest

from menumood.operators import (
    comparison,
    correlation,
    forecast,
    performance,
    seasonality,
)
from menumood.operators.enrichment import compute_daily_metrics
from menumood.operators.series import pack_series
from menumood.plans.dataset import Dataset
from menumood.workspace import checkpoint
from tests.support import assert_same_rows


def meal_shares(rows, keys):
    return performance.compute_revenue_shares(rows, "meal_type", keys)


def type_sentiment(rows, keys):
    return performance.compute_type_sentiment(
        compute_daily_metrics(rows, [*keys, "restaurant_type"]), keys
    )


def factor_stats(rows, keys):
    return comparison.compute_factor_stats(
        comparison.compute_revenue_moments(rows, keys), keys
    )


def trend_band(rows, keys):
    return correlation.compute_trend_band(compute_daily_metrics(rows, keys), keys)


def bootstrap_band(rows, keys):
    return correlation.compute_bootstrap_band(
        compute_daily_metrics(rows, keys), keys, resamples=50, points=5
    )


def revenue_forecast(rows, keys):
    models_df = forecast.fit_forecast_models(
        pack_series(compute_daily_metrics(rows, keys), keys, "sales"), keys
    )
    return forecast.combine_history_and_forecast(models_df, "sales", keys)


@pytest.fixture(scope="module")
def enriched(spark, odd_dir):
    return checkpoint(Dataset(spark, odd_dir).enriched())


@pytest.mark.parametrize(
    "operator",
    [
        performance.kpis,
        performance.type_revenue_extremes,
        performance.promotion_impact,
        seasonality.weekday_revenue,
        seasonality.best_weekday_type,
        seasonality.monthly_revenue,
        meal_shares,
        type_sentiment,
        factor_stats,
        trend_band,
        bootstrap_band,
        revenue_forecast,
    ],
)
def test_grouped_result_matches_single_restaurant_result(enriched, operator):
    grouped_rows = operator(enriched, ["restaurant_id"]).collect()
    expected = operator(enriched.filter("restaurant_id = 7"), ()).collect()
    assert expected
    assert_same_rows(
        [row[1:] for row in grouped_rows if row.restaurant_id == 7], expected
    )
