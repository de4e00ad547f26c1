"""Daily series, forecasts and backtests, checked against a dense-matrix Gaussian reference."""

import datetime

import numpy as np
import pytest
from menumood.operators import backtest, series
from menumood.operators.enrichment import compute_daily_totals
from menumood.plans import analysis, forecasting
from menumood.plans.dataset import Dataset
from tests import brute_force
from tests.brute_force import (
    approx_to_scale,
    get_arma_coefficients,
    load_daily_series,
    compute_expected_forecast,
)
from tests.samples import day
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def expected_status(values):
    return (
        "too_short"
        if len(values) < 30
        else "constant" if np.ptp(values) == 0 else "fitted"
    )


def compute_error_metrics(actual, predicted):
    errors = actual - predicted
    relative_errors = np.abs(errors[actual != 0] / actual[actual != 0])
    return (
        np.abs(errors).mean(),
        np.sqrt((errors**2).mean()),
        100 * relative_errors.mean(),
    )


def split(history):
    values = history.to_numpy()
    return np.split(values, [len(values) * 9 // 10])


def get_next_week_dates(date):
    return [date + datetime.timedelta(days=step) for step in range(1, 8)]


def test_forward_fills_gaps_and_backfills_leading_nulls(spark):
    rows = [
        (day(0), None),
        (day(1), 5.0),
        (day(2), float("inf")),
        (day(4), 8.0),
        (day(5), np.nan),
    ]
    daily_df = spark.createDataFrame(rows, "date date, sales double")
    filled = sorted(series.forward_fill_daily(daily_df, (), ["sales"]).collect())
    assert [row.sales for row in filled] == [5, 5, 5, 5, 8, 8]


@pytest.mark.parametrize(
    ("days", "training"), [(1, 0), (10, 9), (366, 329), (367, 330)]
)
def test_training_split_is_ninety_percent_of_days(spark, days, training):
    daily_df = spark.createDataFrame(
        list({(day(0), 1), (day(days - 1), 1)}), "date date, sales int"
    )
    packed = series.pack_series(daily_df, (), "sales").first()
    assert (packed.n, packed.train_days) == (days, training)


def test_random_walk_holdout_errors_match_baseline(spark, small_dir):
    keys = ["restaurant_id"]
    dataset = Dataset(spark, small_dir)
    models_df = backtest.fit_training_models(
        dataset.series("quantity_sold", keys), keys, (0, 1, 0)
    )
    fitted_df = models_df.filter("status = 'fitted'")
    random_walk_df = backtest.compute_holdout_errors(fitted_df, keys, (0, 1, 0)).drop(
        "status"
    )
    baseline_df = backtest.compute_baseline_errors(
        compute_daily_totals(dataset.sales(), keys), keys
    )
    expected = {
        row.restaurant_id: row
        for row in baseline_df.select(random_walk_df.columns).collect()
    }
    actual = random_walk_df.collect()
    assert len(actual) > 10
    assert_same_rows(actual, [expected[row.restaurant_id] for row in actual])


def test_total_revenue_model_and_forecast(spark, data_dir, caplog):
    history = load_daily_series(data_dir, "0", "sales")[0]
    values = history.to_numpy()
    model = forecasting.revenue_model(spark, data_dir).first()
    ar, ma = get_arma_coefficients(model)
    brute_force.assert_local_optimum(values, ar, ma)
    loglik, sigma2 = brute_force.compute_arma_likelihood(np.diff(values), ar, ma)
    fit_stats = (
        sigma2,
        loglik,
        16 - 2 * loglik,
        8 * np.log(len(values) - 1) - 2 * loglik,
    )
    assert model[:2] == (len(values), "fitted") and model[-4:] == pytest.approx(
        fit_stats
    )

    with caplog.at_level("INFO", "menumood"):
        rows = sorted(forecasting.revenue_forecast(spark, data_dir).collect())
    assert "Forecast revenue: mean" in caplog.text
    assert_same_rows(
        rows[:30], [(d, "history", None, v, None) for d, v in history[-30:].items()]
    )
    forecast_steps = list(enumerate(get_next_week_dates(history.index[-1]), 1))
    assert [row[:4] for row in rows[30:]] == [
        (d, "forecast", step, None) for step, d in forecast_steps
    ]
    expected = compute_expected_forecast(values, ar, ma, 7)
    assert [row.forecast for row in rows[30:]] == approx_to_scale(expected, values)

    display_rows = sorted(forecasting.revenue_forecast_table(spark, data_dir).collect())
    assert [row[3:] for row in display_rows] == [
        (str(r.date), f"${r.forecast:,.2f}") for r in rows[30:]
    ]


def test_horizon_must_be_between_one_and_thirty_days(spark, odd_dir):
    last_date = load_daily_series(odd_dir, "0", "quantity_sold")[0].index[-1]
    forecast_rows = sorted(forecasting.units_forecast(spark, odd_dir, 30).collect())
    assert [(row.date - last_date).days for row in forecast_rows] == list(range(1, 31))
    assert forecasting.units_forecast(spark, odd_dir, 1).collect() == forecast_rows[:1]
    for horizon in (0, 31):
        with pytest.raises(ValueError, match="horizon"):
            forecasting.revenue_forecast(spark, odd_dir, horizon)


def test_sentiment_coefficient_is_estimated_jointly_with_arma_terms(spark, data_dir):
    history = load_daily_series(data_dir, "0", "quantity_sold")[0]
    sentiment = (
        brute_force.run_reference_sql("FROM {{social}}", data_dir)
        .set_index("date")
        .sentiment
    )
    train, test = split(history)
    exog_train, exog_test = split(sentiment.reindex(history.index, fill_value=0))
    rows = sorted(forecasting.sentiment_aided_backtest(spark, data_dir).collect())
    beta, (ar, ma) = rows[0].beta, get_arma_coefficients(rows[0])
    brute_force.assert_local_optimum(train - beta * exog_train, ar, ma)
    logliks = [
        brute_force.compute_arma_likelihood(
            np.diff(train - scale * beta * exog_train), ar, ma
        )[0]
        for scale in (1, 0.95, 1.05)
    ]
    assert logliks[0] == max(logliks)
    predicted = beta * exog_test + compute_expected_forecast(
        train - beta * exog_train, ar, ma, len(test)
    )
    assert [row.actual for row in rows] == list(test)
    assert [row.sentiment for row in rows] == pytest.approx(exog_test)
    assert [row.predicted for row in rows] == approx_to_scale(predicted, train)


def test_per_restaurant_revenue_models_and_forecasts(spark, odd_dir):
    models = collect_by_key(forecasting.restaurant_revenue_models(spark, odd_dir))
    forecasts = sorted(
        forecasting.restaurant_revenue_forecast(spark, odd_dir).collect()
    )
    histories = load_daily_series(odd_dir, "restaurant_id", "sales")
    assert models.keys() == histories.keys()
    assert {model.status for model in models.values()} == {
        "fitted",
        "constant",
        "too_short",
    }
    for restaurant_id, history in histories.items():
        values, model = history.to_numpy(), models[restaurant_id]
        forecast_rows = [row for row in forecasts if row.restaurant_id == restaurant_id]
        assert (model.n, model.status) == (len(values), expected_status(values))
        assert [row[2:4] for row in forecast_rows] == [
            (d, model.status) for d in get_next_week_dates(history.index[-1])
        ]
        if model.status != "fitted":
            assert {*model[3:], *(row.forecast for row in forecast_rows)} == {None}
            continue
        ar, ma = get_arma_coefficients(model)
        brute_force.assert_local_optimum(values, ar, ma)
        expected = compute_expected_forecast(values, ar, ma, 7)
        assert [row.forecast for row in forecast_rows] == approx_to_scale(
            expected, values
        )


def test_backtest_uses_per_restaurant_holdout(spark, data_dir):
    rows = collect_by_key(forecasting.restaurant_backtest_errors(spark, data_dir))
    histories = load_daily_series(data_dir, "restaurant_id", "quantity_sold")
    assert rows.keys() == histories.keys()
    at_optimum = []
    for restaurant_id, history in histories.items():
        (train, test), row = split(history), rows[restaurant_id]
        assert row[1:5] == (
            len(train),
            len(test),
            (test == 0).sum(),
            expected_status(train),
        )
        if row.status == "fitted":
            predicted = compute_expected_forecast(
                train, *get_arma_coefficients(row), len(test)
            )
            assert row[-3:] == pytest.approx(
                compute_error_metrics(test, predicted), rel=1e-5
            )
            at_optimum.append(
                brute_force.is_local_optimum(train, *get_arma_coefficients(row))
            )
        else:
            assert set(row[5:]) == {None}
    assert np.mean(at_optimum) >= 0.9


def test_item_outlook_compares_weekly_forecast_with_observed_mean(spark, odd_dir):
    rows = collect_by_key(forecasting.item_demand_outlook(spark, odd_dir))
    histories = load_daily_series(odd_dir, "menu_item_name", "quantity_sold")
    observed = brute_force.run_reference_sql(
        """SELECT menu_item_name, coalesce(sum(quantity_sold), 0) / count(DISTINCT date) AS units
        FROM {{sales}} GROUP BY menu_item_name""",
        odd_dir,
    ).set_index("menu_item_name")
    assert rows.keys() == histories.keys()
    at_optimum = []
    for item, history in histories.items():
        values, row = history.to_numpy(), rows[item]
        assert row[1:4] == pytest.approx(
            (len(values), observed.units[item], expected_status(values))
        )
        if row.status == "fitted":
            predicted = compute_expected_forecast(
                values, *get_arma_coefficients(row), 7
            )
            assert row[-4:-1] == approx_to_scale(
                (predicted.mean(), predicted.max(), predicted.min()), values
            )
            assert row.trend == (
                "up" if predicted.mean() > row.observed_mean else "down"
            )
            at_optimum.append(
                brute_force.is_local_optimum(values, *get_arma_coefficients(row))
            )
        else:
            assert set(row[4:]) == {None}
    assert np.mean(at_optimum) >= 0.9


def test_rolling_origin_backtest_has_no_lookahead(spark, odd_dir):
    rows = {
        row[:2]: row
        for row in forecasting.rolling_revenue_backtest(spark, odd_dir).collect()
    }
    assert rows
    at_optimum = []
    for restaurant_type, history in load_daily_series(
        odd_dir, "restaurant_type", "sales"
    ).items():
        for n in range(len(history) - 56, len(history), 7):
            train = history.to_numpy()[: max(n, 0)]
            test = history.to_numpy()[n : n + 7]
            if expected_status(train) == "fitted":
                row = rows.pop((restaurant_type, history.index[n - 1]))
                predicted = compute_expected_forecast(
                    train, *get_arma_coefficients(row), 7
                )
                expected = (
                    n,
                    test.sum(),
                    predicted.sum(),
                    np.abs(test - predicted).mean(),
                )
                assert (*row[2:4], *row[-2:]) == approx_to_scale(expected, 10 * train)
                at_optimum.append(
                    brute_force.is_local_optimum(train, *get_arma_coefficients(row))
                )
    assert not rows and np.mean(at_optimum) >= 0.9


def test_empty_sales_return_empty_or_null_results(spark, empty_dir):
    assert forecasting.revenue_model(spark, empty_dir).collect() == [
        (0, "too_short", *[None] * 11)
    ]
    assert forecasting.revenue_forecast(spark, empty_dir).isEmpty()
    assert forecasting.units_backtest(spark, empty_dir).isEmpty()
    assert forecasting.sentiment_aided_backtest(spark, empty_dir).isEmpty()
    report = analysis.analysis_job(spark, empty_dir).collect()
    assert [row[2:] for row in report] == [(None, None, None)] * 6
    assert analysis.analysis_verdicts(spark, empty_dir).collect() == [
        (*[False] * 3, *[None] * 4)
    ]
