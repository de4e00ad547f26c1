"""Test ANOVA, correlation, trend lines and quartiles against known values."""

import numpy as np
import pytest

from menumood.operators import comparison, correlation, quantiles
from menumood.operators.cleaning import clean_sales
from menumood.plans import correlation as queries
from tests import brute_force
from tests.samples import day, make_sale


@pytest.fixture
def anova(spark):
    def run_anova(groups):
        rows = [
            (level, float(value))
            for level, values in groups.items()
            for value in values
        ]
        df = spark.createDataFrame(rows, "level string, x double")
        return comparison.one_way_anova(
            comparison.compute_moments(df, ["level"], "x"), (), "level"
        ).first()

    return run_anova


@pytest.fixture
def daily(spark):
    def build_daily_df(sentiments, values):
        rows = [
            (day(i), float(x), y, float(y))
            for i, (x, y) in enumerate(zip(sentiments, values))
        ]
        schema = "date date, sentiment double, quantity_sold bigint, sales double"
        return spark.createDataFrame(rows, schema)

    return build_daily_df


@pytest.mark.parametrize("offset", [0, 1e9])
def test_anova_of_three_small_groups(anova, offset):
    groups = {"a": [1, 2, 3], "b": [2, 3, 4], "c": [6, 7, 8], None: [99]}
    result = anova({level: np.add(values, offset) for level, values in groups.items()})
    assert tuple(result) == pytest.approx((3, 9, 21, 1 / 512, True, "c"))


@pytest.mark.parametrize(
    "groups", [{"a": [1, 2]}, {"a": [0.1] * 7, "b": [0.3] * 11}, {}]
)
def test_anova_requires_two_groups_and_within_group_variance(anova, groups):
    assert anova(groups)[2:] == (None, None, False, None)


def test_f_statistic_is_zero_for_equal_means(anova):
    assert anova({"a": [0.1, 0.3], "b": [0.0, 0.2, 0.4]})[2:4] == (0, 1)


def test_unit_stats_round_half_to_even(table):
    rows = [
        make_sale(quantity=int(i == 0), restaurant_type="deviation") for i in range(64)
    ]
    rows += [
        make_sale(price="0.005", quantity=int(i < 3), restaurant_type="mean")
        for i in range(8)
    ]
    stats_df = comparison.compute_type_unit_stats(
        clean_sales(table("menu_sales", rows))
    )
    stddev_row, mean_row = sorted(stats_df.collect())
    assert (stddev_row.std_units, mean_row.mean_units, str(mean_row.sales)) == (
        0.12,
        0.38,
        "0.02",
    )


def test_correlation_and_trend_line_of_four_days(daily):
    daily_df = daily([1, 2, 3, 4], [2, 1, 4, 3])
    units, revenue = sorted(correlation.run_sentiment_tests(daily_df).collect())
    assert units[1:] == pytest.approx(
        (4, 0.6, 0.4, "strong", "positive", False, False, 0.6, 1)
    )
    assert revenue.matters
    assert correlation.fit_trend_lines(daily_df).first()[1:] == pytest.approx(
        (4, 0.6, 1, 0.36)
    )


@pytest.mark.parametrize(
    ("sentiments", "values"),
    [
        ([0, 0, 0], [1, 2, 4]),
        ([0.1, 0.3 / 3, 0.1], [1, 2, 4]),
        ([1, 2, 3], [5, 5, 5]),
        ([1], [1]),
    ],
)
def test_correlation_is_null_for_constant_series(daily, sentiments, values):
    result = correlation.run_sentiment_tests(daily(sentiments, values)).first()
    assert result[2:] == (None, None, None, None, False, False, None, None)
    assert correlation.compute_trend_band(daily(sentiments, values)).first()[-3:] == (
        None,
        None,
        None,
    )


def test_box_plot_of_five_values(spark):
    df = spark.createDataFrame(
        [("a", x) for x in [1, 2, 3, 4, 100, None]], "k string, x bigint"
    )
    box_stats_df = quantiles.compute_box_stats(
        quantiles.value_counts(df, ["k"], "x"), ["k"]
    )
    assert box_stats_df.collect() == [("a", 5, 2, 3, 4, 1, 4, 1)]
    assert quantiles.find_outliers(df, ["k"], "x").collect() == [("a", 100, "high", 7)]


def test_describe_interpolates_quartiles_and_keeps_all_null_columns(spark):
    rows = [(x, None, "text") for x in [1, 2, 3, 4]]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    a_stats, b_stats = sorted(quantiles.describe(df).collect())
    assert tuple(a_stats) == pytest.approx(
        ("a", 4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4)
    )
    assert b_stats == ("b", 0, *[None] * 7)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_bootstrap_band_approximates_reference_with_more_resamples(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    band_pdf = (
        queries.bootstrap_trend_band(spark, data_dir).toPandas().sort_values("point")
    )
    daily_pdf = brute_force.run_reference_sql("FROM {{daily}} ORDER BY date", data_dir)
    x = daily_pdf.sentiment.to_numpy()
    grid = np.linspace(x.min(), x.max(), 100)
    resample_indices = np.random.default_rng(0).integers(len(x), size=(8000, len(x)))
    for measure in ("quantity_sold", "sales"):
        y, measure_pdf = (
            daily_pdf[measure].to_numpy(float),
            band_pdf[band_pdf.measure == measure],
        )
        predictions = [
            np.polyval(np.polyfit(x[idx], y[idx], 1), grid) for idx in resample_indices
        ]
        low, high = np.percentile(predictions, [2.5, 97.5], axis=0)
        assert measure_pdf.sentiment.to_numpy() == pytest.approx(grid)
        assert measure_pdf.fitted.to_numpy() == pytest.approx(
            np.polyval(np.polyfit(x, y, 1), grid)
        )
        assert (abs(measure_pdf.band_low - low) < 0.15 * (high - low)).all()
        assert (abs(measure_pdf.band_high - high) < 0.15 * (high - low)).all()


def test_bootstrap_band_is_deterministic_and_requires_thirty_days(daily):
    daily_df = daily(np.sin(np.arange(30)), [i * i % 17 for i in range(30)])
    first_result = sorted(correlation.compute_bootstrap_band(daily_df).collect())
    assert len(first_result) == 200
    assert first_result == sorted(
        correlation.compute_bootstrap_band(daily_df.repartition(3)).collect()
    )
    assert correlation.compute_bootstrap_band(daily_df.limit(29)).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_robust_regression_minimizes_huber_loss(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    fits = {
        row[0]: row for row in queries.robust_sentiment_trend(spark, data_dir).collect()
    }
    daily_pdf = brute_force.run_reference_sql(
        """SELECT restaurant_id, any_value(sentiment) AS x, coalesce(sum(sales), 0)::DOUBLE AS y
        FROM {{enriched}} WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, date""",
        data_dir,
    )
    for restaurant_id, group_pdf in daily_pdf.groupby("restaurant_id"):
        x = group_pdf.x.to_numpy()
        y = group_pdf.y.to_numpy()
        if len(x) < 30 or np.ptp(x) == 0 or np.ptp(y) == 0:
            assert restaurant_id not in fits
            continue
        fit = fits[restaurant_id]
        ols = np.polyfit(x, y, 1)
        c = 1.345 * np.sqrt(((y - np.polyval(ols, x)) ** 2).sum() / (len(x) - 2))
        residuals = y - fit.intercept - fit.slope * x
        loss = np.where(
            abs(residuals) <= c, residuals**2 / 2, c * (abs(residuals) - c / 2)
        ).sum()
        assert fit[1:5] == pytest.approx((len(x), ols[0], c, loss))
        # The loss is convex, so a zero gradient implies a global minimum.
        influence = np.clip(residuals, -c, c) / c
        assert (influence.mean(), (influence * x).mean()) == pytest.approx(
            (0, 0), abs=1e-6
        )
