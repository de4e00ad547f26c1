"""Correlation tests, trend lines and confidence bands for daily sales against daily sentiment.

The input has one row per key and day, with ``sentiment`` and the measures. The size of each series
is therefore bounded by the number of days, regardless of the underlying record count.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions import huber, labels
from menumood.functions.distributions import correlation_p_value, flush_to_zero
from menumood.functions.numbers import has_variation
from menumood.operators.enrichment import join_daily_sentiment
from menumood.operators.grouping import Keys, with_rank, aggregate_by
from menumood.schemas import MEASURES
from menumood.workspace import get_shuffle_partitions

# Serialize the huber module with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(huber)

# Half-width of a 95% confidence band, in standard errors.
Z_CRITICAL_95 = 1.96
# The Huber loss is linear for residuals beyond this many standard errors.
HUBER_TUNING = 1.345
# Bootstrap and robust fits are unreliable for shorter series.
MIN_DAYS = 30


def _fit_linear_regressions(
    daily: DataFrame, keys: Keys, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the correlation and least-squares fit on sentiment per key and ``measure``.

    Both are null if either series is constant. ``days`` holds the series in date order, and
    Spark prunes it from the aggregation unless it is used.
    """
    x_variance = "var_pop(sentiment)"
    regression_exprs = []
    for position, measure in enumerate(measures):
        y = f"double({measure})"
        both_vary = " AND ".join(
            has_variation(f"min({v})", f"max({v})") for v in ("sentiment", y)
        )
        covariance = f"IF({both_vary}, covar_pop(sentiment, {y}), NULL)"
        regression_exprs.append(
            f"""struct('{measure}' AS measure, {position} AS position, avg({y}) AS y_mean,
                var_pop({y}) AS y_variance, try_divide({covariance}, {x_variance}) AS slope)"""
        )
    y_values = ", ".join(f"double({measure})" for measure in measures)
    series = aggregate_by(
        daily,
        keys,
        "count(sentiment) AS n",
        "avg(sentiment) AS x_mean",
        f"{x_variance} AS x_variance",
        f"sort_array(collect_list(struct(date, sentiment, array({y_values}) AS y))) AS days",
        f"array({', '.join(regression_exprs)}) AS lines",
    )
    return series.selectExpr("* EXCEPT (lines)", "inline_outer(lines)").selectExpr(
        "*",
        "y_mean - slope * x_mean AS intercept",
        "slope * sqrt(try_divide(x_variance, y_variance)) AS raw_r",
        """IF(n > 2 AND slope IS NOT NULL,
            sqrt(greatest(0, y_variance - slope * slope * x_variance) * n / (n - 2)),
            NULL) AS residual_std""",
    )


def run_sentiment_tests(daily: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute Pearson's ``r``, its p-value and labels, and the trend line per key and measure.

    For units, ``matters`` is true when the correlation is at least moderate and significant; for
    revenue, when it is at least strong.
    """
    moderate = labels.STRENGTH_THRESHOLDS["moderate"]
    strong = labels.STRENGTH_THRESHOLDS["strong"]
    is_significant = labels.is_significant("tail")
    matters_expr = f"IF(measure = 'sales', abs(r) > {strong}, abs(r) > {moderate} AND {is_significant})"
    r_expr = "round(sign(raw_r) * least(1, abs(raw_r)), 12) AS r"
    return (
        _fit_linear_regressions(daily, keys)
        .selectExpr(*keys, "measure", "n", "slope", "intercept", r_expr)
        .selectExpr("*", f"{correlation_p_value('r', 'n')} AS tail")
        .selectExpr(
            *keys,
            "measure",
            "n",
            "r",
            f"{flush_to_zero('tail')} AS p_value",
            f"{labels.correlation_strength('r')} AS strength",
            f"{labels.correlation_direction('r')} AS direction",
            f"{is_significant} AS significant",
            f"coalesce({matters_expr}, false) AS matters",
            "slope",
            "intercept",
        )
    )


def summarize_sentiment_tests(test_results: DataFrame, keys: Keys = ()) -> DataFrame:
    """Pivot the revenue and units results of ``run_sentiment_tests`` into one row per key.

    ``related`` is the ``matters`` flag for units; the labels, ``matters`` and the trend line refer
    to revenue.
    """

    def pivot_expr(measure: str, column: str, alias: str) -> str:
        return f"max({column}) FILTER (WHERE measure = '{measure}') AS {alias}"

    revenue_cols = ("strength", "direction", "matters", "slope", "intercept")
    return aggregate_by(
        test_results,
        keys,
        "max(n) AS n",
        pivot_expr("sales", "r", "r_sales"),
        pivot_expr("sales", "p_value", "p_sales"),
        pivot_expr("quantity_sold", "r", "r_units"),
        pivot_expr("quantity_sold", "p_value", "p_units"),
        pivot_expr("quantity_sold", "matters", "related"),
        *(pivot_expr("sales", name, name) for name in revenue_cols),
    )


def compute_lagged_correlations(
    daily: DataFrame, social: DataFrame, max_lag: int = 14
) -> DataFrame:
    """Correlate each day's sales with the sentiment from 0 to ``max_lag`` days earlier."""
    shifted = daily.selectExpr(
        "*", f"explode(sequence(0, {max_lag:d})) AS lag_days"
    ).withColumn("date", F.expr("date_sub(date, lag_days)"))
    all_lags = daily.sparkSession.range(0, max_lag + 1, 1, 1).selectExpr(
        "int(id) AS lag_days"
    )
    pairs = join_daily_sentiment(shifted, social).unionByName(
        all_lags, allowMissingColumns=True
    )
    test_results = run_sentiment_tests(pairs, ["lag_days"])
    return with_rank(
        test_results, ["measure"], "abs(r) DESC NULLS LAST, lag_days"
    ).selectExpr(
        "measure",
        "lag_days",
        "n",
        "r",
        "p_value",
        "rank = 1 AND r IS NOT NULL AS strongest",
    )


def fit_trend_lines(daily: DataFrame, keys: Keys = ()) -> DataFrame:
    """Fit a least-squares line of each measure on sentiment, weighting all days equally."""
    return _fit_linear_regressions(daily, keys).selectExpr(
        *keys,
        "measure",
        "n",
        "slope",
        "intercept",
        "IF(abs(raw_r) > 1, 1, raw_r * raw_r) AS r2",
    )


def compute_trend_band(daily: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute each day's fitted value and the trend line's large-sample 95% confidence band."""
    fitted = "y_mean + slope * (sentiment - x_mean)"
    leverage = "(1 + try_divide(pow(sentiment - x_mean, 2), x_variance)) / n"
    margin = f"{Z_CRITICAL_95} * residual_std * sqrt({leverage})"
    return (
        _fit_linear_regressions(daily, keys)
        .selectExpr("* EXCEPT (days)", "inline(days)")
        .selectExpr(
            *keys,
            "measure",
            "date",
            "sentiment",
            "y[position] AS actual",
            f"{fitted} AS fitted",
            f"{fitted} - {margin} AS band_low",
            f"{fitted} + {margin} AS band_high",
        )
    )


def compute_bootstrap_band(
    daily: DataFrame,
    keys: Keys = (),
    resamples: int = 1000,
    points: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence band for the trend line at evenly spaced sentiment values.

    Days are sampled by hashing the seed, resample and draw index, so reruns and task retries are
    deterministic. Resample 0 is the original series and gives the fitted line. Each task generates
    its own shard of the resamples.
    """
    series_keys = [*keys, "measure"]
    num_partitions = get_shuffle_partitions(daily.sparkSession)
    num_shards = min(4 * num_partitions, resamples + 1)
    sampled_day = f"days[int(IF(resample = 0, draw, pmod(xxhash64({seed:d}, resample, draw), n)))]"
    samples = (
        _fit_linear_regressions(daily, keys)
        .where(f"n >= {MIN_DAYS} AND slope IS NOT NULL")
        .selectExpr(
            *series_keys,
            "n",
            "array_min(days.sentiment) AS low",
            "array_max(days.sentiment) AS high",
            "transform(days, day -> struct(day.sentiment AS x, day.y[position] AS y)) AS days",
        )
        .selectExpr("*", f"explode(sequence(0, {num_shards - 1})) AS share")
        .repartition(num_partitions, *series_keys, "share")
        .selectExpr(
            "*", f"explode(sequence(share, {resamples:d}, {num_shards})) AS resample"
        )
        .selectExpr("*", "explode(sequence(0, n - 1)) AS draw")
        .selectExpr(*series_keys, "low", "high", "resample", f"{sampled_day} AS day")
    )
    bootstrap_fits = aggregate_by(
        samples,
        [*series_keys, "low", "high", "resample"],
        "try_divide(covar_pop(day.x, day.y), var_pop(day.x)) AS slope",
        "avg(day.x) AS x_mean",
        "avg(day.y) AS y_mean",
        f"{has_variation('min(day.x)', 'max(day.x)')} AS usable",
    )
    fitted = "y_mean + slope * (sentiment - x_mean)"
    grid = (
        bootstrap_fits.where("usable")
        .selectExpr("*", f"explode(sequence(1, {points:d})) AS point")
        .selectExpr(
            "*", f"low + (high - low) * (point - 1) / {points - 1} AS sentiment"
        )
    )
    bounds = f"percentile(IF(resample > 0, {fitted}, NULL), array(0.025, 0.975))"
    return aggregate_by(
        grid,
        [*series_keys, "point", "sentiment"],
        f"max({fitted}) FILTER (WHERE resample = 0) AS fitted",
        f"{bounds}[0] AS band_low",
        f"{bounds}[1] AS band_high",
    )


def fit_robust_trend(
    daily: DataFrame, keys: Keys = (), measure: str = "sales"
) -> DataFrame:
    """Fit a Huber regression of ``measure`` on sentiment, robust to outliers such as bulk orders.

    Short or constant series yield no row. ``converged`` is false if the iteration limit was hit.
    """

    @F.pandas_udf("loss double, slope double, intercept double, converged boolean")
    def fit_huber(xs: pd.Series, ys: pd.Series, thresholds: pd.Series) -> pd.DataFrame:
        fits = list(map(huber.fit, xs, ys, thresholds))
        return pd.DataFrame(fits, columns=["loss", "slope", "intercept", "converged"])

    series = (
        _fit_linear_regressions(daily, keys, [measure])
        .where(f"n >= {MIN_DAYS} AND slope IS NOT NULL")
        .selectExpr(
            *keys,
            "n",
            "slope AS ols_slope",
            f"{HUBER_TUNING} * residual_std AS threshold",
            "days.sentiment AS x",
            "flatten(days.y) AS y",
        )
    )
    return series.withColumn("line", fit_huber("x", "y", "threshold")).selectExpr(
        *keys, "n", "ols_slope", "threshold", "line.*"
    )
