"""Forecast backtesting: evaluate models on holdout days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.numbers import total, has_variation
from menumood.functions.sql import over
from menumood.operators.enrichment import join_daily_sentiment
from menumood.operators.forecast import (
    DEFAULT_HORIZON,
    DEFAULT_ORDER,
    MIN_DAYS,
    ArimaOrder,
    get_coefficient_columns,
    fit_models,
)
from menumood.operators.grouping import Keys, aggregate_by
from menumood.operators.series import pack_series, forward_fill_daily, stretches


def error_metric_exprs(weight: str = "1") -> list[str]:
    """Build error aggregates of ``predicted`` vs. ``actual``, counting each row as ``weight`` days.

    Percentage error is undefined where the actual value is 0, so ``mape`` skips those days and
    ``zero_days`` counts them.
    """
    error = "(double(actual) - predicted)"
    relative_error_sum = f"sum({weight} * abs(try_divide({error}, actual)))"
    return [
        f"sum({weight} * abs({error})) / sum({weight}) AS mae",
        f"sqrt(sum({weight} * {error} * {error}) / sum({weight})) AS rmse",
        f"100 * {relative_error_sum} / sum(IF(actual != 0, {weight}, NULL)) AS mape",
        f"{total(f'IF(actual = 0, {weight}, 0)')} AS zero_days",
    ]


def fit_training_models(
    series: DataFrame, keys: Keys = (), order: ArimaOrder = DEFAULT_ORDER
) -> DataFrame:
    """Fit each packed series on its training days and forecast all test days (at least a week)."""
    horizon = f"greatest(n - train_days, {DEFAULT_HORIZON})"
    return fit_models(series, keys, "train_days", horizon, order)


def _explode_holdout(models: DataFrame, horizon: str = "n - train_days") -> DataFrame:
    """Explode models into ``actual`` and ``predicted`` for ``horizon`` days after the origin."""
    holdout_expr = f"""transform(slice(values, int(train_days) + 1, int({horizon})), (actual, i) ->
        struct(date_add(origin, i + 1) AS date, i + 1 AS step, actual, forecast[i] AS predicted))"""
    return models.selectExpr("* EXCEPT (values, forecast)", f"inline({holdout_expr})")


def get_holdout_predictions(models: DataFrame) -> DataFrame:
    """Return one row per test day, with model columns, for each successfully fitted model.

    ``models`` is the output of ``fit_training_models``.
    """
    return _explode_holdout(models.filter("status = 'fitted'"))


def compute_holdout_errors(
    models: DataFrame, keys: Keys = (), order: ArimaOrder = DEFAULT_ORDER
) -> DataFrame:
    """Compute test-set MAE, RMSE and MAPE for ``fit_training_models`` output; null if unfitted."""
    group_cols = [*keys, "train_days", "n", "status", *get_coefficient_columns(order)]
    return aggregate_by(
        _explode_holdout(models), group_cols, *error_metric_exprs()
    ).selectExpr(
        *keys,
        "train_days",
        "n - train_days AS test_days",
        "zero_days",
        "status",
        *get_coefficient_columns(order),
        "mae",
        "rmse",
        "mape",
    )


def compute_baseline_errors(
    daily: DataFrame, keys: Keys, measure: str = "quantity_sold"
) -> DataFrame:
    """Compute the errors of a naive baseline that repeats the last training day's value.

    Gaps become row weights instead of being forward-filled, so sparse series need no extra rows.
    """
    test_overlap_days = "start + length - greatest(start, train_days)"
    base_cols = [*keys, "train_days", "n - train_days AS test_days"]
    predictions = (
        stretches(daily, keys, [measure])
        .filter("train_days > 0 AND start + length >= train_days")
        .selectExpr(
            *base_cols,
            f"first({measure}) {over(keys, 'date')} AS predicted",
            f"{measure} AS actual",
            f"nullif({test_overlap_days}, 0) AS days",
        )
    )
    return aggregate_by(
        predictions,
        [*keys, "train_days", "test_days", "predicted"],
        *error_metric_exprs("days"),
    )


def run_rolling_backtest(
    series: DataFrame,
    keys: Keys = (),
    num_origins: int = 8,
    horizon: int = DEFAULT_HORIZON,
    order: ArimaOrder = DEFAULT_ORDER,
) -> DataFrame:
    """Run a rolling-origin backtest on each packed series.

    The model is refitted before each of the last ``num_origins`` windows of ``horizon`` days.
    """
    folds = (
        series.drop("train_days")
        .selectExpr("*", f"explode(sequence(1, {num_origins:d})) AS back")
        .selectExpr("*", f"n - {horizon:d} * back AS train_days")
        .filter(f"train_days >= {MIN_DAYS}")
    )
    models = fit_models(folds, [*keys, "back"], "train_days", str(horizon), order)
    fold_keys = [*keys, "origin", "train_days"]
    return aggregate_by(
        _explode_holdout(models.filter("status = 'fitted'"), str(horizon)),
        [*fold_keys, *get_coefficient_columns(order)],
        "sum(actual) AS actual_total",
        "sum(predicted) AS forecast_total",
        *error_metric_exprs(),
    ).selectExpr(
        *fold_keys,
        "actual_total",
        *get_coefficient_columns(order),
        "forecast_total",
        "mae",
    )


def predict_holdout_with_sentiment(
    daily: DataFrame,
    social: DataFrame,
    keys: Keys = (),
    order: ArimaOrder = DEFAULT_ORDER,
) -> DataFrame:
    """Predict units sold on holdout days, using daily sentiment as an exogenous regressor.

    The output follows ``get_holdout_predictions``. A series yields no rows if its sentiment is
    constant over the training days or fully explains them.
    """
    enriched = join_daily_sentiment(
        forward_fill_daily(daily, keys, ["quantity_sold"]), social
    )
    train_sentiment = "slice(sentiment, 1, int(train_days))"
    series = pack_series(enriched, keys, "quantity_sold", "sentiment").filter(
        has_variation(f"array_min({train_sentiment})", f"array_max({train_sentiment})")
    )
    models = fit_models(
        series, keys, "train_days", "n - train_days", order, "sentiment"
    )
    holdout_sentiment = F.expr("sentiment[int(train_days) + step - 1]")
    return get_holdout_predictions(models.filter("beta IS NOT NULL")).withColumn(
        "sentiment", holdout_sentiment
    )
