"""ARIMA models and forecasts for any number of daily series.

Records are aggregated into one packed series per key and distributed across the executors, where
each is fitted once. A series that cannot be modeled is flagged in ``status`` instead of raising.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions import arima, labels
from menumood.operators.grouping import Keys
from menumood.workspace import get_shuffle_partitions

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(arima)

ArimaOrder = tuple[int, int, int]

# (p, d, q): autoregressive lags, order of differencing and moving-average lags.
DEFAULT_ORDER = (5, 1, 2)
DEFAULT_HORIZON = 7
MAX_HORIZON = 30
MIN_DAYS = 30
HISTORY_DAYS = 30

_MODEL_FIELDS = {
    "ar": "array<double>",
    "ma": "array<double>",
    "beta": "double",
    "sigma2": "double",
    "loglik": "double",
    "converged": "boolean",
    "forecast": "array<double>",
}


def get_coefficient_columns(order: ArimaOrder = DEFAULT_ORDER) -> list[str]:
    """Return the names of a model's coefficient columns, such as ``ar1`` and ``ma2``."""
    p, _, q = order
    return [f"ar{lag + 1}" for lag in range(p)] + [f"ma{lag + 1}" for lag in range(q)]


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if ``horizon`` is outside the range where a daily model is reliable."""
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be from 1 to {MAX_HORIZON} days, not {horizon}")


def _make_fit_udf(order: ArimaOrder):
    null_model = dict.fromkeys(_MODEL_FIELDS)

    @F.pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _MODEL_FIELDS.items())
    )
    def fit(
        histories: pd.Series, horizons: pd.Series, regressors: pd.Series
    ) -> pd.DataFrame:
        models = [
            None if history is None else arima.fit(history, order, horizon, regressor)
            for history, horizon, regressor in zip(histories, horizons, regressors)
        ]
        return pd.DataFrame(
            [model or null_model for model in models], columns=list(null_model)
        )

    # The UDF is deterministic; the flag only stops the optimizer from duplicating it in downstream filters.
    return fit.asNondeterministic()


def fit_models(
    series: DataFrame,
    keys: Keys,
    train_days: str,
    horizon: str,
    order: ArimaOrder = DEFAULT_ORDER,
    regressor: str | None = None,
) -> DataFrame:
    """Fit the first ``train_days`` values of each packed series and forecast the next ``horizon`` days.

    ``train_days`` and ``horizon`` are SQL expressions evaluated per series. Adds ``status``, ``origin``
    (the last training day), the coefficients, ``sigma2``, ``loglik``, ``aic``, ``bic`` and the
    ``forecast`` array. ``regressor`` names an array column covering the training and forecast days;
    its coefficient is ``beta``, and all results are null if it leaves no variation to model.
    If the optimizer was cut off, ``converged`` is false and the best model so far is returned.
    """
    p, d, q = order
    if keys:
        # Series are small but slow to fit, so fix the partition count to prevent size-based coalescing.
        series = series.repartition(get_shuffle_partitions(series.sparkSession))
    validated = series.selectExpr(
        "*", f"slice(values, 1, int({train_days})) AS history"
    ).selectExpr(
        "*",
        f"""CASE WHEN size(history) < {MIN_DAYS} THEN 'too_short'
            WHEN array_min(history) <=> array_max(history) THEN 'constant' END AS obstacle""",
    )
    model = _make_fit_udf(order)(
        F.expr("IF(obstacle IS NULL, history, NULL)"),
        F.expr(f"int({horizon})"),
        F.expr(regressor or "CAST(NULL AS array<double>)"),
    )
    num_params = p + q + 1 + (regressor is not None)
    return validated.withColumn("model", model).selectExpr(
        "* EXCEPT (history, obstacle, model)",
        "coalesce(obstacle, 'fitted') AS status",
        "date_add(first_date, size(history) - 1) AS origin",
        *(
            f"concat(model.ar, model.ma)[{position}] AS {name}"
            for position, name in enumerate(get_coefficient_columns(order))
        ),
        *(
            f"model.{name} AS {name}"
            for name in _MODEL_FIELDS
            if name not in ("ar", "ma")
        ),
        f"{2 * num_params} - 2 * model.loglik AS aic",
        f"{num_params} * ln(size(history) - {d}) - 2 * model.loglik AS bic",
    )


def fit_forecast_models(
    series: DataFrame,
    keys: Keys = (),
    horizon: int = DEFAULT_HORIZON,
    order: ArimaOrder = DEFAULT_ORDER,
) -> DataFrame:
    """Run ``fit_models`` on each full series, forecasting ``horizon`` days past its last day."""
    validate_horizon(horizon)
    series = series.selectExpr("*", f"{horizon:d} AS horizon")
    return fit_models(series, keys, "n", "horizon", order)


def get_model_parameters(
    models: DataFrame, keys: Keys = (), order: ArimaOrder = DEFAULT_ORDER
) -> DataFrame:
    """Select the parameters and information criteria from ``fit_forecast_models`` output."""
    return models.selectExpr(
        *keys,
        "n",
        "status",
        *get_coefficient_columns(order),
        "sigma2",
        "loglik",
        "aic",
        "bic",
    )


def explode_forecasts(models: DataFrame, keys: Keys = ()) -> DataFrame:
    """Explode ``fit_forecast_models`` output to one row per forecast day; ``forecast`` is null if unfitted."""
    return models.selectExpr("*", "explode(sequence(1, horizon)) AS step").selectExpr(
        *keys,
        "step",
        "date_add(origin, step) AS date",
        "status",
        "forecast[step - 1] AS forecast",
    )


def combine_history_and_forecast(
    models: DataFrame, measure: str, keys: Keys = (), history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the last ``history_days`` values of each series as ``measure``, plus any forecast days."""
    offsets_expr = f"sequence(int(1 - least(n, {history_days:d})), IF(status = 'fitted', horizon, 0))"
    return (
        models.where("n > 0")
        .selectExpr("*", f"explode({offsets_expr}) AS ahead")
        .selectExpr(
            *keys,
            "date_add(origin, ahead) AS date",
            "IF(ahead > 0, 'forecast', 'history') AS kind",
            "IF(ahead > 0, ahead, NULL) AS step",
            f"get(values, int(n) - 1 + ahead) AS {measure}",
            "get(forecast, ahead - 1) AS forecast",
        )
    )


def with_forecast_summary(models: DataFrame, days: int = DEFAULT_HORIZON) -> DataFrame:
    """Add the mean, max and min of the first ``days`` forecast values, and the trend against the observed mean."""
    forecast_slice = f"slice(forecast, 1, {days:d})"
    return models.selectExpr(
        "*",
        f"aggregate({forecast_slice}, 0D, (a, b) -> a + b) / size({forecast_slice}) AS forecast_mean",
        f"array_max({forecast_slice}) AS forecast_max",
        f"array_min({forecast_slice}) AS forecast_min",
    ).selectExpr("*", f"{labels.trend('forecast_mean', 'observed_mean')} AS trend")
