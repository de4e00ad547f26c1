"""Detect anomalies in new daily observations using previously fitted models."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions import kalman
from menumood.operators.correlation import Z_CRITICAL_95
from menumood.operators.forecast import (
    DEFAULT_ORDER,
    ArimaOrder,
    get_coefficient_columns,
)
from menumood.operators.grouping import Keys
from menumood.operators.series import pack_series
from menumood.workspace import get_shuffle_partitions

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kalman)


def monitor_forecasts(
    daily: DataFrame,
    models: DataFrame,
    keys: Keys,
    measure: str,
    order: ArimaOrder = DEFAULT_ORDER,
) -> DataFrame:
    """Return each observed day after its model's ``origin``, with a 95% prediction interval.

    The interval is centered on ``expected``, the one-step-ahead prediction from the gap-filled history.
    A day is flagged ``unusual`` if its ``actual`` value falls outside it. Models are not refitted.
    """
    p, d, _ = order
    param_columns = [*get_coefficient_columns(order), "sigma2"]

    @F.pandas_udf("expected array<double>, variances array<double>")
    def predict(histories: pd.Series, coefficients: pd.Series) -> pd.DataFrame:
        predictions = [
            kalman.predict_one_step_ahead(h, c[:p], c[p:], d)
            for h, c in zip(histories, coefficients)
        ]
        return pd.DataFrame(predictions, columns=["expected", "variances"])

    # Forward-filled days repeat the previous epoch day, which distinguishes them from observed days.
    with_epoch_day = daily.selectExpr("*", "unix_date(date) AS observed")
    fitted = models.where("status = 'fitted'").select(*keys, "origin", *param_columns)
    series = pack_series(with_epoch_day, keys, measure, "observed").join(
        fitted, list(keys)
    )
    # The UDF is deterministic; the flag only stops the optimizer from duplicating it in downstream filters.
    prediction = predict.asNondeterministic()(
        "values", F.array(*get_coefficient_columns(order))
    )
    margin = f"{Z_CRITICAL_95}D * sqrt(sigma2 * predicted.variances[i])"
    return (
        series.repartition(get_shuffle_partitions(daily.sparkSession))
        .withColumn("predicted", prediction)
        .selectExpr("* EXCEPT (values)", "posexplode(values) AS (i, actual)")
        .where(
            "observed[i] = unix_date(first_date) + i AND date_add(first_date, i) > origin"
        )
        .selectExpr(
            *keys,
            "date_add(first_date, i) AS date",
            "actual",
            "predicted.expected[i] AS expected",
            f"expected - {margin} AS band_low",
            f"expected + {margin} AS band_high",
            "actual < band_low OR actual > band_high AS unusual",
            *param_columns,
        )
    )
