"""Revenue monitoring: fit a model per restaurant, then detect anomalies in later runs."""

import datetime

from pyspark.sql import DataFrame

from menumood.operators import forecast
from menumood.operators.enrichment import compute_daily_totals
from menumood.operators.monitoring import monitor_forecasts
from menumood.operators.series import pack_series
from menumood.sources.tables import write_table

GROUP_KEYS = ("restaurant_id",)


def fit_and_save_models(
    sales: DataFrame, cutoff_date: datetime.date, folder: str
) -> DataFrame:
    """Fit a model per restaurant on the days before ``cutoff_date``.

    Overwrites ``folder/models`` with each restaurant's fit status and model.
    """
    series = pack_series(compute_daily_totals(sales, GROUP_KEYS), GROUP_KEYS, "sales")
    train_days_expr = (
        f"greatest(datediff(DATE '{cutoff_date.isoformat()}', first_date), 0)"
    )
    models = forecast.fit_models(series, GROUP_KEYS, train_days_expr, "0")
    output_columns = [
        *GROUP_KEYS,
        "status",
        "origin",
        *forecast.get_coefficient_columns(),
        "sigma2",
        "converged",
    ]
    return write_table(models.select(*output_columns), f"{folder}/models")


def detect_revenue_anomalies(sales: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder/checked`` with the days since training, flagging ``unusual`` ones."""
    models = sales.sparkSession.read.parquet(f"{folder}/models")
    checked = monitor_forecasts(
        compute_daily_totals(sales, GROUP_KEYS), models, GROUP_KEYS, "sales"
    )
    return write_table(checked, f"{folder}/checked")
