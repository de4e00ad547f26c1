"""Queries that model, forecast and backtest daily time series."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from menumood.functions.labels import format_currency
from menumood.jobs import monitoring, planning
from menumood.operators import backtest, forecast
from menumood.operators.enrichment import compute_daily_totals
from menumood.operators.series import forward_fill_daily
from menumood.plans.dataset import Dataset, published
from menumood.workspace import checkpoint_with_metrics, new_scratch_path

log = logging.getLogger(__name__)

RESTAURANT_KEYS = ("restaurant_id",)
ITEM_KEYS = ("menu_item_name",)
MONITORING_START_DATE = datetime.date(2025, 6, 1)


def regular_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily units and revenue per restaurant, with a train/test split."""
    daily = compute_daily_totals(Dataset(spark, data_dir).sales(), RESTAURANT_KEYS)
    return published(forward_fill_daily(daily, RESTAURANT_KEYS))


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ARIMA(5,1,2) model to total daily revenue and return its parameters, AIC and BIC."""
    series = Dataset(spark, data_dir).series("sales")
    return forecast.get_model_parameters(forecast.fit_forecast_models(series))


def revenue_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    """Return the last 30 days of total revenue and a ``horizon``-day forecast; log its range."""
    model = forecast.fit_forecast_models(
        Dataset(spark, data_dir).series("sales"), (), horizon
    )
    result, metrics = checkpoint_with_metrics(
        forecast.combine_history_and_forecast(model, "sales"),
        *(f"{stat}(forecast) AS {stat}" for stat in ("mean", "max", "min")),
    )
    log.info(
        "Forecast revenue: mean %(mean)s, maximum %(max)s, minimum %(min)s", metrics
    )
    return result


def revenue_forecast_table(
    spark: SparkSession, data_dir: str, horizon: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    """Return the daily total revenue forecast, with dates and amounts also as display text."""
    model = forecast.fit_forecast_models(
        Dataset(spark, data_dir).series("sales"), (), horizon
    )
    return forecast.explode_forecasts(model.filter("status = 'fitted'")).selectExpr(
        "step",
        "date",
        "forecast",
        "date_format(date, 'yyyy-MM-dd') AS date_text",
        f"{format_currency('forecast')} AS forecast_text",
    )


def units_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    """Forecast total units for ``horizon`` days after the last sale, using the full history."""
    model = forecast.fit_forecast_models(
        Dataset(spark, data_dir).series("quantity_sold"), (), horizon
    )
    return forecast.explode_forecasts(model.filter("status = 'fitted'")).drop("status")


def units_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest total units: train on the first 90% of days and predict the holdout period."""
    model = backtest.fit_training_models(
        Dataset(spark, data_dir).series("quantity_sold")
    )
    return backtest.get_holdout_predictions(model).selectExpr(
        "date",
        "step",
        "bigint(actual) AS actual",
        "predicted",
        *forecast.get_coefficient_columns(),
    )


def sentiment_aided_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest total units with daily public sentiment as an exogenous regressor."""
    dataset = Dataset(spark, data_dir)
    return backtest.predict_holdout_with_sentiment(
        compute_daily_totals(dataset.sales()), dataset.social()
    ).selectExpr(
        "date",
        "step",
        "bigint(actual) AS actual",
        "sentiment",
        "predicted",
        "beta",
        *forecast.get_coefficient_columns(),
    )


def baseline_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of a naive last-value forecast per restaurant and menu item."""
    keys = [*RESTAURANT_KEYS, *ITEM_KEYS]
    return backtest.compute_baseline_errors(
        compute_daily_totals(Dataset(spark, data_dir).sales(), keys), keys
    )


def restaurant_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest MAE, RMSE and MAPE of each restaurant's units forecast."""
    series = Dataset(spark, data_dir).series("quantity_sold", RESTAURANT_KEYS)
    return backtest.compute_holdout_errors(
        backtest.fit_training_models(series, RESTAURANT_KEYS), RESTAURANT_KEYS
    )


def restaurant_revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ARIMA(5,1,2) revenue model per restaurant and return its parameters, AIC and BIC."""
    series = Dataset(spark, data_dir).series("sales", RESTAURANT_KEYS)
    return forecast.get_model_parameters(
        forecast.fit_forecast_models(series, RESTAURANT_KEYS), RESTAURANT_KEYS
    )


def restaurant_revenue_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each restaurant's revenue for ``horizon`` days after its own last observed date."""
    series = Dataset(spark, data_dir).series("sales", RESTAURANT_KEYS)
    return forecast.explode_forecasts(
        forecast.fit_forecast_models(series, RESTAURANT_KEYS, horizon), RESTAURANT_KEYS
    )


def revenue_monitoring_job(
    spark: SparkSession, data_dir: str, since: datetime.date = MONITORING_START_DATE
) -> DataFrame:
    """Fit and save per-restaurant models on data before ``since``, then detect later anomalies."""
    sales = Dataset(spark, data_dir).sales()
    model_dir = new_scratch_path(spark, "monitoring")
    monitoring.fit_and_save_models(sales, since, model_dir)
    return monitoring.detect_revenue_anomalies(sales, model_dir)


def item_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next week's units forecast and the demand trend for each menu item."""
    models = forecast.fit_forecast_models(
        Dataset(spark, data_dir).series("quantity_sold", ITEM_KEYS), ITEM_KEYS
    )
    return forecast.with_forecast_summary(models).selectExpr(
        *ITEM_KEYS,
        *("n", "observed_mean", "status"),
        *forecast.get_coefficient_columns(),
        *("forecast_mean", "forecast_max", "forecast_min", "trend"),
    )


def rolling_revenue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an eight-week rolling backtest of the weekly revenue forecast per restaurant type."""
    keys = ["restaurant_type"]
    return backtest.run_rolling_backtest(
        Dataset(spark, data_dir).series("sales", keys), keys
    )


def reconciled_forecast_job(
    spark: SparkSession, data_dir: str, horizon: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    """Write and return revenue forecasts reconciled across restaurant, type and total levels."""
    output_path = new_scratch_path(spark, "reconciled")
    return planning.run_reconciled_forecast(
        Dataset(spark, data_dir).sales(), output_path, horizon
    )
