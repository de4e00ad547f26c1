"""Hierarchical revenue forecasts, reconciled across restaurant, division and business levels."""

import logging

from pyspark.sql import DataFrame

from menumood.operators.forecast import DEFAULT_HORIZON
from menumood.operators.grouping import aggregate_by
from menumood.operators.reconciliation import HIERARCHY, build_reconciled_forecasts
from menumood.schemas import require_columns
from menumood.sources.tables import write_table

log = logging.getLogger(__name__)


def run_reconciled_forecast(
    sales: DataFrame, output: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Replace the ``reconciled_forecasts`` at ``output``, and log how far each level was moved."""
    require_columns(sales, ["date", "sales", *HIERARCHY])
    stored = write_table(build_reconciled_forecasts(sales, horizon), output)
    for level_totals in sorted(
        aggregate_by(stored, ["level"], "sum(base)", "sum(forecast)").collect()
    ):
        log.info("Level %s: its own models expect %.2f, reconciled %.2f", *level_totals)
    return stored
