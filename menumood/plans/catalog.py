"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from menumood.plans import (
    analysis,
    comparison,
    correlation,
    dashboard,
    enrichment,
    forecasting,
    performance,
    quality,
    seasonality,
)

QUERY_MODULES = (
    enrichment,
    quality,
    performance,
    seasonality,
    comparison,
    correlation,
    forecasting,
    dashboard,
    analysis,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
