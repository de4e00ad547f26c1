"""Hypothesis tests per menu item and restaurant, with multiple-testing correction."""

import logging
from functools import reduce

from pyspark.sql import DataFrame

from menumood.operators import comparison, correlation
from menumood.operators.enrichment import compute_daily_metrics
from menumood.operators.significance import count_tests_by_family, with_adjusted_p
from menumood.schemas import MEASURES, RESTAURANT_FACTORS, require_columns
from menumood.sources.tables import write_table

log = logging.getLogger(__name__)

ITEM = "menu_item_name"
RESTAURANT = "restaurant_id"


def _run_hypothesis_tests(enriched: DataFrame) -> DataFrame:
    """Return the ``p_value`` for each ``family``, ``subject`` and ``variable``."""
    correlation_tests = correlation.run_sentiment_tests(
        compute_daily_metrics(enriched, [ITEM]), [ITEM]
    )
    promotion_tests = comparison.compute_promotion_effect(enriched, [ITEM])
    revenue_moments = comparison.compute_revenue_moments(
        enriched, [RESTAURANT], RESTAURANT_FACTORS
    )
    anova_tests = comparison.factor_anova(revenue_moments, [RESTAURANT])
    restaurant_expr = f"string({RESTAURANT})"
    family_dfs = [
        correlation_tests.selectExpr(
            "'item_sentiment_correlation'", ITEM, "measure", "p_value"
        ),
        promotion_tests.selectExpr(
            "'item_promotion_effect'", ITEM, "'has_promotion'", "p_value"
        ),
        anova_tests.selectExpr(
            "'restaurant_revenue_anova'", restaurant_expr, "factor", "p_value"
        ),
    ]
    return reduce(DataFrame.union, family_dfs).toDF(
        "family", "subject", "variable", "p_value"
    )


def run_confirmation(enriched: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite the ``tests`` (adjusted p-values) and ``families`` (test counts) tables.

    The three families test whether an item's sales correlate with sentiment, whether promotion
    affects its units sold, and whether meal, promotion or weather affects a restaurant's revenue
    per record. P-values are adjusted separately within each family. Returns both tables.
    """
    require_columns(
        enriched, [ITEM, RESTAURANT, *RESTAURANT_FACTORS, *MEASURES, "sentiment"]
    )
    tests = write_table(
        with_adjusted_p(_run_hypothesis_tests(enriched), ["family"]), f"{output}/tests"
    )
    family_counts = write_table(
        count_tests_by_family(tests, ["family"]), f"{output}/families"
    )
    for row in sorted(family_counts.collect()):
        log.info("%s: %d tests, %d significant, %d confirmed", *row)
    return {"tests": tests, "families": family_counts}
