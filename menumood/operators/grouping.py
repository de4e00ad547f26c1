"""Grouping and ranking helpers shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.numbers import total
from menumood.functions.sql import over, quoted

Keys = Sequence[str]


def aggregate_by(df: DataFrame, keys: Keys, *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply ``agg_exprs``, both given as SQL expressions as in ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Keys], *agg_exprs: str
) -> DataFrame:
    """Aggregate by several sets of column names in one scan; keys outside a row's set are null."""
    grouping_sets = [[quoted(name) for name in keys] for keys in grouping_sets]
    columns = dict.fromkeys(name for keys in grouping_sets for name in keys)
    return df.groupingSets(grouping_sets, *columns).agg(*map(F.expr, agg_exprs))


def drop_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, since reports exclude null groups."""
    return (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        if columns
        else df
    )


def sums(*measures: str) -> list[str]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [f"{total(measure)} AS {measure}" for measure in measures]


def totals(df: DataFrame, keys: Keys, *measures: str) -> DataFrame:
    """Sum ``measures`` for each combination of non-null ``keys``."""
    return aggregate_by(drop_null_keys(df, *keys), keys, *sums(*measures))


def with_rank(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Add a ``rank`` row number within ``keys``. The input must already be aggregated to one row per label."""
    return df.selectExpr("*", f"row_number() {over(keys, order_by)} AS rank")


def unpivot_factors(
    df: DataFrame, factors: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``factors`` into rows of ``factor`` (the column name) and ``level`` (its value as a string)."""
    structs = ", ".join(
        f"struct('{name}' AS factor, string({name}) AS level)" for name in factors
    )
    return df.selectExpr(*keep_columns, f"inline(array({structs}))")


def with_overall_group(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Emit each row with ``alias`` set to ``'all'``, and again with its ``column`` value as a string if non-null."""
    return drop_null_keys(
        df.selectExpr("*", f"explode(array('all', string({column}))) AS {alias}"), alias
    )


def with_subtotal_group(df: DataFrame, column: str) -> DataFrame:
    """Emit each row with a null ``column`` for the subtotal group, and again with its own value if non-null."""
    groups_expr = f"IF({column} IS NULL, array({column}), array({column}, NULL))"
    return df.withColumn(column, F.expr(f"explode({groups_expr})"))
