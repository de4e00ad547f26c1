"""Apply the dashboard's five filters for a single selection or a table of saved selections."""

import datetime
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from menumood.functions.dates import MIN_YEAR, MAX_YEAR
from menumood.functions.sql import literal, over
from menumood.operators.grouping import (
    Keys,
    unpivot_factors,
    drop_null_keys,
    aggregate_by,
)
from menumood.operators.skew import (
    checkpoint_with_size,
    lookup_join,
    row_size_expr,
    with_running_totals,
)
from menumood.schemas import SALE_FIELDS

# Columns that support an equality filter, ordered from most to least selective.
FILTER_COLUMNS = ("restaurant_id", "restaurant_type", "meal_type", "has_promotion")
MATCHED_COLUMNS = ("date", *FILTER_COLUMNS)
LIST_FILTER_COLUMNS = ("restaurant_id", "restaurant_type", "meal_type")
# Up to this many selections are collected and sized in one action, without checkpointing lookups.
MAX_INLINE_SELECTIONS = 1000
# Up to this many date-range selections are encoded as a bitmask. Above that, aggregate by period.
MAX_RANGE_BITS = 63

_HAS_DATE_RANGE = "(start_date IS NOT NULL AND end_date IS NOT NULL)"
_FILTER_ALIASES = {name: f"_wanted_{name}" for name in FILTER_COLUMNS}


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filter values. A filter set to None matches every row."""

    start_date: datetime.date | None = None
    end_date: datetime.date | None = None
    restaurant_id: int | str | None = None
    restaurant_type: str | None = None
    meal_type: str | None = None
    has_promotion: bool | None = None


def filtered_view(df: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows that match every filter in the selection.

    The date range is inclusive and is applied only if both bounds are set.
    """
    if selection.start_date is not None and selection.end_date is not None:
        df = df.filter(F.col("date").between(selection.start_date, selection.end_date))
    dtypes = dict(df.dtypes)
    for name in FILTER_COLUMNS:
        filter_value = getattr(selection, name)
        if filter_value is not None:
            # Cast the literal rather than the column to allow predicate pushdown.
            df = df.filter(F.col(name) == F.lit(filter_value).try_cast(dtypes[name]))
    return df


def _index_key_expr(filter_position: int, hash_expr: str) -> str:
    return f"named_struct('_choice', {filter_position}, '_hash', {hash_expr})"


def _month_index_expr(date: str) -> str:
    return f"(12 * year({date}) + month({date}))"


_MATCH_ALL_KEY = _index_key_expr(-2, "0")
_FILTER_INDEX_KEYS = {
    name: _index_key_expr(position, f"hash(CAST({name} AS {SALE_FIELDS[name]}))")
    for position, name in enumerate(FILTER_COLUMNS)
}


def _selection_index_keys_expr() -> str:
    """Return a SQL expression for the array of join keys that a selection is indexed by."""
    months = (
        f"sequence({_month_index_expr('start_date')}, {_month_index_expr('end_date')})"
    )
    cases = [
        f"WHEN {name} IS NOT NULL THEN array({key})"
        for name, key in _FILTER_INDEX_KEYS.items()
    ]
    cases.append(
        f"WHEN {_HAS_DATE_RANGE} THEN transform({months}, m -> {_index_key_expr(-1, 'm')})"
    )
    return f"CASE {' '.join(cases)} ELSE array({_MATCH_ALL_KEY}) END"


def _build_period_lookup(selections: DataFrame) -> DataFrame:
    """Map each ``date`` spanned by the selections' date ranges to its ``period``.

    Dates are clamped to the supported years, which bounds the size of the table.
    """
    clamped_bound = (
        f"least(greatest(bound, DATE '{MIN_YEAR}-01-01'), DATE '{MAX_YEAR + 1}-01-01')"
    )
    return (
        selections.filter(_HAS_DATE_RANGE)
        .selectExpr("explode(array(start_date, date_add(end_date, 1))) AS bound")
        .selectExpr(f"{clamped_bound} AS period")
        .distinct()
        .selectExpr("period", f"date_sub(lead(period) {over((), 'period')}, 1) AS last")
        .selectExpr(
            "explode(sequence(period, last)) AS date", "period", "period AS _ranges"
        )
    )


@dataclass(frozen=True)
class SelectionIndex:
    """Lookup tables for a set of selections, with upper bounds on their byte size where needed.

    Attributes:
        restaurants: Restaurant IDs referenced by the selections. A list if there are few enough
            selections to inline, otherwise a table and its size.
        periods: Lookup from ``date`` to ``period`` and ``_ranges``.
        filed: Selections indexed by join key, and the size of that table.
        named: Referenced values of the other filter columns. Set only for inlined selections.
        passed: SQL expression that restricts the ``_ranges`` of a row's period to the selections
            whose other filters the row matches.
    """

    restaurants: list[int] | tuple[DataFrame, int]
    periods: DataFrame
    filed: tuple[DataFrame, int]
    named: dict[str, list] = field(default_factory=dict)
    passed: str = "_ranges"


Selections = DataFrame | SelectionIndex


def _named(selection_rows: list[Row], column: str) -> list:
    return sorted({row[_FILTER_ALIASES[column]] for row in selection_rows} - {None})


def _range_bitmask_exprs(range_selections: list[Row]) -> tuple[str, str]:
    """Return two SQL bitmask expressions with one bit per selection.

    The first marks the selections whose range contains ``date``. The second restricts that mask,
    read from ``_ranges``, to the selections whose other filters the row matches.
    """
    date_bits = [
        f"IF(unix_date(date) BETWEEN {row.first} AND {row.last}, {1 << bit}L, 0L)"
        for bit, row in enumerate(range_selections)
    ]

    def build_value_mask(column: str, value: object) -> str:
        matches = [
            row[_FILTER_ALIASES[column]] in (None, value) for row in range_selections
        ]
        return f"{sum(is_match << bit for bit, is_match in enumerate(matches))}L"

    masks = ["_ranges"]
    for column in FILTER_COLUMNS:
        cases = [
            f"WHEN {literal(value) if isinstance(value, str) else value}"
            f" THEN {build_value_mask(column, value)}"
            for value in _named(range_selections, column)
        ]
        if cases:
            masks.append(
                f"CASE {column} {' '.join(cases)} ELSE {build_value_mask(column, None)} END"
            )
    return " | ".join(["0L", *date_bits]), f"coalesce({' & '.join(masks)}, 0L)"


def index_selections(selections: Selections) -> SelectionIndex:
    """Build a reusable index from a table of selections. An existing index is returned as is."""
    if isinstance(selections, SelectionIndex):
        return selections
    filters_df = selections.selectExpr(
        "filter_id",
        "start_date AS _start",
        "end_date AS _end",
        *(f"{name} AS {alias}" for name, alias in _FILTER_ALIASES.items()),
        f"{_selection_index_keys_expr()} AS _places",
    )
    index_df = filters_df.selectExpr("* EXCEPT (_places)", "inline(_places)")
    selection_rows = filters_df.selectExpr(
        *_FILTER_ALIASES.values(),
        "unix_date(_start) AS first",
        "unix_date(_end) AS last",
        f"size(_places) * {row_size_expr(index_df)} AS bytes",
    ).take(MAX_INLINE_SELECTIONS + 1)
    if len(selection_rows) > MAX_INLINE_SELECTIONS:
        ids_df = drop_null_keys(selections, "restaurant_id").selectExpr(
            "restaurant_id", "true AS _named"
        )
        return SelectionIndex(
            checkpoint_with_size(ids_df.distinct()),
            _build_period_lookup(selections),
            checkpoint_with_size(index_df),
        )
    # Coalesce to one partition so that building the period lookup needs no shuffle.
    periods_df = _build_period_lookup(selections.coalesce(1))
    match_mask = "_ranges"
    range_selections = [
        row for row in selection_rows if None not in (row.first, row.last)
    ]
    if len(range_selections) <= MAX_RANGE_BITS:
        date_mask, match_mask = _range_bitmask_exprs(range_selections)
        periods_df = periods_df.withColumn("_ranges", F.expr(date_mask))
    filter_values = {
        column: _named(selection_rows, column) for column in FILTER_COLUMNS
    }
    index_with_size = index_df, sum(row.bytes for row in selection_rows)
    return SelectionIndex(
        filter_values.pop("restaurant_id"),
        periods_df,
        index_with_size,
        filter_values,
        match_mask,
    )


def mask_unreferenced_restaurants(df: DataFrame, selections: Selections) -> DataFrame:
    """Set ``restaurant_id`` to null where no selection references it. Matching is unaffected.

    The number of ``MATCHED_COLUMNS`` groups then no longer grows with the number of restaurants,
    so records can be pre-aggregated and only the aggregates replicated for each selection.
    """
    referenced = index_selections(selections).restaurants
    restaurant_id = F.col("restaurant_id")
    if isinstance(referenced, list):
        return df.withColumn(
            "restaurant_id", F.when(restaurant_id.isin(referenced), restaurant_id)
        )
    lookup_df, size = referenced
    flagged_df = lookup_join(df, lookup_df, ["restaurant_id"], "left", size)
    return flagged_df.withColumn(
        "restaurant_id", F.when(F.col("_named"), restaurant_id)
    ).drop("_named")


def with_period(df: DataFrame, selections: Selections) -> DataFrame:
    """Add ``period``, the start date of the interval between adjacent date range boundaries.

    Used as a ``date``, it matches the same selections as the row's original date, so aggregates
    that do not need daily granularity can be grouped by period. It is null before the earliest
    range and after the latest.

    Also adds ``_ranges``, which is coarser because it ignores the ranges of selections whose other
    filters exclude the row. Rows with equal ``_ranges`` and ``FILTER_COLUMNS`` match the same
    selections.
    """
    index = index_selections(selections)
    joined_df = df.join(F.broadcast(index.periods), "date", "left")
    return joined_df.withColumn("_ranges", F.expr(index.passed))


def coarsen_match_keys(df: DataFrame, selections: Selections) -> DataFrame:
    """Reduce ``restaurant_id`` and ``date`` to the granularity that the selections need."""
    index = index_selections(selections)
    with_period_df = with_period(mask_unreferenced_restaurants(df, index), index)
    return with_period_df.drop("date").withColumnRenamed("period", "date")


def to_equivalence_classes(df: DataFrame, selections: Selections) -> DataFrame:
    """Prepare rows for ``aggregate_equivalence_classes``.

    Applies ``coarsen_match_keys`` and, for inlined selections, nulls unreferenced filter values.
    """
    index = index_selections(selections)
    masked_cols = {
        name: F.when(F.col(name).isin(values), F.col(name))
        for name, values in index.named.items()
    }
    return coarsen_match_keys(df.withColumns(masked_cols) if masked_cols else df, index)


def aggregate_equivalence_classes(
    df: DataFrame, keys: Keys, *aggregates: str
) -> DataFrame:
    """Aggregate the output of ``to_equivalence_classes`` by equivalence class and ``keys``.

    Each group's ``MATCHED_COLUMNS`` match the same selections as all of its rows. A date range for
    one restaurant does not split the groups of other restaurants. This matters for high-cardinality
    keys such as items or amounts, where partial aggregation only helps with few groups per key.
    """
    group_cols = [*FILTER_COLUMNS, "_ranges", *keys]
    return aggregate_by(df, group_cols, "min(date) AS date", *aggregates).drop(
        "_ranges"
    )


def match_selections(df: DataFrame, selections: Selections) -> DataFrame:
    """Join each row to every saved selection that it matches, adding ``filter_id``.

    Each selection is indexed by its most selective filter, or otherwise by every month in its date
    range, and each row probes the keys that a matching selection could have. This is an equi-join,
    so rows are not compared with the selections for other restaurants or months.
    """
    index_df, size = index_selections(selections).filed
    predicates = [
        f"({alias} IS NULL OR {alias} = {name})"
        for name, alias in _FILTER_ALIASES.items()
    ]
    in_range = "(_start IS NULL OR _end IS NULL OR date BETWEEN _start AND _end)"
    probe_keys = [
        *_FILTER_INDEX_KEYS.values(),
        _index_key_expr(-1, _month_index_expr("date")),
        _MATCH_ALL_KEY,
    ]
    probe_df = df.selectExpr("*", f"inline(array({', '.join(probe_keys)}))")
    return (
        lookup_join(probe_df, index_df, ["_choice", "_hash"], size=size)
        .filter(" AND ".join([in_range, *predicates]))
        .drop("_choice", "_hash", "_start", "_end", *_FILTER_ALIASES.values())
    )


def pad_with_all_selections(results_df: DataFrame, selections: DataFrame) -> DataFrame:
    """Append a row of nulls per selection so that grouping retains selections with no matches."""
    return results_df.unionByName(
        selections.select("filter_id"), allowMissingColumns=True
    )


def filter_options(df: DataFrame) -> DataFrame:
    """Return the distinct values of each list filter, numbered in lexicographic order."""
    combinations_df = df.select(*LIST_FILTER_COLUMNS).distinct()
    options_df = drop_null_keys(
        unpivot_factors(combinations_df, LIST_FILTER_COLUMNS, ()), "level"
    ).distinct()
    return with_running_totals(options_df, ["factor"], "level", "1").selectExpr(
        "factor AS dimension", "level AS value", "int(before + 1) AS position"
    )
