"""A pre-aggregated summary table that yields exact KPIs for any date range or selection.

Sums are additive across days, but distinct counts are not. Each menu item therefore gets a dense
code, and each summary cell stores its set of items as a bitmap. Bitmaps are merged with ``bit_or``.
They are sparse: a cell has one row per 64-bit ``word`` with any ``bits`` set, whereas Spark's
built-in bitmap aggregates would take 4 KB even for a restaurant with only a few items.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.numbers import total
from menumood.functions.sql import CUMULATIVE_FRAME, over
from menumood.operators.grouping import Keys, drop_null_keys, aggregate_by, sums
from menumood.operators.selections import (
    MATCHED_COLUMNS,
    to_equivalence_classes,
    pad_with_all_selections,
    index_selections,
    match_selections,
    aggregate_equivalence_classes,
)
from menumood.operators.skew import lookup_join, with_running_totals

WORD_BITS = 64
DEFAULT_WINDOWS = (7, 30)

_SUM_COLUMNS = ("records", "sales", "quantity_sold")
# Sentiment is constant within a day. Decimals let totals be subtracted later without rounding error.
_EXACT_SENTIMENT_EXPR = (
    "CAST(max(sentiment) AS decimal(19, 18)) * CAST(sum(records) AS decimal(18))"
)
_MERGE_AGG_EXPRS = (
    "bit_or(bits) AS bits",
    *sums(*_SUM_COLUMNS),
    """IF(min(sentiment) < max(sentiment),
        sum(sentiment * records) / sum(records), max(sentiment)) AS sentiment""",
)


def item_codes(sales: DataFrame, existing_codes: DataFrame | None = None) -> DataFrame:
    """Assign a dense, zero-based ``code`` to each ``menu_item_name``.

    Items are numbered by first sale date, so items on sale together occupy few bitmap words. Given
    ``existing_codes``, only new items are returned, numbered after those so stored bitmaps stay valid.
    """
    first_seen_expr = "struct(min(date), menu_item_name) AS arrival"
    items = aggregate_by(
        drop_null_keys(sales, "menu_item_name"), ["menu_item_name"], first_seen_expr
    )
    code_expr = "before AS code"
    if existing_codes is not None:
        items = items.join(existing_codes, "menu_item_name", "left_anti")
        code_expr = f"{existing_codes.count()} + {code_expr}"
    return with_running_totals(items, (), "arrival", "1").selectExpr(
        "menu_item_name", code_expr
    )


def build_sales_cells(
    sales: DataFrame, codes: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Aggregate sums and item ``bits`` by date, filter columns and ``word`` (null for unnamed items)."""
    return aggregate_by(
        lookup_join(sales, codes, ["menu_item_name"], "left"),
        [*MATCHED_COLUMNS, f"code DIV {WORD_BITS} AS word"],
        f"bit_or(shiftleft(1L, int(code % {WORD_BITS}))) AS bits",
        "count(*) AS records",
        *sums("sales", "quantity_sold"),
        *extra_aggs,
    )


def build_summary_cells(enriched: DataFrame, codes: DataFrame) -> DataFrame:
    """Build sales cells from enriched rows, adding ``sentiment``, which is constant within a day."""
    return build_sales_cells(enriched, codes, "max(sentiment) AS sentiment")


def _roll_up_cells(cells: DataFrame, keys: Keys) -> DataFrame:
    """Roll cells up to ``keys`` and ``word``, keeping the same measure columns."""
    return aggregate_by(cells, [*keys, "word"], *_MERGE_AGG_EXPRS)


def compute_summary_kpis(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute the same metrics as ``performance.kpis`` from ``build_summary_cells`` output."""
    return aggregate_by(
        _roll_up_cells(cells, keys),
        keys,
        *sums("records"),
        f"{total('sales')} AS total_sales",
        f"{total('quantity_sold')} AS total_quantity",
        "try_divide(sum(sentiment * records), sum(records)) AS avg_sentiment",
        f"{total('bit_count(bits)')} AS unique_items",
    )


def compute_selection_kpis(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute summary KPIs for every saved selection, including those with no matches."""
    index = index_selections(selections)
    matched = match_selections(
        aggregate_equivalence_classes(
            to_equivalence_classes(cells, index), ["word"], *_MERGE_AGG_EXPRS
        ),
        index,
    )
    return compute_summary_kpis(
        pad_with_all_selections(matched, selections), ["filter_id"]
    )


def validate_windows(windows: Sequence[int]) -> None:
    """Raise ``ValueError`` if ``windows`` is empty or any window is shorter than one day."""
    if not windows or min(windows) < 1:
        raise ValueError(
            f"windows must be one or more positive numbers of days, not {windows}"
        )


def compute_trailing_kpis(
    cells: DataFrame, keys: Keys, windows: Sequence[int], end_date: datetime.date | None
) -> DataFrame:
    """Compute summary KPIs over the trailing ``window_days`` ending on each ``date``, per non-null ``keys``.

    Windows that are empty or end after ``end_date`` are omitted. Rather than being replicated into
    each window, a day is added to running totals when it enters and subtracted when it leaves.
    Every sort has one row per day, so its size is bounded by the date range.
    """
    validate_windows(windows)
    metrics = (*_SUM_COLUMNS, "sentiment_total", "unique_items")
    series_keys = [*keys, "window_days"]
    deltas = _changes(
        _roll_up_cells(drop_null_keys(cells, *keys), [*keys, "date"]),
        keys,
        sorted({*windows}),
    )
    intervals = aggregate_by(
        deltas, [*series_keys, "date"], *sums(*metrics)
    ).selectExpr(
        *series_keys,
        "date",
        f"date_sub(lead(date) {over(series_keys, 'date')}, 1) AS until",
        *(
            f"sum({name}) {over(series_keys, 'date', CUMULATIVE_FRAME)} AS {name}"
            for name in metrics
        ),
    )
    clipped = intervals.withColumn(
        "until", F.least("until", F.lit(end_date).cast("date"))
    )
    return clipped.filter("records > 0 AND date <= until").selectExpr(
        *series_keys,
        "explode(sequence(date, until)) AS date",
        "records",
        "sales AS total_sales",
        "quantity_sold AS total_quantity",
        "round(double(sentiment_total) / records, 12) AS avg_sentiment",
        "unique_items",
    )


def _changes(daily: DataFrame, keys: Keys, windows: Sequence[int]) -> DataFrame:
    """Return the metric deltas for each day entering a window and leaving it ``window_days`` later.

    An item counts as entering if absent from the preceding ``window_days`` days, and as leaving if
    absent from the following ones.
    """

    def exclusive_item_count_expr(frame: str) -> str:
        window_spec = over([*keys, "word"], "unix_date(date)", f"RANGE BETWEEN {frame}")
        return f"bit_count(bits & ~coalesce(bit_or(bits) {window_spec}, 0L))"

    item_counts, delta_exprs = {}, []
    for days in windows:
        for count_column, sign, offset, frame in (
            (f"entering_{days:d}", "+", 0, f"{days} PRECEDING AND 1 PRECEDING"),
            (f"leaving_{days:d}", "-", days, f"1 FOLLOWING AND {days} FOLLOWING"),
        ):
            item_counts[count_column] = F.expr(exclusive_item_count_expr(frame))
            signed_fields = ", ".join(
                f"{sign}{name} AS {name}" for name in (*_SUM_COLUMNS, "sentiment_total")
            )
            key_fields = f"{days} AS window_days, date_add(date, {offset}) AS date"
            delta_exprs.append(
                f"struct({key_fields}, {signed_fields}, {sign}{count_column} AS unique_items)"
            )
    agg_exprs = [
        *sums(*_SUM_COLUMNS, *item_counts),
        f"{_EXACT_SENTIMENT_EXPR} AS sentiment_total",
    ]
    daily_totals = aggregate_by(
        daily.withColumns(item_counts), [*keys, "date"], *agg_exprs
    )
    return daily_totals.selectExpr(*keys, f"inline(array({', '.join(delta_exprs)}))")
