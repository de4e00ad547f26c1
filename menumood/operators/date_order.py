"""Infer whether slash-separated dates are day-first or month-first, by majority vote per file.

``03/04/2024`` is ambiguous, but ``31/01/2024`` is valid in only one order. Each unambiguous record
votes for its order, and the majority applies to all slash-separated dates in the file. Votes are
summed, so the result is independent of record order and of other files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions.dates import parse_date, swap_day_and_month
from menumood.operators.cleaning import with_parsed_date
from menumood.operators.grouping import Keys, aggregate_by
from menumood.operators.skew import lookup_join

FILE_KEYS = ("file_name",)


def infer_date_orders(records: DataFrame, keys: Keys = FILE_KEYS) -> DataFrame:
    """Infer ``date_order`` from ``date`` per ``keys``, with ``month_votes`` and ``day_votes``.

    The order is ``month_first`` or ``day_first``, ``tie`` if the vote counts are equal, and
    ``unknown`` if there are no votes.
    """
    month_first_date = parse_date("date")
    day_first_date = parse_date(swap_day_and_month("date"))
    vote_expr = f"IF(contains(date, '/'), int({day_first_date} IS NULL) - int({month_first_date} IS NULL), 0) AS vote"
    votes = aggregate_by(
        records.selectExpr(*keys, vote_expr),
        keys,
        "count_if(vote > 0) AS month_votes",
        "count_if(vote < 0) AS day_votes",
    )
    date_order_expr = """CASE WHEN month_votes > day_votes THEN 'month_first'
        WHEN day_votes > month_votes THEN 'day_first'
        WHEN day_votes > 0 THEN 'tie' ELSE 'unknown' END"""
    return votes.selectExpr(
        *keys, f"{date_order_expr} AS date_order", "month_votes", "day_votes"
    )


def month_first(
    records: DataFrame, date_orders: DataFrame, keys: Keys = FILE_KEYS
) -> DataFrame:
    """Rewrite slash-separated dates in day-first files as month-first, which all operators expect.

    Dates valid only in the minority order then fail to parse. The lookup table holds only the keys
    of day-first files.
    """
    day_first_keys = date_orders.filter("date_order = 'day_first'").selectExpr(
        *keys, "true AS _day_first"
    )
    normalized_date = F.expr(f"IF(_day_first, {swap_day_and_month('date')}, date)")
    flagged = lookup_join(records, day_first_keys, keys, "left")
    return flagged.withColumn("date", normalized_date).drop("_day_first")


def count_records_by_file_and_day(
    normalized: DataFrame, date_orders: DataFrame, keys: Keys = FILE_KEYS
) -> DataFrame:
    """Count ``records`` per file and date (null if invalid), joined with each file's date order.

    ``normalized`` is the output of ``month_first``.
    """
    parsed = with_parsed_date(normalized.select(*keys, "date"))
    return aggregate_by(parsed, [*keys, "date"], "count(*) AS records").join(
        date_orders, list(keys)
    )
