"""Date parsing and revenue calculation: the first processing step for sales and posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menumood.functions import dates
from menumood.functions.sql import literal
from menumood.schemas import FLAG_COLUMNS, require_columns

AMOUNT_COLUMNS = ("actual_selling_price", "quantity_sold")


def parse_date_expr(df: DataFrame) -> str:
    """Build the SQL expression that parses ``df``'s ``date`` column, whatever its data type."""
    require_columns(df, ["date"])
    return dates.to_date_or_null("date", dict(df.dtypes)["date"])


def with_iso_dates(df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Rewrite date strings matching one of the Spark datetime ``formats`` as ``yyyy-MM-dd``.

    Use this to accept additional formats or to override built-in ones, as ``d/M/yyyy`` does.
    """
    parse_exprs = [
        f"string(try_to_date(trim(date), {literal(fmt)}))" for fmt in formats
    ]
    return df.withColumn(
        "date", F.expr(f"coalesce({', '.join([*parse_exprs, 'date'])})")
    )


def with_parsed_date(df: DataFrame) -> DataFrame:
    """Replace ``date`` with its parsed value, or null if it is invalid."""
    # Wrap in a generator so the date is parsed once, rather than again in every filter on it.
    return df.withColumn("date", F.expr(f"explode(array({parse_date_expr(df)}))"))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse ``date`` and keep only the rows where it is valid."""
    return with_parsed_date(df).filter("date IS NOT NULL")


def filter_invalid_dates(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_dates`` drops, unchanged."""
    return df.filter(f"{parse_date_expr(df)} IS NULL")


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``sales``: price times quantity, unrounded, and null if either is null."""
    require_columns(sales, AMOUNT_COLUMNS)
    return sales.withColumn("sales", F.expr(" * ".join(AMOUNT_COLUMNS)))


def _normalize_values(sales: DataFrame) -> DataFrame:
    """Convert NaN amounts to null and boolean flags to 1 and 0, as the operators expect."""
    replacements = {}
    for name, dtype in sales.dtypes:
        if name in AMOUNT_COLUMNS and dtype in ("float", "double"):
            replacements[name] = F.expr(f"nanvl({name}, NULL)")
        elif name in FLAG_COLUMNS and dtype == "boolean":
            replacements[name] = F.expr(f"bigint({name})")
    return sales.withColumns(replacements) if replacements else sales


def clean_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid date and add revenue. Duplicates and other columns are preserved."""
    return with_revenue(filter_valid_dates(_normalize_values(sales)))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add weekday name, month name, calendar year and ISO week columns."""
    return df.withColumns(
        {
            "day_of_week": F.expr(dates.weekday_name(dates.iso_weekday("date"))),
            "month": F.expr(dates.month_name("month(date)")),
            "year": F.expr("year(date)"),
            "week": F.expr("weekofyear(date)"),
        }
    )
