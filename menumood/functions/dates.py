"""SQL expressions for date parsing and for weekday and month names."""

from menumood.functions.sql import literal

# Dates outside this year range are invalid. This also caps any table with one row per day at
# 213,301 rows, so daily tables are safe to broadcast and a daily series fits in a single task.
MIN_YEAR = 1678
MAX_YEAR = 2261

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ISO_DATE_PATTERN = literal(
    r"\A\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_US_DATE_PATTERN = literal(r"\A(\d\d?)/(\d\d?)/(\d{4})\z")
_SLASH_DATE_PREFIX_PATTERN = literal(r"\A *(\d\d?)/(\d\d?)/")


def parse_date(text: str) -> str:
    """Parse ``text`` as a date, returning null if it is invalid.

    Accepts ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, and
    ``M/d/yyyy``. Surrounding spaces are ignored. The CASE validates the format and the cast
    validates the calendar date. The first branch is a fast path that skips the regex for plain
    ISO dates, which make up nearly all rows.
    """
    trimmed = f"trim({text})"
    in_year_range = f"BETWEEN '{MIN_YEAR}' AND '{MAX_YEAR}'"
    return f"""try_cast(CASE
        WHEN octet_length({text}) = 10 AND instr({text}, '-') = 5 AND substr({text}, 8, 1) = '-'
            AND substr({text}, 10, 1) BETWEEN '0' AND '9'
            AND {text} > '{MIN_YEAR}' AND {text} < '{MAX_YEAR + 1}'
            THEN {text}
        WHEN {trimmed} RLIKE {_ISO_DATE_PATTERN} AND substr({trimmed}, 1, 4) {in_year_range}
            THEN {trimmed}
        WHEN {trimmed} RLIKE {_US_DATE_PATTERN} AND substr({trimmed}, -4) {in_year_range}
            THEN regexp_replace({trimmed}, {_US_DATE_PATTERN}, '$3-$1-$2')
        END AS DATE)"""


def swap_day_and_month(text: str) -> str:
    """Swap the day and month of a slash-separated date, leaving other text unchanged."""
    return f"regexp_replace({text}, {_SLASH_DATE_PREFIX_PATTERN}, '$2/$1/')"


def to_date_or_null(value: str, data_type: str) -> str:
    """Convert a value of SQL type ``data_type`` to a date, or null if invalid. Drops the time."""
    if data_type == "date" or data_type.startswith("timestamp"):
        return (
            f"IF(year({value}) BETWEEN {MIN_YEAR} AND {MAX_YEAR}, date({value}), NULL)"
        )
    return parse_date(value if data_type == "string" else f"string({value})")


def to_date_strict(value: str, data_type: str) -> str:
    """Like ``to_date_or_null``, but fail the job on an invalid or null date."""
    message = f"concat('Unreadable date: ', coalesce(string({value}), 'null'))"
    return f"coalesce({to_date_or_null(value, data_type)}, raise_error({message}))"


def iso_weekday(date: str) -> str:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return f"(weekday({date}) + 1)"


def weekday_name(weekday: str) -> str:
    """Return the full English name for an ``iso_weekday`` number."""
    return f"elt({weekday}, {', '.join(map(literal, WEEKDAYS))})"


def month_name(month: str) -> str:
    """Return the full English name for a month number from 1 to 12."""
    return f"elt({month}, {', '.join(map(literal, MONTHS))})"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"
