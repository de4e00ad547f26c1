"""Helpers for safely building Spark SQL fragments."""

import re
from collections.abc import Iterable, Sequence

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build an escaped string literal. Braces are escaped too, since Spark expands ``${...}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def is_in(value: str, options: Iterable[str]) -> str:
    """Build a predicate that checks whether ``value`` is one of the strings in ``options``."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by ``keys``, with optional ordering and frame."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"
