"""SQL expressions for casting raw string fields to typed values."""

from menumood.functions.sql import is_in, literal

# Strings that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

_INTEGER_PATTERN = literal(r"\A *-?\d+(?:\.0+)? *\z")
_DECIMAL_PATTERN = literal(r"\A *-?\d+(?:\.\d+)? *\z")


def nullify_markers(field: str) -> str:
    """Replace null markers with null, leaving other values unchanged."""
    return f"IF({is_in(field, NULL_MARKERS)}, NULL, {field})"


def is_number(field: str) -> str:
    """Check whether the field is a plain decimal of any size, ignoring surrounding spaces."""
    return f"({field} RLIKE {_DECIMAL_PATTERN})"


def cast_field(field: str, data_type: str, is_flag: bool = False) -> str:
    """Cast the field to SQL type ``data_type``, returning null for invalid values.

    Numbers must be plain decimals, and whole for an integer type, so ``5.0`` is 5 while ``5.5``,
    ``1e3`` and ``inf`` are null. With ``is_flag``, integer types also parse ``True`` as 1 and
    ``False`` as 0.
    """
    if data_type == "string":
        return nullify_markers(field)
    if data_type in ("int", "bigint"):
        boolean_cases = (
            f"WHEN {field} = 'True' THEN '1' WHEN {field} = 'False' THEN '0'"
            if is_flag
            else ""
        )
        integer_case = f"WHEN {field} RLIKE {_INTEGER_PATTERN} THEN substring_index({field}, '.', 1)"
        return f"try_cast(CASE {boolean_cases} {integer_case} END AS {data_type})"
    if data_type == "double" or data_type.startswith("decimal"):
        return f"try_cast(IF({is_number(field)}, {field}, NULL) AS {data_type})"
    return f"try_cast({nullify_markers(field)} AS {data_type})"
