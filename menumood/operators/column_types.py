"""Type inference for raw columns, based on all of their values.

Each value is classified as one kind, and a column's state is a bitmask of the kinds observed.
Bitmasks merge with ``bit_or``, which is commutative and associative, so the result is the same
across tasks, files and whole inputs. The inferred type is the narrowest that covers all kinds::

    empty < boolean < text
    empty < integer < double < text
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from menumood.functions.fields import is_number
from menumood.functions.sql import literal
from menumood.operators.grouping import Keys, drop_null_keys, aggregate_by
from menumood.operators.quantiles import describe
from menumood.workspace import checkpoint

_FLAG = 1
_WHOLE = 2
_OTHER_NUMBER = 4
_OTHER_TEXT = 8
# Column type -> (bitmask of accepted kinds, SQL storage type), ordered from narrowest to widest.
COLUMN_TYPES = {
    "empty": (0, "string"),
    "boolean": (_FLAG, "boolean"),
    "integer": (_WHOLE, "bigint"),
    "double": (_WHOLE | _OTHER_NUMBER, "double"),
    "text": (_FLAG | _WHOLE | _OTHER_NUMBER | _OTHER_TEXT, "string"),
}


def _value_kind_expr(text: str) -> str:
    return f"""CASE WHEN {text} IN ('True', 'False') THEN {_FLAG}
        WHEN NOT {is_number(text)} THEN {_OTHER_TEXT}
        WHEN contains({text}, '.') OR try_cast({text} AS bigint) IS NULL THEN {_OTHER_NUMBER}
        ELSE {_WHOLE} END"""


def _narrowest_type_expr(kinds: str) -> str:
    cases = [
        f"WHEN {kinds} & ~{type_mask} = 0 THEN '{name}'"
        for name, (type_mask, _) in COLUMN_TYPES.items()
    ]
    return f"CASE {' '.join(cases)} END"


def count_values(
    records: DataFrame,
    values_expr: str,
    column_names: Sequence[str],
    headers: DataFrame,
) -> DataFrame:
    """Count values as ``weight`` per ``file_name``, column ``name``, ``kind`` and ``number``.

    ``values_expr`` is an array of each record's raw values for ``column_names``. Non-numeric values
    are only counted, so no raw text is shuffled. Named columns in each file's ``header`` in
    ``headers`` are included even if they have no values.
    """
    cells = drop_null_keys(
        records.selectExpr("file_name", f"posexplode({values_expr}) AS (place, text)"),
        "text",
    )
    classified = cells.selectExpr(
        "file_name",
        "place",
        f"{_value_kind_expr('text')} AS kind",
        f"IF(kind IN ({_WHOLE}, {_OTHER_NUMBER}), double(text), NULL) AS number",
    )
    name_expr = f"CAST(array({', '.join(map(literal, column_names))}) AS array<string>)[place] AS name"
    counts = aggregate_by(classified, classified.columns, "count(*) AS weight")
    header_placeholders = headers.selectExpr(
        "file_name", "explode(array_remove(header, ''))", "0", "NULL", "0"
    )
    return counts.selectExpr("file_name", name_expr, "kind", "number", "weight").union(
        header_placeholders
    )


def profile_columns(counts: DataFrame, keys: Keys = ()) -> DataFrame:
    """Infer ``column_type`` from ``count_values`` output, per file and overall (null ``file_name``).

    ``n`` counts a column's values and ``numbers`` the plain decimals among them. Mean, standard
    deviation, min, max and exact quartiles cover those numbers even in a text column, so a mostly
    numeric column with a few malformed values is still profiled.
    """
    # File names are never empty, so the empty string is a safe sentinel for "all files".
    scoped = checkpoint(counts).selectExpr(
        "* EXCEPT (file_name)", "explode(array(file_name, '')) AS scope"
    )
    group_cols = [*keys, "scope", "name"]
    types = aggregate_by(
        scoped, group_cols, "bit_or(kind) AS kinds", "sum(weight) AS n_values"
    )
    stats = describe(scoped.drop("kind"), group_cols, "weight").drop("column_name")
    return types.join(stats, group_cols).selectExpr(
        *keys,
        "nullif(scope, '') AS file_name",
        "name AS column_name",
        f"{_narrowest_type_expr('kinds')} AS column_type",
        "n_values AS n",
        "n AS numbers",
        *stats.drop(*group_cols, "n").columns,
    )
