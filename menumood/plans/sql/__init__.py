"""Reference DuckDB SQL for the named queries, one file per query.

The statements favour readability over performance, and the tests compare each query with its
reference SQL. Tables are referenced by name. A ``{{name}}`` placeholder expands to the contents of
``parts/name.sql``, falling back to the statement of the query with that name.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def expand_fragments(statement: str) -> str:
    """Recursively replace the placeholders in a statement with their SQL fragments."""

    def expand_placeholder(match: re.Match) -> str:
        fragment_file = _SQL_DIR / "parts" / f"{match[1]}.sql"
        query_file = _SQL_DIR / f"{match[1]}.sql"
        return f"(\n{expand_fragments((fragment_file if fragment_file.is_file() else query_file).read_text('utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", expand_placeholder, statement)


def load_statements() -> dict[str, str]:
    """Load and expand every reference SQL statement, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): expand_fragments(file.read_text("utf-8"))
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
