"""DuckDB SQL reference implementations of the queries, used to validate the Spark jobs.

Statements read the input tables as views. A ``$name`` placeholder expands to the statement in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return self-contained SQL for the named query. Its timestamps are in UTC."""
    return inline_statements(_SQL_FILES[name].read_text())


def inline_statements(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$(\w+)", lambda match: f"({load_statement(match[1])})", sql)
