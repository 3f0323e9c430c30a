"""Equivalent DuckDB SQL for some of the text queries, run against the tables registered as views."""

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text()
