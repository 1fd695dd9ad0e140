"""Brute-force DuckDB SQL reference implementations, used to cross-check the queries that have an exact result."""

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the reference SQL for a function in :mod:`tallypress.llm.queries`. The SQL refers to tables by name."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
