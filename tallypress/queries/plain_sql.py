"""Reference implementations of the queries in DuckDB SQL, used to verify their results independently.

``sql/<query>.sql`` references the input tables by name. A first-line directive ``-- uses: a, b as c``
lists the shared views in ``sql/views`` that it depends on. For approximate queries,
``sql/exact_columns`` defines the expected rows, limited to the columns with exact values.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_DIRECTIVE = "-- uses:"


def names(subdir: str = "") -> list[str]:
    """List the queries that have a SQL file in ``sql`` or in the given subdirectory."""
    return sorted(path.stem for path in (_SQL_DIR / subdir).glob("*.sql"))


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Recursively resolve the view definitions that a statement uses, in dependency order."""
    first_line = sql.partition("\n")[0]
    if not first_line.startswith(_USES_DIRECTIVE):
        return {}
    views = {}
    for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
        name, _, alias = dependency.strip().partition(" as ")
        definition = (_SQL_DIR / "views" / f"{name}.sql").read_text(encoding="utf-8")
        views |= _resolve_view_dependencies(definition) | {alias or name: definition}
    return views


def load_statement(name: str) -> str:
    """Load a query as a single self-contained SQL statement."""
    return prepend_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_views(sql: str) -> str:
    """Prepend the shared views that a statement uses as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{definition})"
        for view, definition in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
