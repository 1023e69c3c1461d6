"""Reference SQL implementations of the queries (DuckDB dialect).

The statements are written for clarity, not for scale, and the tests compare each query with its
reference SQL. ``{{name}}`` is a placeholder for the subquery in ``sql/shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_sql(name: str) -> str:
    """Load a query's SQL and expand its shared subqueries. Tables use their dataset names."""
    template = _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(f'shared/{match[1]}')})",
        template,
    )
