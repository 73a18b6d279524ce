"""Reference DuckDB SQL for the built-in queries, over views named after the tables.

The statements define the expected query results for the tests and are not written to scale.
Run them with `SET TimeZone = 'UTC'`. `{{name}}` is a placeholder for the subquery in `_name.sql`.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        n.removesuffix(".sql") for n in filenames if n.endswith(".sql") and n[0] != "_"
    )


def load_statement(name: str) -> str:
    """Load a query's SQL and expand its shared subqueries."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the corresponding shared subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement('_' + match[1])})", sql
    )
