"""Reference SQL for cross-checking query results with DuckDB.

Each package stores its statements in its `sql` directory. They read a data directory's tables as
views of the same names, share no logic with the Spark code and favour readability over performance.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement and expand its subquery placeholders."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
