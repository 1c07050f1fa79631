"""Reference SQL statements that define each query's expected result independently of Spark.

Statements are stored in the ``sql`` directory next to the query's code and run in DuckDB against
the input tables. A ``${name}`` placeholder includes the full statement from ``name.sql``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL statement by name and expand its includes."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` in ``sql`` with the named statement."""
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_statement(match[1])}", sql)
