"""Reference SQL definitions of the queries.

Most queries have one in their package's `sql` folder. Definitions run on DuckDB against views named after the tables
and use the default parameters. They favour clarity over performance, and the tests check the Spark implementations
against them. A `{{name}}` placeholder includes another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return the SQL definition of `name` with all placeholders expanded."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each `{{name}}` placeholder with its definition as a parenthesized subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
