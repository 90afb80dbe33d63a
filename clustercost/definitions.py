"""Reference SQL definitions of the queries, used by the tests to validate the Spark jobs.

Each package keeps DuckDB statements in its ``sql`` directory. They define a query's expected result
as simply as possible, without regard for scale. ``{{name}}`` inlines another file as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the SQL for the query ``name``, recursively expanding subquery placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", template
    )
