"""Load the reference SQL for each query, written in DuckDB's dialect.

Each statement is in a `.sql` file next to its Spark implementation. The statements favour clarity over scalability,
and the tests validate the Spark jobs against them. `{{name}}` expands to the statement in `name.sql`.
"""

import re
from pathlib import Path


def find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return expand_includes(find_statement_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
