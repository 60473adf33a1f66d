"""Reference SQL definitions of each job's expected output.

A job's definition is the `.sql` file with the same name, stored next to its code. The queries target DuckDB
and favor simplicity over scalability. The tests compare each job's output against its query.
A `{{name}}` placeholder expands to another definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return a job's SQL with placeholders expanded. The query reads views named after the job's input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
