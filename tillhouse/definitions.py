"""Reference SQL definitions of job results, used to document and validate the Spark code.

The queries run on DuckDB over the source tables and favour clarity over scalability. Each is named
after its job and stored in the adjacent `sql` directory. A `$name` placeholder expands to another
query. Queries whose names start with an underscore are not full job results: they are subqueries
or exact baselines for validating estimates.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return [name for name in _files() if not name.startswith("_")]


def get_sql_definition(name: str) -> str:
    """Return the named SQL query with its placeholders recursively expanded."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{get_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
