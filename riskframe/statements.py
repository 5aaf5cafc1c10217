"""Reference DuckDB SQL statements that specify and independently validate each job's result.

Each statement is in the ``sql`` folder next to its job and refers to the source tables by name.
``{{name}}`` includes the statement with that name. Statements infer a table's columns from its rows, so unlike
the jobs they do not define the columns for an empty table.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FILES = {
    sql_file.name.removesuffix(".sql"): sql_file
    for package in ("riskframe.plans", "riskframe.streaming")
    for sql_file in (files(package) / "sql").iterdir()
}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether the job has reference SQL. Estimates and fitted models cannot be specified in SQL."""
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Return a job's SQL with its includes expanded recursively."""
    return _INCLUDE_PATTERN.sub(
        lambda match: render_statement(match[1]), _SQL_FILES[name].read_text("utf-8")
    )
