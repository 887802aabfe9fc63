"""Load the plain SQL equivalent of a query."""

import re
from collections.abc import Callable
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\.(\w+)\}\}")


def load_query_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL in ``sql/<name>.sql`` next to the query's module, or None if missing.

    The SQL references tables by their own names. Each ``{{package.name}}`` placeholder expands to
    the named SQL file in that subpackage of ``fieldlake.plans``.
    """
    package = query.__module__.rpartition(".")[0]
    return _load_sql_file(package, query.__name__) if package else None


def _load_sql_file(package: str, name: str) -> str | None:
    sql_file = resources.files(package).joinpath("sql", f"{name}.sql")
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text("utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: _load_sql_file(f"{__package__}.{match[1]}", match[2]), sql
    )
