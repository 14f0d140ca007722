"""Independent DuckDB SQL implementations of the queries, used to validate their results.

A query's SQL is stored as `sql/<query name>.sql` in the query's own package. A `{{package/name}}`
include is replaced with the contents of that package's `sql/<name>.sql`.
"""

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _sql_file(package: str, name: str) -> Traversable:
    return resources.files(f"tallywing.{package}") / "sql" / f"{name}.sql"


def _expand_includes(file: Traversable) -> str:
    sql = file.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)/(\w+)}}",
        lambda match: _expand_includes(_sql_file(*match.groups())),
        sql,
    )


def equivalent_sql(query: Callable) -> str | None:
    """Return the equivalent SQL for a function in a `queries` module, or None if there is none."""
    module_match = re.fullmatch(r"tallywing\.(\w+)\.queries", query.__module__)
    file = module_match and _sql_file(module_match[1], query.__name__)
    return _expand_includes(file) if file and file.is_file() else None
