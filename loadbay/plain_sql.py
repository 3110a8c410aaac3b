"""Load the DuckDB SQL reference implementations that tests compare query results against."""

import inspect
from collections.abc import Callable
from pathlib import Path

_TERMS_SQL_PATH = Path(__file__).with_name("terms.sql")


def read_query_sql(query: Callable) -> str | None:
    """Read the reference SQL from ``<query name>.sql`` next to the query's module, if it exists."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Wrap a statement so that it can reference the shared relations defined in ``terms.sql``."""
    return f"{_TERMS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
