"""Discovery of named queries and their reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from hailscope import plans

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each ``queries`` module, keyed by name and in topic order."""
    topics = (
        topic.name for topic in pkgutil.iter_modules(plans.__path__) if topic.ispkg
    )
    modules = (import_module(f"{plans.__name__}.{topic}.queries") for topic in topics)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_expected_sql(query: Query) -> str | None:
    """Load a query's reference DuckDB SQL for the default settings, or return None if absent."""
    sql_file = (
        resources.files(inspect.getmodule(query).__package__) / f"{query.__name__}.sql"
    )
    return (
        with_shared_tables(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_tables(sql: str) -> str:
    """Prepend the definitions in ``shared_tables.sql`` to SQL that reads the input tables."""
    shared_sql = (resources.files(plans) / "shared_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql})"
