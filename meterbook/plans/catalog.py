"""Look up the predefined queries and their reference SQL by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    "reports",
    "ratios",
    "inventory",
    "sizing",
    "feeds",
    "billing",
    "audits",
    "storage",
    "compute",
    "streams",
    "forecasts",
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions of the topic modules, keyed by name, in definition order."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPIC_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's default result, or None if the result is not exact."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
