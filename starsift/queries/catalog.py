"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    estimates,
    feed,
    files,
    keywords,
    learning,
    quality,
    report,
    sentiment,
    streams,
    themes,
    trends,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feed,
    files,
    quality,
    sentiment,
    themes,
    keywords,
    warehouse,
    report,
    trends,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def statement_of(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
