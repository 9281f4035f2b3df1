"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import (
    analytics,
    dashboard,
    incremental,
    ingestion,
    loading,
    models,
    quality,
    reporting,
    streaming,
)

QUERY_MODULES = (
    ingestion,
    loading,
    reporting,
    quality,
    dashboard,
    incremental,
    streaming,
    analytics,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name, in definition order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
