"""Ad hoc SQL over the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Match quoted text first so that parameter markers inside it are not expanded.
_IN_LIST_PATTERN = re.compile(
    r"""(['"`])(?:\\.|(?!\1).)*\1|\bIN\s*\(\s*:(?P<name>\w+)\s*\)""",
    re.IGNORECASE | re.DOTALL,
)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run ``query`` with parameters bound to its ``:name`` markers, which prevents SQL injection.

    A list in ``city IN (:cities)`` is expanded to one marker per value to allow predicate pushdown. Anywhere
    else it is bound as an array.
    """
    bound_params = {
        name: list(value) if isinstance(value, (tuple, set, frozenset)) else value
        for name, value in (parameters or {}).items()
    }

    def expand_in_list(match: re.Match) -> str:
        if not isinstance(items := bound_params.get(match["name"]), list):
            return match[0]
        item_params = {f"{match['name']}__{i}": item for i, item in enumerate(items)}
        bound_params.update(item_params)
        return f"IN ({', '.join(f':{name}' for name in item_params) or 'SELECT NULL WHERE false'})"

    return spark.sql(_IN_LIST_PATTERN.sub(expand_in_list, query), args=bound_params)
