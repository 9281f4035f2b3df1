"""Streaming jobs over raw order lines, using the same cleaning operators as the batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.cleaning import clean_sales, find_rejected_lines
from orderloom.operators.frames import first_per_key
from orderloom.schemas import CUSTOMERS, LINE_TYPES, RAW_LINES, Table
from orderloom.streaming.runtime import StreamWorkspace

CLEAN_LINES = Table("clean_lines", {"line_no": "bigint", **LINE_TYPES})
REJECTED_LINES = Table(
    "quarantined_lines",
    {
        **RAW_LINES.types,
        "reason": "string",
        "field_name": "string",
        "raw_value": "string",
    },
)
CUSTOMER_DIMENSION = Table(
    CUSTOMERS.name, {**CUSTOMERS.types, "first_line_no": "bigint"}, CUSTOMERS.key
)


def clean_ingest(raw: DataFrame, home: StreamWorkspace) -> list[StreamingQuery]:
    """Append valid lines to the clean table, and quarantine invalid lines with a rejection reason."""
    return [
        home.append(CLEAN_LINES, clean_sales(raw)),
        home.append(REJECTED_LINES, find_rejected_lines(raw)),
    ]


def customer_dimension(raw: DataFrame, home: StreamWorkspace) -> list[StreamingQuery]:
    """Upsert each customer's attributes from their lowest-numbered line, regardless of arrival order."""
    lines = clean_sales(raw).withColumnRenamed("line_no", "first_line_no")
    first_lines = first_per_key(
        lines, CUSTOMERS.key, ["first_line_no"], CUSTOMER_DIMENSION.attributes
    )
    return [home.upsert(CUSTOMER_DIMENSION, first_lines)]
