"""Parse and clean raw order lines. These transformations never shuffle and also support streaming.

Columns beyond the 21 required fields, such as a line's position in its source, pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import fields
from orderloom.functions.delimited import normalize_name
from orderloom.operators.frames import with_pushdown_barrier
from orderloom.schemas import LINE_FIELDS, LINE_MONEY, LINE_TYPES

DATE_COLUMNS = ("order_date", "ship_date")
# order_id is preserved exactly as received.
TRIM_COLUMNS = tuple(
    name
    for name, dtype in LINE_TYPES.items()
    if dtype == "string" and name != "order_id"
)
# Fields that must parse, keyed by the rejection reason reported on failure.
PARSE_CHECKS = {
    "bad_row_id": ("row_id",),
    "bad_date": DATE_COLUMNS,
    "bad_number": ("sales", "quantity", "profit"),
}


class MissingColumnsError(KeyError):
    """Raised when an extract lacks required columns. ``columns`` lists all of them in declared order."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Missing required columns: {', '.join(columns)}")
        self.columns = list(columns)


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Normalize headers such as ``Row ID`` to field names, keeping the first column when names collide."""
    names = [normalize_name(header) for header in raw.columns]
    unique_names = [
        name if names.index(name) == index else f"_repeat_{index}"
        for index, name in enumerate(names)
    ]
    return (
        raw
        if unique_names == raw.columns
        else raw.toDF(*unique_names).drop(*set(unique_names).difference(names))
    )


def require_columns(raw: DataFrame, required: Sequence[str] = LINE_FIELDS) -> DataFrame:
    existing_cols = set(raw.columns)
    if missing_cols := [name for name in required if name not in existing_cols]:
        raise MissingColumnsError(missing_cols)
    return raw


def normalize_extract(raw: DataFrame) -> DataFrame:
    """Normalize column names, check that the required fields exist and cast them to strings."""
    df = require_columns(normalize_columns(raw))
    cols_to_cast = [
        name for name, dtype in df.dtypes if name in LINE_TYPES and dtype != "string"
    ]
    return (
        df.withColumns({name: F.col(name).cast("string") for name in cols_to_cast})
        if cols_to_cast
        else df
    )


def parse_field(name: str) -> Column:
    """Parse a date or numeric field to its schema type, returning null on failure."""
    return fields.parse(name, LINE_TYPES[name])


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop lines with a missing field. This runs before trimming, so whitespace-only values are not missing."""
    return raw.filter(~fields.any_missing(LINE_FIELDS))


def cast_integers(lines: DataFrame) -> DataFrame:
    return _parse_columns(lines, "row_id", "quantity")


def parse_dates(lines: DataFrame) -> DataFrame:
    return _parse_columns(lines, *DATE_COLUMNS)


def coerce_measures(lines: DataFrame) -> DataFrame:
    return _parse_columns(lines, "sales", "profit")


def default_discount(lines: DataFrame) -> DataFrame:
    """Parse the discount, defaulting unparseable values such as ``promo`` to zero instead of rejecting the line."""
    return lines.withColumn(
        "discount", F.coalesce(parse_field("discount"), F.lit(0).cast(LINE_MONEY))
    )


def trim_text(lines: DataFrame) -> DataFrame:
    return lines.withColumns({name: fields.strip(name) for name in TRIM_COLUMNS})


def drop_unreadable(lines: DataFrame) -> DataFrame:
    """Drop typed lines with a date or number that failed to parse."""
    parsed_cols = [name for names in PARSE_CHECKS.values() for name in names]
    return with_pushdown_barrier(lines, *parsed_cols).filter(
        ~fields.any_null(parsed_cols)
    )


def positive_sales(lines: DataFrame) -> DataFrame:
    return lines.filter("sales > 0")


def parse_lines(raw: DataFrame) -> DataFrame:
    """Drop incomplete lines and parse the rest. Unparseable values become null, or zero for the discount."""
    return (
        normalize_extract(raw)
        .transform(drop_incomplete)
        .transform(cast_integers)
        .transform(parse_dates)
        .transform(coerce_measures)
        .transform(default_discount)
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Drop invalid lines and trim text. Separate from parsing so that jobs can inspect the intermediate result."""
    return (
        parsed_lines.transform(drop_unreadable)
        .transform(positive_sales)
        .transform(trim_text)
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Return the valid lines of ``raw``, parsed and trimmed. Duplicates, losses and out-of-range discounts are kept."""
    return filter_valid_lines(parse_lines(raw))


def find_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that :func:`clean_sales` drops, with their raw values and first validation error.

    The error is reported in ``reason``, ``field_name`` and ``raw_value``.
    """
    checks = [
        *(
            _fault("missing_field", name, fields.is_missing(name))
            for name in LINE_FIELDS
        ),
        *(
            _fault(reason, name, parse_field(name).isNull())
            for reason, names in PARSE_CHECKS.items()
            for name in names
        ),
        _fault("sales_not_positive", "sales", parse_field("sales") <= 0),
    ]
    checked_df = with_pushdown_barrier(
        normalize_extract(raw).withColumn("_fault", F.coalesce(*checks)), "_fault"
    )
    return checked_df.filter("_fault IS NOT NULL").selectExpr(
        "* EXCEPT (_fault)", "_fault.*"
    )


def _fault(reason: str, name: str, condition: Column) -> Column:
    return F.when(
        condition,
        F.expr(
            f"struct('{reason}' AS reason, '{name}' AS field_name, {name} AS raw_value)"
        ),
    )


def _parse_columns(lines: DataFrame, *names: str) -> DataFrame:
    return lines.withColumns({name: parse_field(name) for name in names})
