"""Parsing for the text fields of an order extract: missing values, whitespace, numbers and dates.

Each function takes a column name. Unparseable text returns null and never raises, regardless of the
session's ANSI mode, time zone or date parser policy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import LINE_MONEY

# Missing-value tokens written by spreadsheets and data tools. Matched without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Code points with the Unicode White_Space property.
_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACE_CODES))

_MISSING_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_PADDING = r"\p{IsWhite_Space}*+"
# Capture groups: sign, integer digits, fraction digits, exponent.
_NUMBER = (
    rf"\A{_PADDING}([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?{_PADDING}\z"
)
_YEAR = r"((?!0000)\d{4})"
_TIME_OF_DAY = r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
# Capture groups: month, day and year of M/d/yyyy, then year, month and day of yyyy-MM-dd.
_DATE = rf"{_PADDING}(?:(\d\d?)/(\d\d?)/{_YEAR}|{_YEAR}-(\d\d)-(\d\d)){_TIME_OF_DAY}{_PADDING}"


def any_missing(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null or a missing-value token."""
    return F.expr(" OR ".join(map(_is_missing_sql, columns)))


def is_missing(name: str) -> Column:
    return any_missing([name])


def null_if_missing(name: str) -> Column:
    return F.expr(f"IF({_is_missing_sql(name)}, NULL, `{name}`)")


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def strip(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # Trimming by a set of characters is slow, so skip it when the first and last bytes are visible ASCII.
    last_byte = f"substring(CAST(`{name}` AS binary), -1)"
    is_trimmed = f"`{name}` >= '!' AND `{name}` <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return F.expr(f"IF({is_trimmed}, `{name}`, btrim(`{name}`, '{WHITE_SPACE}'))")


def parse(name: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``: date, int, bigint or ``LINE_MONEY``."""
    if data_type == "date":
        return to_date(name)
    return to_money(name) if data_type == LINE_MONEY else to_integer(name, data_type)


def to_date(name: str) -> Column:
    """Parse a date in ``M/d/yyyy`` or ``yyyy-MM-dd`` format, discarding any time component."""
    # Any other text matches the second alternative with no groups captured, and so becomes '--'.
    return F.expr(
        rf"try_cast(regexp_replace(`{name}`, r'(?s)\A(?:{_DATE}|.*)\z', '$3$4-$1$5-$2$6') AS date)"
    )


def to_money(name: str) -> Column:
    """Parse a number, rounding half to even to four decimal places; null if it overflows ``LINE_MONEY``."""
    return F.expr(
        rf"""
        CASE WHEN `{name}` RLIKE r'\A-?\d{{1,10}}(?:\.\d{{0,4}})?\z' THEN try_cast(`{name}` AS {LINE_MONEY})
             WHEN `{name}` RLIKE r'{_NUMBER}' THEN try_cast(bround({_parse_decimal_sql(name)}, 4) AS {LINE_MONEY}) END"""
    )


def to_integer(name: str, data_type: str) -> Column:
    """Parse a number, truncating toward zero; null if it overflows ``data_type`` (int or bigint)."""
    return F.expr(
        rf"""
        CASE WHEN `{name}` RLIKE r'\A-?\d++\z' THEN try_cast(`{name}` AS {data_type})
             WHEN `{name}` RLIKE r'{_NUMBER}' THEN try_cast({_parse_decimal_sql(name)} AS {data_type}) END"""
    )


def _is_missing_sql(name: str) -> str:
    return f"coalesce(`{name}`, '') IN ({_MISSING_LIST})"


def _parse_decimal_sql(name: str) -> str:
    """Build SQL to parse a number of any length and exponent as a decimal that rounds and truncates identically.

    A plain cast would cause double rounding. Instead, truncate to five decimal places and set the
    sixth to 1 (a sticky digit) if any nonzero digits were dropped.
    """
    sign, whole, fraction, exponent = (
        f"regexp_extract(`{name}`, r'{_NUMBER}', {group})" for group in (1, 2, 3, 4)
    )
    parts = f"""named_struct(
        'sign', {sign},
        'digits', trim(LEADING '0' FROM {whole} || {fraction}),
        'shift', coalesce(try_cast({exponent} AS double), 0) - length({fraction}))"""
    precision = "CAST(least(greatest(length(n.digits) + n.shift + 5, 0), 30) AS int)"
    sticky_digit = (
        f"IF(length(trim(TRAILING '0' FROM n.digits)) > {precision}, '1', '0')"
    )
    unscaled_value = f"n.sign || rpad(n.digits, {precision}, '0') || {sticky_digit}"
    return f"transform(array({parts}), n -> try_cast({unscaled_value} || 'E-6' AS decimal(25,6)))[0]"
