"""TSV parsing: split lines into fields and normalize headers to column names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.fields import WHITE_SPACE

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Header word separators that are normalized to underscores.
WORD_SEPARATORS = " -/"
# Maps headers written without separators, such as "OrderID", to their column names.
HEADER_ALIASES = {
    "rowid": "row_id",
    "orderid": "order_id",
    "orderdate": "order_date",
    "shipdate": "ship_date",
    "shipmode": "ship_mode",
    "customerid": "customer_id",
    "customername": "customer_name",
    "postalcode": "postal_code",
    "productid": "product_id",
    "subcategory": "sub_category",
    "productname": "product_name",
}

# Column names are plain ASCII, so only ASCII letters need lowercasing.
_HEADER_TRANSLATION = (
    ascii_uppercase + WORD_SEPARATORS,
    ascii_lowercase + "_" * len(WORD_SEPARATORS),
)
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def normalize_name(header: str) -> str:
    """The field name that a header spelling stands for: ``' Sub-Category'`` gives ``sub_category``."""
    name = header.strip(WHITE_SPACE).translate(str.maketrans(*_HEADER_TRANSLATION))
    return HEADER_ALIASES.get(name, name)


def parse_header(line: Column) -> Column:
    """Split a header line into column names, normalized as in :func:`normalize_name`."""
    aliases = F.expr(
        "map("
        + ", ".join(f"'{alias}', '{name}'" for alias, name in HEADER_ALIASES.items())
        + ")"
    )

    def normalize(header: Column) -> Column:
        name = F.translate(F.btrim(header, F.lit(WHITE_SPACE)), *_HEADER_TRANSLATION)
        return F.coalesce(F.try_element_at(aliases, name), name)

    return F.transform(split_fields(strip_byte_order_mark(line)), normalize)


def strip_byte_order_mark(line: Column) -> Column:
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def has_content(line: Column) -> Column:
    """Return whether the line contains anything other than spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) != ""


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them.

    A quoted field may contain tabs and escapes inner quotes by doubling them. Other quotes and
    backslashes are treated as literal text, as is a field with malformed quoting.
    """

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    return F.when(
        _has_quoted_field(line), F.transform(_split_raw_fields(line), unquote)
    ).otherwise(F.split(line, "\t"))


def count_fields(line: Column) -> Column:
    """Count the fields :func:`split_fields` would return, splitting only lines that have quoted fields."""
    tab_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))
    return F.when(_has_quoted_field(line), F.size(_split_raw_fields(line))).otherwise(
        tab_count + 1
    )


def _has_quoted_field(line: Column) -> Column:
    return line.startswith('"') | line.contains('\t"')


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(rf"({_QUOTED_FIELD_PATTERN}|[^\t]*+)\t"), 1
    )
