"""Schema definitions for all input and stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

LINE_MONEY = "decimal(14,4)"
TOTAL_MONEY = "decimal(24,4)"


class Partitioning(NamedTuple):
    """Partition spec in which ``expression`` derives an integer partition value from the ``source`` column."""

    name: str
    source: str
    expression: str


def partition_by_day(column: str) -> Partitioning:
    return Partitioning("day", column, f"unix_date(date({column}))")


def partition_by_number_range(column: str) -> Partitioning:
    """Partition by numeric ID range, so a batch of recently assigned IDs touches few partitions."""
    return Partitioning("id_range", column, f"pmod({column} DIV 100000000, 1024)")


def partition_by_text_range(column: str) -> Partitioning:
    """Like :func:`partition_by_number_range`, for string IDs that end in a sequence number."""
    return Partitioning(
        "id_range", column, f"pmod(hash(left({column}, length({column}) - 7)), 64)"
    )


BY_ORDER_MONTH = Partitioning(
    "order_month", "order_date", "100 * year(order_date) + month(order_date)"
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, ordered columns with SQL types, and primary key.

    ``sorted_by`` lists the columns that readers filter on. Files are sorted by them to enable page skipping.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame, *exprs: str) -> DataFrame:
        """Select and cast the columns of ``df`` to match this table's schema, then append any ``exprs``."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            ),
            *exprs,
        )

    def as_stored(self, df: DataFrame, *exprs: str) -> DataFrame:
        """Apply :meth:`conform` and add the partition column, if any.

        If ``df`` lacks the source column, the partition value is null. The null partition is never pruned.
        """
        if not self.partitioning:
            return self.conform(df, *exprs)
        name, source, expression = self.partitioning
        return self.conform(
            df,
            f"bigint({expression if source in df.columns else 'NULL'}) AS {name}",
            *exprs,
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# The 21 required fields of an order extract, in schema order, with their types after cleaning.
LINE_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": LINE_MONEY,
    "quantity": "int",
    "discount": LINE_MONEY,
    "profit": LINE_MONEY,
}
LINE_FIELDS = tuple(LINE_TYPES)

# Order-level columns, which must be identical across all lines of an order.
ORDER_HEADER = (
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "segment",
    "country",
    "city",
    "state",
    "region",
)

_HEADER_TYPES = {name: LINE_TYPES[name] for name in ORDER_HEADER}
_ITEM_MEASURES = {
    "sales_amount": LINE_MONEY,
    "quantity": "int",
    "discount": LINE_MONEY,
    "profit": LINE_MONEY,
}

CUSTOMERS = Table(
    "dim_customers",
    _string_columns(
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "city",
        "state",
        "postal_code",
        "region",
    ),
    ("customer_id",),
    partitioning=partition_by_text_range("customer_id"),
)
PRODUCTS = Table(
    "dim_products",
    _string_columns("product_id", "product_name", "category", "sub_category"),
    ("product_id",),
)
ORDERS = Table(
    "fact_orders",
    {
        "order_id": "string",
        **_HEADER_TYPES,
        "item_count": "bigint",
        "sales_total": TOTAL_MONEY,
        "profit_total": TOTAL_MONEY,
    },
    ("order_id",),
    sorted_by=("order_date",),
    partitioning=BY_ORDER_MONTH,
)
# Order lines have no date column, so they are partitioned by the month of their parent order.
ITEMS = Table(
    "fact_order_items",
    {
        "item_id": "bigint",
        **_string_columns("order_id", "product_id"),
        **_ITEM_MEASURES,
    },
    ("item_id",),
    partitioning=BY_ORDER_MONTH,
)

DAILY_SALES = Table(
    "daily_sales",
    {
        "order_date": "date",
        "orders_count": "bigint",
        "revenue": TOTAL_MONEY,
        "profit": TOTAL_MONEY,
        "avg_order_value": TOTAL_MONEY,
    },
    ("order_date",),
    sorted_by=("order_date",),
)
TOP_PRODUCTS = Table(
    "top_products",
    {
        **PRODUCTS.types,
        "units_sold": "bigint",
        "revenue": TOTAL_MONEY,
        "profit": TOTAL_MONEY,
    },
    ("product_id",),
)
CUSTOMER_SUMMARY = Table(
    "customer_summary",
    {
        **_string_columns("customer_id", "customer_name", "city", "state"),
        "orders_count": "bigint",
        "lifetime_value": TOTAL_MONEY,
        "profit": TOTAL_MONEY,
    },
    ("customer_id",),
    partitioning=CUSTOMERS.partitioning,
)

# Aggregates behind the customer and product summaries. They cover all IDs in the facts, even without a dimension row.
_MONEY_TYPES = {"revenue": TOTAL_MONEY, "profit": TOTAL_MONEY}
CUSTOMER_SALES = Table(
    "customer_sales",
    {"customer_id": "string", "orders_count": "bigint", **_MONEY_TYPES},
    ("customer_id",),
    partitioning=CUSTOMERS.partitioning,
)
PRODUCT_SALES = Table(
    "product_sales",
    {"product_id": "string", "lines": "bigint", "units_sold": "bigint", **_MONEY_TYPES},
    ("product_id",),
)

MODEL_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)
SUMMARY_TABLES = (DAILY_SALES, TOP_PRODUCTS, CUSTOMER_SUMMARY)
WAREHOUSE_TABLES = MODEL_TABLES + SUMMARY_TABLES

RAW_LINES = Table(
    "raw_order_lines",
    {"line_no": "bigint", **_string_columns(*LINE_FIELDS)},
    ("line_no",),
)
FILE_LINES = Table(
    "source_file_lines",
    {"line_no": "bigint", **_string_columns("file_name", "line_text")},
    ("line_no",),
)
LINE_CHANGES = Table(
    "order_line_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "change_type": "string",
        "item_id": "bigint",
        "order_id": "string",
        **_HEADER_TYPES,
        "product_id": "string",
        **_ITEM_MEASURES,
    },
)
SELECTIONS = Table(
    "saved_selections",
    {
        "selection_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        **dict.fromkeys(
            ("cities", "categories", "segments", "regions", "ship_modes"),
            "array<string>",
        ),
        "top_n": "int",
        "compare_previous": "boolean",
    },
    ("selection_id",),
)


class ForeignKey(NamedTuple):
    """A reference from a column of ``child`` to the primary key of ``parent``, which has the same name."""

    name: str
    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key[0]


FOREIGN_KEYS = (
    ForeignKey("order_customer", ORDERS, CUSTOMERS),
    ForeignKey("item_order", ITEMS, ORDERS),
    ForeignKey("item_product", ITEMS, PRODUCTS),
)


class StarSchema(NamedTuple):
    """The dimensional model: two dimension tables and two fact tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def tables(self) -> Iterator[tuple[Table, DataFrame]]:
        """Return (table definition, DataFrame) pairs, parent tables first."""
        return zip(MODEL_TABLES, self)

    def rows_of(self, table: Table) -> DataFrame:
        return self[MODEL_TABLES.index(table)]
