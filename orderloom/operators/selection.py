"""Filter order lines by dashboard selections.

A line is selected only if its order, its product and the order's customer all exist. Selected lines
carry IDs and dimension values but no names: names are long, so they are joined after aggregation.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import (
    as_scalar_subquery,
    with_pushdown_barrier,
    single_row_frame,
)
from orderloom.operators.joins import find_hot_keys, lookup_join, salted_join
from orderloom.operators.sizing import fits_broadcast, repartition_if_small
from orderloom.schemas import SELECTIONS, StarSchema

# Maps each filter list of a selection to the column it filters.
FILTERS = {
    "cities": "city",
    "categories": "category",
    "segments": "segment",
    "regions": "region",
    "ship_modes": "ship_mode",
}
ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "ship_mode",
    "segment",
    "region",
    "city",
    "state",
    "customer_id",
)
DETAIL_COLUMNS = (
    "item_id",
    *ORDER_COLUMNS,
    *("customer_name", "category", "sub_category", "product_id", "product_name"),
    *("sales_amount", "quantity", "discount", "profit"),
)

# Date ranges are joined on year buckets. Years outside these bounds are clamped to the first or last
# bucket, which limits how many rows an open-ended range explodes into.
_FIRST_YEAR, _LAST_YEAR = 1990, 2060


@dataclass(frozen=True)
class Selection:
    """An inclusive order date range and five filter lists. An empty list matches all values."""

    start_date: date | None = None
    end_date: date | None = None
    cities: Sequence[str] = ()
    categories: Sequence[str] = ()
    segments: Sequence[str] = ()
    regions: Sequence[str] = ()
    ship_modes: Sequence[str] = ()
    top_n: int = 10
    compare_previous: bool = True
    selection_id: int = 0

    def __post_init__(self) -> None:
        for name in FILTERS:
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} takes a list of values, not a single text.")

    def previous(self) -> Selection | None:
        """Return this selection for the preceding period of equal length, or None if the range is open or inverted."""
        if (
            self.start_date is None
            or self.end_date is None
            or self.end_date < self.start_date
        ):
            return None
        length = self.end_date - self.start_date + timedelta(days=1)
        if length > self.start_date - date.min:
            return None
        return replace(
            self, start_date=self.start_date - length, end_date=self.end_date - length
        )

    def as_saved(self, spark: SparkSession) -> DataFrame:
        """Convert this selection to a single-row DataFrame with the saved selections schema."""
        bounded = replace(
            self,
            start_date=self.start_date or date.min,
            end_date=self.end_date or date.max,
        )
        values = {
            name: F.lit(list(value) if name in FILTERS else str(value))
            for name, value in vars(bounded).items()
        }
        # Without the barrier, the literals would be constant-folded into a join condition, leaving no join key.
        return with_pushdown_barrier(
            SELECTIONS.conform(single_row_frame(spark, **values)), *SELECTIONS.key
        )


def filter_date_range(
    df: DataFrame, start: date | Column | None, end: date | Column | None
) -> DataFrame:
    """Filter to order dates from ``start`` to ``end`` inclusive. None leaves that side unbounded.

    Stored fact tables are also partition-pruned on ``order_month``. Order lines have no date column,
    so they are only pruned.
    """
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is None:
            continue
        bound_col = (
            F.expr(f"DATE'{bound.isoformat()}'") if isinstance(bound, date) else bound
        )
        if "order_date" in df.columns:
            df = df.filter(compare(F.col("order_date"), bound_col))
        if "order_month" in df.columns:
            month = F.col("order_month")
            df = df.filter(
                month.isNull()
                | compare(month, 100 * F.year(bound_col) + F.month(bound_col))
            )
    return df


def filter_dimensions(df: DataFrame, selection: Selection) -> DataFrame:
    """Apply each non-empty filter list of the selection whose column exists in ``df``."""
    for list_name, column in FILTERS.items():
        if (allowed := getattr(selection, list_name)) and column in df.columns:
            df = df.filter(F.col(column).isin(*allowed))
    return df


def sales_detail(star: StarSchema, selection: Selection = Selection()) -> DataFrame:
    """Return the selected lines in full detail. Segment and location come from the order, not the customer."""
    return _join_star_tables(star, selection, customers_how="inner").select(
        *DETAIL_COLUMNS
    )


def get_selected_lines(
    star: StarSchema, selection: Selection = Selection()
) -> DataFrame:
    """Return the selected lines tagged with ``selection_id``, without customer or product names."""
    lines = _join_star_tables(star, selection, customers_how="left_semi").drop(
        "product_name"
    )
    return lines.withColumn("selection_id", F.lit(selection.selection_id).cast("long"))


def _join_star_tables(
    star: StarSchema, selection: Selection, customers_how: str
) -> DataFrame:
    """Push filters down to each table scan, then join in the order that shuffles the fewest lines."""
    orders = filter_dimensions(
        filter_date_range(star.orders, selection.start_date, selection.end_date),
        selection,
    )
    customers = star.customers.select("customer_id", "customer_name")
    lookups = [
        (
            "order_id",
            lookup_join(
                orders.select(*ORDER_COLUMNS), customers, "customer_id", customers_how
            ),
        ),
        ("product_id", filter_dimensions(star.products, selection)),
    ]
    # Join filtered orders first to reduce the row count early. Join unfiltered orders last so that
    # downstream per-order steps reuse that shuffle.
    if orders is star.orders:
        lookups.reverse()
    items = filter_date_range(
        star.order_items, selection.start_date, selection.end_date
    ).drop("order_month")
    lines = repartition_if_small(items, "order_id")
    for join_key, lookup_df in lookups:
        lines = lookup_join(lines, lookup_df, join_key, origin=items)
    return lines


def get_saved_selection_lines(star: StarSchema, selections: DataFrame) -> DataFrame:
    """Return one row per order line and matching selection, joining the star schema only once."""
    return join_selected_order_lines(
        star, match_orders_to_selections(star, selections), selections
    )


def match_orders_to_selections(star: StarSchema, selections: DataFrame) -> DataFrame:
    """Join orders of known customers to every selection whose date range and four order-level filters match."""
    in_range = filter_date_range(
        star.orders, *_selection_date_bounds(selections)
    ).select(*ORDER_COLUMNS)
    orders = lookup_join(
        in_range,
        star.customers.select("customer_id"),
        "customer_id",
        "left_semi",
        star.orders,
    )
    filters = [name for name, column in FILTERS.items() if column in ORDER_COLUMNS]
    matched = join_date_ranges(orders, selections, star.orders).filter(
        " AND ".join(map(_list_filter_sql, filters))
    )
    return matched.drop(*filters, "start_date", "end_date", "top_n", "compare_previous")


def join_selected_order_lines(
    star: StarSchema, matched_orders: DataFrame, selections: DataFrame
) -> DataFrame:
    """Join :func:`match_orders_to_selections` output to lines whose product exists and passes the category filter."""
    items = filter_date_range(
        star.order_items, *_selection_date_bounds(selections)
    ).drop("order_month")
    lines = repartition_if_small(items, "order_id")
    for join_key, lookup_df in (
        ("product_id", star.products.drop("product_name")),
        ("order_id", matched_orders),
    ):
        lines = lookup_join(lines, lookup_df, join_key, origin=star.order_items)
    return lines.filter(_list_filter_sql("categories")).drop("categories")


def _selection_date_bounds(selections: DataFrame) -> list[Column]:
    return [
        selections.selectExpr(bound).scalar()
        for bound in ("min(start_date)", "max(end_date)")
    ]


def _list_filter_sql(list_name: str) -> str:
    return (
        f"(size({list_name}) = 0 OR array_contains({list_name}, {FILTERS[list_name]}))"
    )


def join_date_ranges(
    df: DataFrame, ranges: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Join each row to every inclusive ``start_date`` to ``end_date`` range containing its ``order_date``.

    Ranges are exploded by year, which turns the range join into an equi-join. If they are too large to
    broadcast, the year key is salted based on its distribution in ``df``, or in its source table ``origin``.
    """

    def year_bucket(column: str) -> str:
        return f"least(greatest(year({column}), {_FIRST_YEAR}), {_LAST_YEAR})"

    bucketed = df.withColumn("_year", F.expr(year_bucket("order_date")))
    ranges_by_year = ranges.filter("start_date <= end_date").withColumn(
        "_year",
        F.expr(
            f"explode(sequence({year_bucket('start_date')}, {year_bucket('end_date')}))"
        ),
    )
    if fits_broadcast(ranges, copies=_LAST_YEAR - _FIRST_YEAR + 1):
        joined = bucketed.join(F.broadcast(ranges_by_year), "_year")
    else:
        years = (df if origin is None else origin).selectExpr(
            f"{year_bucket('order_date')} AS _year"
        )
        joined = salted_join(
            bucketed, ranges_by_year, "_year", find_hot_keys(years, "_year")
        )
    return joined.filter("order_date >= start_date AND order_date <= end_date").drop(
        "_year"
    )


def get_previous_period_detail(star: StarSchema, selection: Selection) -> DataFrame:
    """Return the sales detail for the previous period.

    The result is empty if comparison is disabled, or if the period starts before the first order,
    because a partial period would not be comparable.
    """
    previous = selection.previous() if selection.compare_previous else None
    if previous is None:
        return sales_detail(star, selection).limit(0)
    min_date = get_date_bounds(star.orders).select("min_date").scalar()
    return sales_detail(star, previous).filter(
        min_date <= F.lit(previous.start_date.isoformat()).cast("date")
    )


def get_date_bounds(orders: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest order dates, both null if there are no orders."""
    return orders.agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")
    )


def get_filter_options(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct non-null values for each of the five filters, numbered in sort order."""
    order_dims = [column for column in FILTERS.values() if column in ORDER_COLUMNS]
    options = orders.unpivot([], order_dims, "dimension", "value").union(
        products.selectExpr("'category'", "category")
    )
    window = Window.partitionBy("dimension").orderBy("value")
    return (
        options.filter("value IS NOT NULL")
        .distinct()
        .withColumn("position", F.row_number().over(window))
    )


def filter_options(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return :func:`get_filter_options` with the date bounds on every row, or no rows if there are no orders."""
    options = get_filter_options(orders, products).withColumn(
        "bounds", as_scalar_subquery(get_date_bounds(orders))
    )
    return options.select("dimension", "value", "position", "bounds.*").filter(
        "min_date IS NOT NULL"
    )
