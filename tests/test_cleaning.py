"""Tests for the cleaning and modelling rules, using deliberately malformed order lines."""

from decimal import Decimal

import pytest

from orderloom.operators import modelling
from orderloom.operators.cleaning import (
    MissingColumnsError,
    clean_sales,
    find_rejected_lines,
)
from tests.samples import make_raw_df


def test_each_line_is_cleaned_or_rejected_with_first_validation_error(spark):
    raw_df = make_raw_df(
        spark,
        {},
        {"row_id": "x", "city": "N/A", "profit": None},
        {"row_id": "R7", "order_date": "soon"},
        {"ship_date": "2/30/2023", "sales": "$5"},
        {"sales": "0", "quantity": "1e10"},
        {"sales": "0.00005"},
        {"discount": ""},
        {"discount": "promo"},
    )
    assert sorted(
        find_rejected_lines(raw_df)
        .select("line_no", "reason", "field_name", "raw_value")
        .collect()
    ) == [
        (2, "missing_field", "city", "N/A"),
        (3, "bad_row_id", "row_id", "R7"),
        (4, "bad_date", "ship_date", "2/30/2023"),
        (5, "bad_number", "quantity", "1e10"),
        (6, "sales_not_positive", "sales", "0.00005"),
        (7, "missing_field", "discount", ""),
    ]
    assert sorted(clean_sales(raw_df).select("line_no", "discount").collect()) == [
        (1, Decimal("0.1")),
        (8, 0),
    ]


def test_trims_string_columns_except_order_id(spark):
    overrides = {
        "order_id": " O-1 ",
        "city": " \t",
        "segment": "\N{NO-BREAK SPACE}Home  Office ",
        "quantity": "-2.7",
    }
    line = (
        clean_sales(make_raw_df(spark, overrides))
        .select(*overrides, "postal_code")
        .first()
    )
    assert line == (" O-1 ", "", "Home  Office", -2, "01234")


def test_normalizes_column_names_and_keeps_first_duplicate(spark):
    raw_df = make_raw_df(spark, {}).withColumnsRenamed(
        {"row_id": "RowID", "sub_category": " Sub-Category"}
    )
    line = clean_sales(
        raw_df.selectExpr("*", "'99' AS ` Sales`", "'x' AS `Till.Note`")
    ).first()
    assert (line.row_id, line.sub_category, line.sales, line["till.note"]) == (
        1,
        "Cutlery",
        Decimal("10.5"),
        "x",
    )


def test_reports_all_missing_columns_in_schema_order(spark):
    raw_df = (
        make_raw_df(spark, {})
        .drop("profit")
        .withColumnRenamed("country", "Country/Region")
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        clean_sales(raw_df)
    assert exc_info.value.columns == ["country", "profit"]


def test_dim_customers_uses_first_valid_line(spark):
    raw_df = make_raw_df(
        spark,
        {"city": "Dropped", "sales": "0"},
        {"city": "First", "row_id": "9"},
        {"city": "Later"},
    )
    assert modelling.dim_customers(clean_sales(raw_df).repartition(3)).select(
        "city"
    ).collect() == [("First",)]


def test_order_with_conflicting_headers_has_full_totals_on_each_row(spark):
    orders_df = modelling.fact_orders(
        clean_sales(make_raw_df(spark, {}, {}, {"ship_mode": "Air"}))
    )
    assert sorted(
        orders_df.select("ship_mode", "item_count", "sales_total").collect()
    ) == [
        ("Air", 1, Decimal("31.5")),
        ("Road", 2, Decimal("31.5")),
    ]


def test_typed_columns_are_cleaned_like_string_columns(spark):
    clean_df = clean_sales(make_raw_df(spark, {}))
    assert clean_sales(clean_df).collect() == clean_df.collect()
