"""Lossless round-trip tests for CSV, JSON, SQL parameters and an in-process database."""

import uuid
from datetime import date
from decimal import Decimal

import pytest

from orderloom.operators.selection import Selection
from orderloom.plans.dashboard import export_sales_detail
from orderloom.schemas import PRODUCTS, Table
from orderloom.sources.dataset import read_star
from orderloom.sources.documents import write_metrics_json
from orderloom.sources.exports import ExportFolder, export_clean_csv
from orderloom.sources.sql import read_sql, register_views
from tests.comparison import assert_same_rows
from tests.helpers import read_csv_rows
from tests.samples import EDGE_CASE_TEXTS, make_df

EDGE_CASE_PRODUCTS = [(text, text, "c", text) for text in EDGE_CASE_TEXTS]


def test_csv_preserves_special_characters_for_spark_and_external_readers(
    spark, tmp_path
):
    exports = ExportFolder(spark, tmp_path)
    exports.replace_all({"out": make_df(spark, PRODUCTS, EDGE_CASE_PRODUCTS)})
    assert_same_rows(exports.read("out", PRODUCTS).collect(), EDGE_CASE_PRODUCTS)
    assert_same_rows(
        [row.values() for row in read_csv_rows(exports.path("out"))], EDGE_CASE_PRODUCTS
    )


def test_exports_are_replaced_atomically(spark, tmp_path):
    exports = ExportFolder(spark, tmp_path)
    df = spark.range(1)
    exports.replace_all({"a": df, "b": df})
    exports.replace_all({"a": df.selectExpr("1 AS id")})
    with pytest.raises(Exception, match="stopped"):
        exports.replace_all(
            {
                "a": df.selectExpr("2 AS id"),
                "b": df.selectExpr("int(raise_error('stopped')) id"),
            }
        )
    assert [read_csv_rows(exports.path(name)) for name in "ab"] == [
        [{"id": "1"}],
        [{"id": "0"}],
    ]


def test_rerun_leaves_only_the_latest_export(spark, tmp_path):
    for row_count in (5, 2):
        ExportFolder(spark, tmp_path).replace_all({"out": spark.range(row_count)})
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert read_csv_rows(str(tmp_path / "out")) == [{"id": "0"}, {"id": "1"}]


def test_replacing_export_from_another_application_keeps_a_backup(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0.csv").write_text("id\n7\n")
    exports = ExportFolder(spark, tmp_path)
    exports.replace_all({"out": spark.range(1)})
    assert [
        read_csv_rows(path.removeprefix("file:"))
        for path in (exports.path("out"), *exports.unused_folders())
    ] == [*([{"id": "0"}], [{"id": "7"}])]


def test_exports_are_sorted_across_part_files(spark, tmp_path, odd_data, as_if_large):
    star = read_star(spark, odd_data)
    exports = ExportFolder(spark, tmp_path)
    export_clean_csv(star, exports)
    export_sales_detail(star, Selection(), exports)
    for name, sort_key in {
        "customers_clean": lambda row: (row["customer_name"], row["customer_id"]),
        "products_clean": lambda row: (row["category"], row["product_name"]),
        "sales_detail": lambda row: (
            date.fromisoformat(row["order_date"]),
            row["order_id"],
            int(row["item_id"]),
        ),
    }.items():
        rows = read_csv_rows(exports.path(name))
        assert len(rows) > 10 and rows == sorted(rows, key=sort_key)


def test_json_preserves_nulls_unicode_and_decimal_precision(spark, tmp_path):
    amount = Decimal("12345678901234567890.0001")
    schema = Table(
        "document", {"name": "string", "absent": "string", "amount": "decimal(24,4)"}
    )
    document = write_metrics_json(
        make_df(spark, schema, [("Crème 青", None, amount)]), str(tmp_path / "m.json")
    )
    assert "Crème 青" in (tmp_path / "m.json").read_text("utf-8")
    assert document.content == {"name": "Crème 青", "absent": None, "amount": amount}
    assert document.read(spark).collect() == [("Crème 青", None, amount)]


def test_sql_parameters_are_bound_as_literals(spark):
    # The SQL injection payloads are synthetic test data.
    texts = [*EDGE_CASE_TEXTS, "x' OR '1'='1", "x\\' OR true --", ":text"]
    register_views(
        {
            "texts": make_df(
                spark, "text string", [(text,) for text in [*texts, "other"]]
            )
        }
    )
    for predicate in ("array_contains(:wanted, text)", "text IN (:wanted)"):
        sql = f"SELECT text, 'IN (:wanted)' FROM texts WHERE {predicate}"
        actual = read_sql(spark, sql, {"wanted": tuple(texts)}).collect()
        assert_same_rows(actual, [(text, "IN (:wanted)") for text in texts])
        assert read_sql(spark, sql, {"wanted": []}).count() == 0
    params = {f"p{index}": text for index, text in enumerate(texts)}
    assert (
        list(
            read_sql(
                spark, "SELECT " + ", ".join(f":{name}" for name in params), params
            ).first()
        )
        == texts
    )
