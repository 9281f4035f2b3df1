"""End-to-end CLI tests on five order lines with hand-calculated expected values."""

import json
from datetime import date
from decimal import Decimal

import pytest

from orderloom.plans.refresh import Workspace
from orderloom.schemas import ORDERS
from orderloom.sources.store import TableStore
from tests.helpers import command, read_csv_rows
from tests.samples import make_sample_lines, make_raw_line, to_tsv

DATABASE_URL = "jdbc:derby:memory:refresh_test;create=true"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    source = tmp_path_factory.mktemp("delivery") / "orders.csv"
    source.write_text(to_tsv(make_sample_lines()), "utf-8")
    base_dir = tmp_path_factory.mktemp("base")
    assert command(base_dir, "land", "--source", source.as_uri()) == {
        "raw_path": f"{base_dir}/raw",
        "landed": 1,
        "reused": 0,
    }
    command(base_dir, "run", "--database-url", DATABASE_URL)
    return base_dir


@pytest.fixture(
    params=[[], ["--database-url", DATABASE_URL]], ids=["folder", "database"]
)
def warehouse(request):
    return request.param


def test_run_summary(base):
    summary = json.loads(
        (base / "reports/run_summary.json").read_text("utf-8"), parse_float=Decimal
    )
    assert summary["counts"] == {
        "customers": 3,
        "products": 5,
        "orders": 3,
        "order_items": 5,
    }
    assert (summary["loaded"], summary["violations"], summary["quality_issues"]) == (
        True,
        {},
        [],
    )
    assert summary["paths"]["report"] == f"{base}/reports/report.md"
    assert summary["metrics"].pop("best_customer")["customer_name"] == "Zoë A"
    assert summary["metrics"] == {
        "orders": 3,
        "revenue": Decimal("1988.4655"),
        "profit": Decimal("-112.1476"),
        "customers": 3,
        "top_category": {"category": "Furniture", "revenue": Decimal("1951.4775")},
        "best_day": {"order_date": "2016-11-08", "revenue": Decimal("993.9")},
        "top_state": {"state": "Kentucky", "revenue": Decimal("993.9")},
    }


def test_orders_are_stored_and_exported(spark, base):
    workspace = Workspace(spark, str(base))
    orders_df = workspace.warehouse.read(ORDERS)
    assert sorted(
        orders_df.select(
            "order_id", "order_date", "item_count", "sales_total", "profit_total"
        ).collect()
    ) == [
        ("A", date(2016, 11, 8), 2, Decimal("993.9"), Decimal("261.4956")),
        ("B", date(2016, 6, 12), 1, Decimal("14.62"), Decimal("6.8714")),
        ("C", date(2015, 10, 11), 2, Decimal("979.9455"), Decimal("-380.5146")),
    ]
    assert (
        min(
            row["order_date"]
            for row in read_csv_rows(workspace.exports.path("orders_clean"))
        )
        == "2015-10-11"
    )


def test_report_command(base, warehouse):
    command(base, "report", *warehouse)
    metrics = json.loads((base / "reports/metrics.json").read_text("utf-8"))
    assert [product["product_name"][-1] for product in metrics["top_products"]] == list(
        "42153"
    )
    assert [day["order_date"] for day in metrics["sample_daily_sales"]] == [
        "2015-10-11",
        "2016-06-12",
        "2016-11-08",
    ]
    report = (base / "reports/report.md").read_text("utf-8")
    assert (
        "| 3 | 1,988.47 | -112.15 |" in report
        and "| Zoë A |" in report
        and "| Item \\| 4 |" in report
    )


def test_check_command(base, warehouse):
    assert [
        check["passed"] for check in command(base, "check", *warehouse)["checks"]
    ] == [True] * 6


def test_dashboard_command(spark, base, warehouse):
    date_range_args = ("--start-date", "2016-07-01", "--end-date", "2016-12-31")
    output = command(base, "dashboard", *date_range_args, "--top-n", "1", *warehouse)
    revenue = next(kpi for kpi in output["kpis"] if kpi["metric"] == "revenue")
    assert (revenue["current_value"], revenue["previous_value"]) == (993.9, 14.62)
    top_products_df = TableStore(spark, output["figures_path"]).read("top_products")
    assert top_products_df.select("product_name").collect() == [("Item | 2",)]


def test_export_command(base, warehouse):
    output = command(
        base,
        "export",
        *warehouse,
        "--categories",
        "Office Supplies",
        "--regions",
        "South",
        "West",
    )
    assert [row["item_id"] for row in read_csv_rows(output["export_path"])] == [
        "5",
        "3",
    ]


def test_sql_command(base, warehouse):
    sql = "SELECT count(*) AS n FROM fact_orders WHERE array_contains(:states, state) AND order_date >= :since"
    parameters = '{"states": ["Florida", "Kentucky"], "since": "2016-01-01"}'
    output = command(base, "sql", sql, "--parameters", parameters, *warehouse)
    assert read_csv_rows(output["export_path"]) == [{"n": "1"}]


def test_rejected_run_reports_violations_and_leaves_warehouse_unchanged(
    spark, base, tmp_path
):
    source = tmp_path / "broken.tsv"
    source.write_text(
        to_tsv(
            [
                make_raw_line(1),
                make_raw_line(1, city="Elsewhere"),
                make_raw_line(2, row_id="two"),
            ]
        )
    )
    summary = command(
        tmp_path / "other",
        "run",
        "--source",
        source,
        "--warehouse-dir",
        base / "warehouse",
        status=1,
    )
    assert summary["violations"] == {
        "bad_row_ids": 1,
        "repeated_order_ids": 1,
        "repeated_item_ids": 1,
    }
    assert summary["metrics"] is None and summary["quality_issues"] is None
    assert Workspace(spark, str(base)).warehouse.read(ORDERS).count() == 3


def test_wrong_base_dir_raises_instead_of_truncating_warehouse(base, tmp_path):
    with pytest.raises(FileNotFoundError):
        command(tmp_path, "run", "--warehouse-dir", base / "warehouse")


def test_query_command_runs_catalog_query_by_name(spark, tmp_path, odd_data):
    output = command(tmp_path, "query", "check_not_null", "--source", odd_data)
    assert len(read_csv_rows(output["export_path"])) == 32
