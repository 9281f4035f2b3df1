"""Tests for selection filters and physical query plans."""

import re
from datetime import date

import pytest

from orderloom.operators.cleaning import clean_sales
from orderloom.operators.selection import (
    Selection,
    get_previous_period_detail,
    sales_detail,
    get_saved_selection_lines,
    get_selected_lines,
)
from orderloom.queries import analytics, dashboard, quality
from orderloom.schemas import RAW_LINES
from orderloom.sources.dataset import read_star, read_table
from tests.comparison import assert_same_rows


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_previous_period_has_same_length_in_days():
    march = Selection(date(2024, 3, 1), date(2024, 3, 31), cities=("Oskwick",))
    assert march.previous() == Selection(
        date(2024, 1, 30), date(2024, 2, 29), cities=("Oskwick",)
    )
    assert Selection(date(2024, 3, 2), date(2024, 3, 1)).previous() is None
    assert Selection(date(1900, 1, 1), date.max).previous() is None
    assert Selection().previous() is None


def test_selection_rejects_bare_string_for_list_filter():
    with pytest.raises(TypeError, match="cities"):
        Selection(cities="Oskwick")


def test_previous_period_is_empty_when_it_starts_before_first_order(spark, odd_data):
    star = read_star(spark, odd_data)
    expected = sales_detail(
        star, Selection(date(2021, 1, 1), date(2022, 12, 31))
    ).collect()
    assert expected
    assert_same_rows(
        get_previous_period_detail(
            star, Selection(date(2023, 1, 1), date(2024, 12, 30))
        ).collect(),
        expected,
    )
    assert (
        get_previous_period_detail(
            star, Selection(date(2023, 1, 1), date(2024, 12, 31))
        ).count()
        == 0
    )
    assert (
        get_previous_period_detail(
            star,
            Selection(date(2023, 1, 1), date(2024, 12, 30), compare_previous=False),
        ).count()
        == 0
    )


def test_saved_selection_matches_direct_selection(spark, odd_data):
    star = read_star(spark, odd_data)
    selection = Selection(
        start_date=date(2023, 1, 2),
        cities=("", "Ulm's Landing", None),
        categories=("Kitchen",),
    )
    direct_df = get_selected_lines(star, selection)
    assert direct_df.count()
    saved_df = get_saved_selection_lines(star, selection.as_saved(spark))
    assert_same_rows(saved_df.select(direct_df.columns).collect(), direct_df.collect())


def test_selection_pushes_down_filters_and_prunes_columns(spark, small_data, plan):
    plan_text = plan(
        get_selected_lines(read_star(spark, small_data), dashboard.EXAMPLE_SELECTION)
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan_text))
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(order_date",
            "In(city",
            "In(category",
            "In(ship_mode",
        )
    )
    assert not re.search(
        r"ReadSchema: .*(customer_name|product_name|sales_total)", plan_text
    )


def test_cleaning_needs_no_shuffle_and_parses_once(spark, small_data, plan):
    plan_text = plan(clean_sales(read_table(spark, small_data, RAW_LINES.name)))
    assert "Exchange" not in plan_text
    assert plan_text.count("regexp_replace(order_date") == 1


def test_top_n_applies_window_group_limit_before_shuffle(spark, small_data, plan):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial",
        plan(dashboard.top_n_products(spark, small_data)),
    )


def test_sales_cube_does_not_shuffle_customer_ids_per_grouping_set(
    spark, small_data, plan
):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)", plan(analytics.sales_cube(spark, small_data))
    )
    assert ["customer_id" in keys for keys in shuffle_keys if "subset" in keys] == [
        False
    ]


def test_ad_hoc_selection_avoids_nested_loop_join(spark, odd_data, plan):
    selection_ids_df = read_star(spark, odd_data).order_items.selectExpr(
        "item_id AS selection_id"
    )
    assert "NestedLoop" not in plan(
        selection_ids_df.join(Selection().as_saved(spark), "selection_id")
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_period_change,
        dashboard.dashboard_filter_options,
        quality.quality_report,
        analytics.daily_revenue_alerts,
        analytics.rolling_active_customers,
        analytics.approx_buyer_overlap,
    ],
)
def test_range_and_aggregate_queries_avoid_cross_joins_and_python_udfs(
    spark, odd_data, plan, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python", plan(query(spark, odd_data))
    )
