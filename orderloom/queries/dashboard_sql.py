"""DuckDB SQL equivalents of the dashboard queries."""

from orderloom.operators.selection import FILTERS

LINES_CTE = """
    lines AS (
        SELECT * FROM wh_order_items JOIN wh_orders USING (order_id) JOIN wh_products USING (product_id)
        JOIN (SELECT customer_id, customer_name FROM wh_customers) USING (customer_id))"""

MONEY_AGGREGATES = (
    "sum(sales_amount)::DECIMAL(24,4) AS revenue, sum(profit)::DECIMAL(24,4) AS profit"
)

_DIMENSIONS = ("segment", "region", "ship_mode", "state", "category", "order_date")
_ORDER_COUNT = "count(DISTINCT order_id) AS orders"
_PRODUCT_MEASURES = f"sum(quantity)::BIGINT AS units_sold, {MONEY_AGGREGATES}, avg(discount) AS avg_discount"

_LIST_FILTER_PREDICATE = """
    (cities = [] OR list_contains(cities, city)) AND (categories = [] OR list_contains(categories, category))
    AND (segments = [] OR list_contains(segments, segment)) AND (regions = [] OR list_contains(regions, region))
    AND (ship_modes = [] OR list_contains(ship_modes, ship_mode))"""

_SELECTED_LINES_CTES = f"""
    {LINES_CTE},
    picked AS (FROM saved_selections JOIN lines ON order_date BETWEEN start_date AND end_date AND {_LIST_FILTER_PREDICATE})"""


def _kpis_sql(lines_table: str) -> str:
    return f"""
    SELECT selection_id, {_ORDER_COUNT}, count(DISTINCT customer_id) AS customers, ifnull(sum(quantity), 0)::BIGINT AS items,
           ifnull(sum(sales_amount), 0)::DECIMAL(24,4) AS revenue, ifnull(sum(profit), 0)::DECIMAL(24,4) AS profit,
           ifnull(100 * sum(profit) / nullif(revenue, 0), 0) AS margin,
           ifnull(revenue / nullif(count(DISTINCT order_id), 0), 0) AS aov, ifnull(avg(discount), 0) AS avg_discount
    FROM (SELECT selection_id FROM saved_selections) LEFT JOIN {lines_table} USING (selection_id) GROUP BY selection_id"""


def _revenue_rank_sql(tiebreakers: str, partition_by: str = "selection_id") -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY revenue DESC, {tiebreakers}))::INTEGER AS position"


DASHBOARD_FILTER_OPTIONS = """
    SELECT dimension, value, (row_number() OVER (PARTITION BY dimension ORDER BY value))::INTEGER AS position,
           (SELECT min(order_date) FROM wh_orders) AS min_date, (SELECT max(order_date) FROM wh_orders) AS max_date
    FROM (SELECT 'city' AS dimension, city AS value FROM wh_orders UNION SELECT 'segment', segment FROM wh_orders
          UNION SELECT 'region', region FROM wh_orders UNION SELECT 'ship_mode', ship_mode FROM wh_orders
          UNION SELECT 'category', category FROM wh_products)
    WHERE EXISTS (FROM wh_orders)"""

_EXAMPLE_DETAIL = f"""
    WITH {LINES_CTE}
    SELECT item_id, order_id, order_date, ship_mode, segment, region, city, state, customer_id, customer_name,
           category, sub_category, product_id, product_name, sales_amount, quantity, discount, profit
    FROM lines
    WHERE city IN ('Brelmouth', 'Tavrenford', 'Oskwick', 'Port Ulvane')
      AND category IN ('Stationery', 'Kitchen', 'Electronics') AND segment IN ('Household', 'Business')
      AND region IN ('Coastal', 'Highland', 'Riverside') AND ship_mode IN ('Economy Road', 'Tracked Parcel')"""

SALES_DETAIL_EXPORT = (
    f"{_EXAMPLE_DETAIL} AND order_date BETWEEN '2023-01-01' AND '2024-06-30'"
)

PREVIOUS_PERIOD_DETAIL = f"""
    {_EXAMPLE_DETAIL} AND order_date BETWEEN '2021-07-03' AND '2022-12-31'
    AND EXISTS (FROM wh_orders WHERE order_date <= '2021-07-03')"""

SELECTION_SUMMARY = f"""
    WITH picked AS ({SALES_DETAIL_EXPORT})
    SELECT 'total' AS dimension, 'all' AS value, {_ORDER_COUNT},
           ifnull(sum(sales_amount), 0)::DECIMAL(24,4) AS revenue, ifnull(sum(profit), 0)::DECIMAL(24,4) AS profit
    FROM picked""" + "".join(
    f" UNION ALL SELECT '{dimension}', {dimension}::VARCHAR, {_ORDER_COUNT}, {MONEY_AGGREGATES} FROM picked GROUP BY {dimension}"
    for dimension in _DIMENSIONS
)

PRODUCT_PERFORMANCE = f"""
    WITH {LINES_CTE} SELECT product_name, category, sub_category, {_PRODUCT_MEASURES} FROM lines GROUP BY ALL"""

CUSTOMER_PERFORMANCE = f"""
    WITH {LINES_CTE} SELECT customer_id, customer_name, city, state, {_ORDER_COUNT}, {MONEY_AGGREGATES} FROM lines GROUP BY ALL"""

DASHBOARD_SNAPSHOT = f"WITH {_SELECTED_LINES_CTES} {_kpis_sql('picked')}"

KPI_PERIOD_CHANGE = f"""
    WITH {_SELECTED_LINES_CTES},
    shifted AS (SELECT *, start_date - (end_date - start_date + 1)::INTEGER AS previous_start FROM saved_selections),
    picked_before AS (
        FROM shifted JOIN lines ON order_date >= previous_start AND order_date < start_date AND {_LIST_FILTER_PREDICATE}
        WHERE compare_previous AND previous_start >= (SELECT min(order_date) FROM wh_orders)),
    compared AS (
        SELECT n.selection_id, unnest(['revenue', 'profit', 'orders', 'customers', 'margin', 'aov']) AS metric,
               unnest([n.revenue, n.profit, n.orders, n.customers, n.margin, n.aov]) AS current_value,
               unnest([b.revenue, b.profit, b.orders, b.customers, b.margin, b.aov]) AS previous_value
        FROM ({_kpis_sql("picked")}) n
        LEFT JOIN ({_kpis_sql("picked_before")}) b ON n.selection_id = b.selection_id AND n.orders > 0 AND b.orders > 0)
    SELECT *, 100 * (current_value - previous_value) / nullif(previous_value, 0) AS pct_change FROM compared"""

DAILY_TREND = f"""
    WITH {_SELECTED_LINES_CTES}
    SELECT selection_id, order_date, {_ORDER_COUNT}, {MONEY_AGGREGATES}, sum(sales_amount) / count(DISTINCT order_id) AS aov
    FROM picked GROUP BY ALL"""

_BY_DIMENSION = " UNION ALL ".join(
    f"SELECT selection_id, '{dimension}' AS dimension, {dimension}::VARCHAR AS value, {MONEY_AGGREGATES}, {_ORDER_COUNT} FROM picked GROUP BY ALL"
    for dimension in _DIMENSIONS
)

_RANKED_VALUES = f"""
    WITH {_SELECTED_LINES_CTES}
    SELECT selection_id, dimension, value, {_revenue_rank_sql("value", "selection_id, dimension")}, revenue, profit, orders
    FROM ({_BY_DIMENSION})"""

DIMENSION_BREAKDOWNS = (
    f"SELECT * FROM ({_RANKED_VALUES}) WHERE dimension != 'order_date'"
)

SELECTION_LEADERS = f"""
    SELECT selection_id, dimension, value, revenue FROM ({_RANKED_VALUES})
    WHERE position = 1 AND dimension IN ('category', 'order_date', 'state', 'segment')"""

STATE_LEADERBOARD = f"""
    SELECT selection_id, position, value AS state, orders, revenue, profit FROM ({_RANKED_VALUES})
    WHERE position <= 15 AND dimension = 'state'"""

TOP_N_PRODUCTS = f"""
    WITH {_SELECTED_LINES_CTES}
    SELECT selection_id, {_revenue_rank_sql("product_name, category, sub_category")}, * EXCLUDE (selection_id, top_n)
    FROM (SELECT selection_id, top_n, product_name, category, sub_category, {_PRODUCT_MEASURES}
          FROM picked GROUP BY ALL)
    QUALIFY position <= top_n"""

TOP_CUSTOMERS_CONCENTRATION = f"""
    WITH {_SELECTED_LINES_CTES},
    ranked AS (
        SELECT *, {_revenue_rank_sql("customer_id, city, state")}, sum(revenue) OVER (PARTITION BY selection_id) AS whole
        FROM (SELECT selection_id, customer_id, customer_name, city, state, {_ORDER_COUNT}, {MONEY_AGGREGATES}
              FROM picked GROUP BY ALL))
    SELECT selection_id, position, customer_name, city, state, orders, revenue, profit,
           ifnull(100 * sum(revenue) OVER (PARTITION BY selection_id) / nullif(whole, 0), 0) AS top_share
    FROM ranked WHERE position <= 10"""

_UNKNOWN_VALUE_COUNT = " + ".join(
    f"""(SELECT count(DISTINCT entry) FROM unnest({filter_name}) listed(entry)
         WHERE entry NOT IN (SELECT value FROM options WHERE dimension = '{column}'))"""
    for filter_name, column in FILTERS.items()
)


def _group_count_sql(columns: str) -> str:
    return f"(SELECT count(DISTINCT row({columns})) FROM picked WHERE picked.selection_id = s.selection_id)"


PUBLISH_DASHBOARD = f"""
    WITH {_SELECTED_LINES_CTES}, options AS ({DASHBOARD_FILTER_OPTIONS}), change AS ({KPI_PERIOD_CHANGE}),
    before AS (
        SELECT selection_id, sum(sales_amount)::DECIMAL(24,4) AS previous_revenue
        FROM saved_selections
        JOIN lines ON start_date - order_date BETWEEN 1 AND end_date - start_date + 1 AND {_LIST_FILTER_PREDICATE}
        WHERE selection_id IN (SELECT selection_id FROM change WHERE previous_value IS NOT NULL) GROUP BY ALL)
    SELECT selection_id, (SELECT min(order_date) FROM wh_orders) AS min_date,
           (SELECT max(order_date) FROM wh_orders) AS max_date, (SELECT count(*) FROM options) AS choices,
           {_UNKNOWN_VALUE_COUNT} AS unknown_values, revenue, previous_revenue,
           (SELECT count(pct_change) FROM change WHERE change.selection_id = s.selection_id) AS compared_kpis,
           {_group_count_sql("order_date")} AS day_rows, {_group_count_sql("product_name, category, sub_category")} AS product_rows,
           {_group_count_sql("customer_id, city, state")} AS customer_rows
    FROM saved_selections s JOIN ({_kpis_sql("picked")}) USING (selection_id) LEFT JOIN before USING (selection_id)"""
