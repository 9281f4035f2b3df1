"""DuckDB SQL equivalents of the reporting queries."""


def rounded_mean_sql(amount: str, count: str) -> str:
    """Build SQL for ``amount / count``, rounded half away from zero to four decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    return f"(sign({amount}) * ((abs({amount} * 20000)::HUGEINT + {count}) // (2 * {count})) * 0.0001)::DECIMAL(24,4)"


def daily_sales(orders: str) -> str:
    return f"""
    SELECT order_date, count(*) AS orders_count, sum(sales_total)::DECIMAL(24,4) AS revenue,
           sum(profit_total)::DECIMAL(24,4) AS profit, {rounded_mean_sql("revenue", "orders_count")} AS avg_order_value
    FROM {orders} GROUP BY order_date"""


DAILY_SALES_MART = daily_sales("wh_orders")

TOP_PRODUCTS_MART = """
    SELECT wh_products.*, sum(quantity)::BIGINT AS units_sold,
           sum(sales_amount)::DECIMAL(24,4) AS revenue, sum(profit)::DECIMAL(24,4) AS profit
    FROM wh_products JOIN wh_order_items USING (product_id)
    GROUP BY ALL ORDER BY revenue DESC, product_id LIMIT 10"""

CUSTOMER_SUMMARY_MART = """
    SELECT customer_id, customer_name, city, state, spent.*
    FROM wh_customers, LATERAL (
        SELECT count(*) AS orders_count, ifnull(sum(sales_total), 0)::DECIMAL(24,4) AS lifetime_value,
               ifnull(sum(profit_total), 0)::DECIMAL(24,4) AS profit
        FROM wh_orders WHERE wh_orders.customer_id = wh_customers.customer_id) spent"""

WAREHOUSE_METRICS = """
    SELECT *
    FROM (SELECT count(*) AS orders, ifnull(sum(sales_total), 0)::DECIMAL(24,4) AS revenue,
                 ifnull(sum(profit_total), 0)::DECIMAL(24,4) AS profit,
                 (SELECT count(*) FROM wh_customers) AS customers
          FROM wh_orders)
    LEFT JOIN (SELECT category AS top_category, sum(sales_amount)::DECIMAL(24,4) AS top_category_revenue
               FROM wh_order_items JOIN wh_products USING (product_id) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true
    LEFT JOIN (SELECT order_date AS best_day, sum(sales_total)::DECIMAL(24,4) AS best_day_revenue
               FROM wh_orders GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true
    LEFT JOIN (SELECT state AS top_state, sum(sales_total)::DECIMAL(24,4) AS top_state_revenue
               FROM wh_orders GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true"""

SALES_REPORT = f"""
    SELECT section, position::INTEGER AS position, customer_name, city, state, product_name, category, sub_category,
           order_date, orders_count, units_sold, revenue, profit, avg_order_value
    FROM (
        SELECT 'totals' AS section, 1 AS position, orders AS orders_count, revenue, profit FROM ({WAREHOUSE_METRICS})
        UNION ALL BY NAME
        SELECT 'best_customer' AS section, row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS position,
               customer_name, city, state, lifetime_value AS revenue, profit
        FROM ({CUSTOMER_SUMMARY_MART}) QUALIFY position = 1
        UNION ALL BY NAME
        SELECT 'top_products' AS section, row_number() OVER (ORDER BY revenue DESC, product_id) AS position, *
        FROM ({TOP_PRODUCTS_MART}) QUALIFY position <= 5
        UNION ALL BY NAME
        SELECT 'sample_daily_sales' AS section, row_number() OVER (ORDER BY order_date) AS position, *
        FROM ({DAILY_SALES_MART}) QUALIFY position <= 5)"""

PARAMETERIZED_SQL_QUERY = """
    SELECT city, state, ship_mode, count(*) AS orders,
           sum(sales_total)::DECIMAL(24,4) AS revenue, sum(profit_total)::DECIMAL(24,4) AS profit
    FROM wh_orders
    WHERE order_date BETWEEN '2022-01-01' AND '2024-06-30' AND city IN ('Brelmouth', 'Drévanholt', 'Ulm''s Landing')
    GROUP BY ALL"""
