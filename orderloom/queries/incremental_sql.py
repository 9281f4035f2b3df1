"""DuckDB SQL equivalents of the incremental queries."""

from orderloom.queries.reporting_sql import daily_sales
from orderloom.schemas import LINE_CHANGES, MODEL_TABLES, ORDERS, StarSchema

NOT_NULL_PREDICATE = " AND ".join(
    f"{name} IS NOT NULL" for name in LINE_CHANGES.columns
)

LATEST_CHANGES_CTE = f"""
    latest AS (
        FROM order_line_changes WHERE change_type = 'delete' OR ({NOT_NULL_PREDICATE} AND sales_amount > 0)
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def _merge(name: str, key: str, condition: str = "true") -> str:
    """Build the CTEs ``kept_<name>`` (valid, deduplicated staged rows) and ``merged_<name>`` (the upsert result)."""
    return f"""
    kept_{name} AS (
        FROM (FROM (SELECT DISTINCT * FROM stg_{name} WHERE COLUMNS(*) IS NOT NULL)
              QUALIFY count(*) OVER (PARTITION BY {key}) = 1)
        WHERE {condition}),
    merged_{name} AS (FROM kept_{name} UNION ALL FROM wh_{name} ANTI JOIN kept_{name} USING ({key}))"""


_REVENUE = {
    "orders": "ifnull(sum(sales_total), 0)",
    "order_items": "ifnull(sum(sales_amount), 0)",
}
_HAS_PARENTS = """
    order_id IN (SELECT order_id FROM merged_orders) AND product_id IN (SELECT product_id FROM merged_products)"""
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{name} != w.{name} THEN '{name}' END" for name in ORDERS.attributes
)

MERGE_STAGED_BATCH = f"""
    WITH {_merge("customers", "customer_id")}, {_merge("products", "product_id")},
         {_merge("orders", "order_id", "customer_id IN (SELECT customer_id FROM merged_customers)")},
         {_merge("order_items", "item_id", _HAS_PARENTS)}
""" + " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name,
           (SELECT count(*) FROM kept_{name} ANTI JOIN wh_{name} USING ({table.key[0]})) AS inserted,
           (SELECT count(*) FROM (FROM kept_{name} EXCEPT FROM wh_{name}) SEMI JOIN wh_{name} USING ({table.key[0]}))
               AS updated,
           (SELECT count(*) FROM (FROM kept_{name} INTERSECT FROM wh_{name})) AS unchanged,
           (SELECT count(*) FROM stg_{name} ANTI JOIN kept_{name} USING ({", ".join(table.columns)})) AS rejected,
           count(*) AS row_count, {_REVENUE.get(name, "NULL")}::DECIMAL(24,4) AS revenue
    FROM merged_{name}""" for name, table in zip(StarSchema._fields, MODEL_TABLES)
)

UPSERT_CUSTOMERS = f"""
    WITH {_merge("customers", "customer_id")}
    SELECT m.*, CASE WHEN w.customer_id IS NULL THEN 'inserted' WHEN m = w THEN 'unchanged' ELSE 'updated' END AS action
    FROM merged_customers m LEFT JOIN wh_customers w ON m.customer_id = w.customer_id"""

STAGED_ORDER_DIFF = f"""
    WITH {_merge("orders", "order_id")}
    SELECT s.order_id, IF(w.order_id IS NULL, 'insert', 'update') AS action,
           concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
           (s.sales_total - ifnull(w.sales_total, 0))::DECIMAL(24,4) AS sales_delta,
           (s.profit_total - ifnull(w.profit_total, 0))::DECIMAL(24,4) AS profit_delta
    FROM (FROM kept_orders EXCEPT FROM wh_orders) s LEFT JOIN wh_orders w ON s.order_id = w.order_id"""

INCREMENTAL_DAILY_SALES = f"""
    WITH {_merge("orders", "order_id")}
    SELECT *, order_date IN (
        SELECT order_date FROM kept_orders UNION SELECT order_date FROM wh_orders SEMI JOIN kept_orders USING (order_id)
    ) AS refreshed
    FROM ({daily_sales("merged_orders")})"""

APPLY_LINE_CHANGES = f"""
    WITH {LATEST_CHANGES_CTE}
    SELECT item_id, order_id, product_id, sales_amount, quantity, discount, profit, change_id
    FROM latest WHERE change_type != 'delete'
    UNION ALL SELECT *, NULL FROM wh_order_items ANTI JOIN latest USING (item_id)"""


def _weekly_subquery(agg_expr: str, table: str) -> str:
    return (
        f"(SELECT {agg_expr} FROM {table} WHERE {table}.week_start = weeks.week_start)"
    )


def _weekly_sum_subquery(column: str, table: str) -> str:
    return _weekly_subquery(f"ifnull(sum({column}), 0)::DECIMAL(24,4)", table)


SCHEDULED_FEED_REFRESH = f"""
    WITH feed AS (
        SELECT DISTINCT *, date_trunc('week', received_at)::DATE AS arrival,
               change_type = 'delete' OR ({NOT_NULL_PREDICATE} AND sales_amount > 0) AS valid
        FROM order_line_changes),
    weeks AS (
        SELECT arrival AS week_start, count(*) AS changes, count(*) FILTER (NOT valid) AS rejected
        FROM feed GROUP BY arrival),
    so_far AS (SELECT week_start, feed.* FROM weeks JOIN feed ON arrival <= week_start AND valid),
    latest AS (
        FROM so_far
        QUALIFY row_number() OVER (PARTITION BY week_start, item_id ORDER BY changed_at DESC, change_id DESC) = 1),
    items AS (
        SELECT week_start, order_id, product_id, sales_amount, profit FROM latest WHERE change_type != 'delete'
        UNION ALL SELECT week_start, order_id, product_id, sales_amount, profit
        FROM (FROM weeks, wh_order_items) ANTI JOIN latest USING (week_start, item_id)),
    touched AS (
        SELECT week_start, order_id FROM so_far WHERE change_type != 'delete'
        UNION SELECT week_start, w.order_id FROM latest JOIN wh_order_items w USING (item_id)),
    headers AS (
        FROM (FROM so_far WHERE change_type != 'delete' UNION ALL BY NAME FROM weeks, wh_orders)
        QUALIFY row_number() OVER (
            PARTITION BY week_start, order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
    placed AS (
        SELECT week_start, order_date, customer_id, sales_total, profit_total
        FROM headers ANTI JOIN touched USING (week_start, order_id)
        UNION ALL SELECT week_start, order_date, customer_id, sum(items.sales_amount), sum(items.profit)
        FROM headers JOIN touched USING (week_start, order_id) JOIN items USING (week_start, order_id)
        GROUP BY week_start, order_id, order_date, customer_id),
    known AS (FROM placed SEMI JOIN wh_customers USING (customer_id)),
    best AS (
        SELECT week_start, sum(sales_amount) AS sold FROM items SEMI JOIN wh_products USING (product_id)
        GROUP BY week_start, product_id QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY sold DESC) <= 10)
    SELECT *, {_weekly_subquery("count(*)", "placed")} AS orders, {_weekly_subquery("count(*)", "items")} AS order_items,
           {_weekly_subquery("count(DISTINCT order_date)", "placed")} AS days,
           {_weekly_sum_subquery("sales_total", "placed")} AS revenue, {_weekly_sum_subquery("profit_total", "placed")} AS profit,
           {_weekly_sum_subquery("sold", "best")} AS top_revenue, {_weekly_sum_subquery("sales_total", "known")} AS customer_revenue
    FROM weeks"""

RESTATE_ORDER_TOTALS = f"""
    WITH {LATEST_CHANGES_CTE},
    touched AS (
        SELECT order_id FROM latest WHERE change_type != 'delete'
        UNION SELECT order_id FROM wh_order_items SEMI JOIN latest USING (item_id))
    SELECT order_id, count(item_id) AS item_count, ifnull(sum(sales_amount), 0)::DECIMAL(24,4) AS sales_total,
           ifnull(sum(profit), 0)::DECIMAL(24,4) AS profit_total, min(wh_orders.sales_total) AS previous_sales_total
    FROM touched LEFT JOIN ({APPLY_LINE_CHANGES}) USING (order_id) LEFT JOIN wh_orders USING (order_id)
    GROUP BY order_id"""

FEED_LATENESS_AUDIT = """
    SELECT received_at::DATE AS received_date, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
           count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS over_hour,
           count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS over_day,
           floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS max_delay_seconds,
           count(DISTINCT change_id) FILTER (overtaken) AS out_of_order
    FROM (SELECT *, EXISTS (
              FROM order_line_changes other
              WHERE other.item_id = c.item_id AND other.received_at < c.received_at AND other.changed_at > c.changed_at
          ) AS overtaken FROM order_line_changes c)
    GROUP BY received_date"""
