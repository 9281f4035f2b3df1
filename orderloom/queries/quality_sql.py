"""DuckDB SQL equivalents of the data quality queries."""

from orderloom.schemas import MODEL_TABLES, StarSchema

_LAYER_PREFIXES = {"warehouse": "wh_", "staged": "stg_"}
_STAGED_TABLES = {
    f"stg_{name}": table for name, table in zip(StarSchema._fields, MODEL_TABLES)
}
_FOREIGN_KEYS = (
    ("order_customer", "orders", "customers", "customer_id"),
    ("item_order", "order_items", "orders", "order_id"),
    ("item_product", "order_items", "products", "product_id"),
)


def _orphan_count_sql(prefix: str, table_name: str) -> str:
    """Build a SQL expression that counts a table's violations across all of its foreign keys."""
    count_subqueries = (
        f"(SELECT count({column}) FROM {prefix}{child} ANTI JOIN {prefix}{parent} USING ({column}))"
        for _, child, parent, column in _FOREIGN_KEYS
        if child == table_name
    )
    return " + ".join(["0::BIGINT", *count_subqueries])


def checks(prefix: str) -> str:
    """Build the SQL for the six quality checks on the model tables whose names start with ``prefix``."""
    return f"""
    SELECT 1 AS check_no, 'null_customers' AS check_name, count(*) AS violations,
           'Customers without an id or a city' AS finding
    FROM {prefix}customers WHERE customer_id IS NULL OR city IS NULL
    UNION ALL SELECT 2, 'null_products', count(*), 'Products without an id or a category'
    FROM {prefix}products WHERE product_id IS NULL OR category IS NULL
    UNION ALL SELECT 3, 'nonpositive_orders', count(*), 'Orders with sales of 0 or less'
    FROM {prefix}orders WHERE sales_total <= 0
    UNION ALL SELECT 4, 'orphan_items', count(*), 'Order lines that belong to no order'
    FROM {prefix}order_items ANTI JOIN {prefix}orders USING (order_id)
    UNION ALL SELECT 5, 'discount_range', count(*), 'Order lines with a discount outside 0 to 1'
    FROM {prefix}order_items WHERE discount NOT BETWEEN 0 AND 1
    UNION ALL SELECT 6, 'order_totals', count(*), 'Orders whose totals differ from their lines'
    FROM (SELECT DISTINCT order_id, sales_total, profit_total FROM {prefix}orders)
    LEFT JOIN (SELECT order_id, sum(sales_amount) AS sold, sum(profit) AS earned FROM {prefix}order_items GROUP BY ALL)
        USING (order_id)
    WHERE abs(ifnull(sales_total, 0) - ifnull(sold, 0)) > 0.01
       OR abs(ifnull(profit_total, 0) - ifnull(earned, 0)) > 0.01"""


QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{layer}' AS layer, check_no, check_name, violations, violations = 0 AS passed,
           CASE WHEN violations > 0 THEN finding || ': ' || violations || '.' END AS message
    FROM ({checks(prefix)})""" for layer, prefix in _LAYER_PREFIXES.items())

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS foreign_key, count(*) AS child_rows, count(*) - count(id) AS null_refs,
           count(*) FILTER (orphan) AS orphan_rows, count(DISTINCT id) FILTER (orphan) AS missing_parents,
           orphan_rows = 0 AS passed
    FROM (SELECT c.{column} AS id,
                 id IS NOT NULL AND NOT EXISTS (FROM {prefix}{parent} p WHERE p.{column} = c.{column}) AS orphan
          FROM {prefix}{child} c)"""
    for layer, prefix in _LAYER_PREFIXES.items()
    for name, child, parent, column in _FOREIGN_KEYS
)

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT *, null_keys = 0 AND repeated_keys = 0 AS passed FROM (
        SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
               (SELECT count(*) FROM (SELECT {key} FROM {name} GROUP BY ALL HAVING count({key}) > 1)) AS repeated_keys,
               count({key}) - count(DISTINCT {key}) AS surplus_rows,
               (SELECT count(*) FROM (
                   SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY ALL HAVING count({key}) > 1
               )) AS conflicting_keys
        FROM {name})""" for name, table in _STAGED_TABLES.items() for key in table.key)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_rows, null_rows = 0 AS passed
    FROM {name}""" for name, table in _STAGED_TABLES.items() for column in table.columns
)

CHECK_LOAD_GATE = " UNION ALL ".join(
    f"""
    FROM (SELECT '{layer}' AS layer, '{table.name}' AS table_name, count(*) AS row_count,
                 count(DISTINCT {key}) FILTER (holders > 1) AS repeated_keys,
                 count(*) - (SELECT count(*) FROM {prefix}{name} WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows,
                 {_orphan_count_sql(prefix, name)} AS orphan_rows
          FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS holders FROM {prefix}{name}))"""
    for layer, prefix in _LAYER_PREFIXES.items()
    for name, table in zip(StarSchema._fields, MODEL_TABLES)
    for key in table.key
)


def _column_drift_sql(table: str, column: str, is_numeric: bool) -> str:
    window = "OVER (ORDER BY value)" if is_numeric else "OVER (PARTITION BY value)"
    out_of_range = f"value NOT BETWEEN (SELECT min({column}) FROM wh_{table}) AND (SELECT max({column}) FROM wh_{table})"
    return f"""
    SELECT '{column}' AS column_name, ifnull(sum(w), 0)::BIGINT AS warehouse_values,
           ifnull(sum(s), 0)::BIGINT AS staged_values,
           IF(sum(w) > 0 AND sum(s) > 0, {"max(gap)" if is_numeric else "sum(gap) / 2"}, NULL) AS distance,
           ifnull(sum(s) FILTER (ifnull({out_of_range if is_numeric else "w = 0"}, true)), 0)::BIGINT AS unseen_values
    FROM (SELECT *, abs(sum(w) {window} / sum(w) OVER () - sum(s) {window} / sum(s) OVER ()) AS gap
          FROM (SELECT value, sum(side) AS s, count(*) - sum(side) AS w
                FROM (SELECT {column} AS value, 0 AS side FROM wh_{table} UNION ALL SELECT {column}, 1 FROM stg_{table})
                WHERE value IS NOT NULL GROUP BY value))"""


STAGED_BATCH_DRIFT = " UNION ALL ".join(
    [
        *(
            _column_drift_sql("order_items", name, True)
            for name in ("sales_amount", "quantity", "discount", "profit")
        ),
        _column_drift_sql("order_items", "product_id", False),
        *(
            _column_drift_sql("orders", name, False)
            for name in ("ship_mode", "segment", "region", "state", "city")
        ),
    ]
)

ORDER_TOTAL_MISMATCHES = """
    SELECT order_id, count(item_id) AS line_count,
           ifnull(sum(sales_amount), 0)::DECIMAL(24,4) AS line_sales,
           ifnull(sum(profit), 0)::DECIMAL(24,4) AS line_profit,
           (min(sales_total) - line_sales)::DECIMAL(24,4) AS sales_diff,
           (min(profit_total) - line_profit)::DECIMAL(24,4) AS profit_diff
    FROM wh_orders LEFT JOIN wh_order_items USING (order_id)
    GROUP BY order_id HAVING abs(sales_diff) > 0.01 OR abs(profit_diff) > 0.01"""

REVENUE_RECONCILIATION = """
    WITH amounts AS (
        SELECT order_date, 'stated' AS kind, sales_total AS amount FROM wh_orders
        UNION ALL
        SELECT order_date,
               CASE WHEN order_date IS NULL THEN 'no order' WHEN customer_name IS NULL THEN 'no customer'
                    WHEN product_name IS NULL THEN 'no product' ELSE 'shown' END,
               sales_amount
        FROM wh_order_items LEFT JOIN wh_orders USING (order_id)
        LEFT JOIN wh_customers USING (customer_id) LEFT JOIN wh_products USING (product_id))
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           sum(IF(kind = 'stated', amount, 0))::DECIMAL(24,4) AS order_revenue,
           sum(IF(kind != 'stated', amount, 0))::DECIMAL(24,4) AS line_revenue,
           sum(IF(kind = 'shown', amount, 0))::DECIMAL(24,4) AS dashboard_revenue,
           sum(IF(kind = 'no customer', amount, 0))::DECIMAL(24,4) AS unknown_customer_revenue,
           sum(IF(kind = 'no product', amount, 0))::DECIMAL(24,4) AS unknown_product_revenue
    FROM amounts GROUP BY order_month"""
