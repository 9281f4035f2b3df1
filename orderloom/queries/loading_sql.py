"""DuckDB SQL equivalents of the loading queries."""

from orderloom.queries.ingestion_sql import (
    CLEAN_LINES_CTES,
    SOURCE_FILES_CTES,
    ORDER_HEADER_SQL,
    MODEL_CTES,
    build_cleaning_ctes,
)
from orderloom.queries.quality_sql import checks
from orderloom.schemas import MODEL_TABLES, StarSchema, Table

_MONEY_COLUMNS = {
    "orders": ("sales_total", "profit_total"),
    "order_items": ("sales_amount", "profit"),
}

_LOAD_VALIDATION_CTES = """
    problems AS (SELECT
        (SELECT count(*) FROM checked WHERE fault[1] = 'bad_row_id') AS bad_row_ids,
        (SELECT count(*) FROM (SELECT item_id FROM order_items GROUP BY ALL HAVING count(*) > 1)) AS repeated_item_ids,
        (SELECT count(*) FROM (SELECT order_id FROM orders GROUP BY ALL HAVING count(*) > 1)) AS repeated_order_ids),
    gate AS (SELECT *, bad_row_ids + repeated_item_ids + repeated_order_ids = 0 AS loaded FROM problems)"""

_FILE_INGESTION_CTES = f"""
    {SOURCE_FILES_CTES},
    ranked AS (SELECT row_number() OVER (ORDER BY file_name, record_no) AS line_no, * FROM records),
    {build_cleaning_ctes("ranked")}, {MODEL_CTES}, {_LOAD_VALIDATION_CTES}"""


def _text_chars_sql(table: Table) -> str:
    concat_expr = " || ".join(
        name for name, data_type in table.types.items() if data_type == "string"
    )
    return f"ifnull(sum(length({concat_expr})), 0)::BIGINT AS text_chars"


def _money_total_sql(table_name: str, column_index: int) -> str:
    return (
        f"ifnull(sum({_MONEY_COLUMNS[table_name][column_index]}), 0)"
        if table_name in _MONEY_COLUMNS
        else "NULL"
    ) + "::DECIMAL(24,4)"


FULL_REFRESH_RUN = f"""
    WITH {_FILE_INGESTION_CTES},
    findings AS (SELECT
        (SELECT {_money_total_sql("orders", 0)} FROM orders) AS revenue,
        (SELECT {_money_total_sql("orders", 1)} FROM orders) AS profit,
        (SELECT category FROM order_items JOIN products USING (product_id)
         GROUP BY category ORDER BY sum(sales_amount) DESC, category LIMIT 1) AS top_category,
        (SELECT order_date FROM clean GROUP BY order_date ORDER BY sum(sales) DESC, order_date LIMIT 1) AS best_day,
        (SELECT state FROM clean GROUP BY state ORDER BY sum(sales) DESC, state LIMIT 1) AS top_state,
        (SELECT arg_min(customer_name, line_no) FROM clean
         GROUP BY customer_id ORDER BY sum(sales) DESC, customer_id LIMIT 1) AS best_customer,
        (SELECT ifnull(string_agg(check_name, ',' ORDER BY check_no), '') FROM ({checks("")})
         WHERE violations > 0) AS quality_issues)
    SELECT (SELECT count(*) FROM verdicts WHERE NOT accepted) AS files_refused,
           {", ".join(f"(SELECT count(*) FROM {name}) AS {name}" for name in StarSchema._fields)}, loaded, findings.*
    FROM gate LEFT JOIN findings ON loaded"""

CLEAN_AND_EXPORT = f"WITH {CLEAN_LINES_CTES}, {MODEL_CTES} " + " UNION ALL ".join(f"""
    SELECT '{name}_clean' AS export_name, count(*) AS row_count, count(DISTINCT {table.key[0]}) AS distinct_keys,
           {_text_chars_sql(table)}, {_money_total_sql(name, 0)} AS revenue
    FROM {name}""" for name, table in zip(StarSchema._fields, MODEL_TABLES))

REBUILD_WAREHOUSE = f"""
    WITH {_FILE_INGESTION_CTES},
    best AS (
        SELECT sum(sales) AS sold, sum(profit) AS earned FROM clean
        GROUP BY product_id ORDER BY sold DESC, product_id LIMIT 10),
    sizes(table_name, size, sold, earned) AS (
        SELECT 'dim_customers', count(*), NULL, NULL FROM customers
        UNION ALL SELECT 'dim_products', count(*), NULL, NULL FROM products
        UNION ALL SELECT 'fact_orders', count(*), sum(sales_total), sum(profit_total) FROM orders
        UNION ALL SELECT 'fact_order_items', count(*), sum(sales), sum(profit) FROM clean
        UNION ALL SELECT 'daily_sales', count(DISTINCT order_date), sum(sales), sum(profit) FROM clean
        UNION ALL SELECT 'top_products', count(*), sum(sold), sum(earned) FROM best
        UNION ALL SELECT 'customer_summary', count(DISTINCT customer_id), sum(sales), sum(profit) FROM clean)
    SELECT table_name, IF(loaded, size, 0) AS row_count,
           IF(table_name LIKE 'dim%', NULL, IF(loaded, ifnull(sold, 0), 0))::DECIMAL(24,4) AS revenue,
           IF(table_name LIKE 'dim%', NULL, IF(loaded, ifnull(earned, 0), 0))::DECIMAL(24,4) AS profit
    FROM sizes, gate"""

_POST_LOAD_ROW_COUNTS = ", ".join(
    f"IF(loaded, (SELECT count(*) FROM {name}), (SELECT count(*) FROM wh_{name})) AS {name}"
    for name in StarSchema._fields
)

GUARDED_RELOAD = f"""
    WITH {CLEAN_LINES_CTES}, {MODEL_CTES}, {_LOAD_VALIDATION_CTES}
    SELECT gate.*, {_POST_LOAD_ROW_COUNTS},
           IF(loaded, (SELECT {_money_total_sql("orders", 0)} FROM orders), (SELECT {_money_total_sql("orders", 0)} FROM wh_orders)) revenue
    FROM gate"""

_LOADABLE_LINES_CTES = f"""
    single AS (FROM clean QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY line_no) = 1),
    agreeing AS (
        FROM single QUALIFY row({ORDER_HEADER_SQL}) = first(row({ORDER_HEADER_SQL})) OVER (PARTITION BY order_id ORDER BY line_no))"""

LOAD_WITH_QUARANTINE = f"""
    WITH {CLEAN_LINES_CTES}, {_LOADABLE_LINES_CTES}
    SELECT order_id, {ORDER_HEADER_SQL}, count(*) AS item_count,
           sum(sales)::DECIMAL(24,4) AS sales_total, sum(profit)::DECIMAL(24,4) AS profit_total
    FROM agreeing GROUP BY ALL"""

_NEW_ENTITY_COUNTS = ", ".join(
    f"""(SELECT count(*) FROM (SELECT min(file_name) AS home FROM loaded GROUP BY {entity}_id)
         WHERE home = v.file_name) AS new_{entity}s"""
    for entity in ("customer", "product", "order")
)

INGEST_NEW_FILES = f"""
    WITH {_FILE_INGESTION_CTES}, {_LOADABLE_LINES_CTES},
    loaded AS (FROM agreeing JOIN (SELECT line_no, file_name FROM ranked) USING (line_no))
    SELECT v.file_name, accepted, count(line_no) AS loaded_lines,
           IF(accepted, v.records, 0) - count(line_no) AS quarantined_lines, {_NEW_ENTITY_COUNTS},
           ifnull(sum(sales), 0)::DECIMAL(24,4) AS revenue
    FROM verdicts v LEFT JOIN loaded USING (file_name) GROUP BY v.file_name, accepted, v.records"""

PUBLISH_TO_SQL_DATABASE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count, {_text_chars_sql(table)},
           {_money_total_sql(name, 0)} AS revenue, {_money_total_sql(name, 1)} AS profit
    FROM wh_{name}""" for name, table in zip(StarSchema._fields, MODEL_TABLES))

PUBLISH_CHECKED_WAREHOUSE = """
    WITH orders AS (FROM wh_orders SEMI JOIN wh_customers USING (customer_id)),
    items AS (FROM wh_order_items SEMI JOIN orders USING (order_id) SEMI JOIN wh_products USING (product_id)),
    best AS (SELECT sum(sales_amount) AS sold FROM items GROUP BY product_id ORDER BY sold DESC LIMIT 10),
    sizes(table_name, row_count, source_rows, foreign_keys, sold) AS (
        SELECT 'dim_customers', count(*), NULL, 0, NULL FROM wh_customers
        UNION ALL SELECT 'dim_products', count(*), NULL, 0, NULL FROM wh_products
        UNION ALL SELECT 'fact_orders', count(*), (SELECT count(*) FROM wh_orders), 1, sum(sales_total) FROM orders
        UNION ALL
        SELECT 'fact_order_items', count(*), (SELECT count(*) FROM wh_order_items), 2, sum(sales_amount) FROM items
        UNION ALL SELECT 'daily_sales', count(DISTINCT order_date), NULL, 0, sum(sales_total) FROM orders
        UNION ALL SELECT 'top_products', count(*), NULL, 0, sum(sold) FROM best
        UNION ALL SELECT 'customer_summary', (SELECT count(*) FROM wh_customers), NULL, 0, sum(sales_total) FROM orders)
    SELECT table_name, row_count, ifnull(source_rows - row_count, 0) AS held_back, foreign_keys,
           IF(table_name LIKE 'dim%', NULL, ifnull(sold, 0))::DECIMAL(24,4) AS revenue
    FROM sizes"""
