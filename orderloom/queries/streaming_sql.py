"""Expected final results of the streaming queries, as DuckDB batch SQL over the full input."""

from orderloom.queries.dashboard_sql import MONEY_AGGREGATES
from orderloom.queries.incremental_sql import NOT_NULL_PREDICATE, LATEST_CHANGES_CTE
from orderloom.queries.ingestion_sql import CLEAN_LINES_CTES
from orderloom.queries.reporting_sql import rounded_mean_sql
from orderloom.schemas import CUSTOMERS, ITEMS

_BOOKINGS_CTE = f"""
    booked AS (
        SELECT DISTINCT * FROM order_line_changes WHERE change_type = 'insert' AND {NOT_NULL_PREDICATE} AND sales_amount > 0)"""

STREAM_CLEAN_INGEST = f"""
    WITH {CLEAN_LINES_CTES}
    SELECT ifnull(fault[1], 'clean') AS outcome, count(*) AS line_count, min(line_no) AS first_line_no,
           max(line_no) AS last_line_no, (sum(typed_sales) FILTER (fault IS NULL))::DECIMAL(24,4) AS revenue
    FROM checked GROUP BY outcome"""

STREAM_CUSTOMER_DIMENSION = f"""
    WITH {CLEAN_LINES_CTES}
    SELECT DISTINCT ON (customer_id) {", ".join(CUSTOMERS.columns)}, line_no AS first_line_no
    FROM clean ORDER BY line_no"""

STREAM_DEDUPLICATE_CHANGES = """
    SELECT DISTINCT change_id, changed_at, received_at, change_type, item_id, order_id, sales_amount
    FROM order_line_changes"""

STREAM_CURRENT_LINES = f"""
    WITH {LATEST_CHANGES_CTE}
    SELECT item_id, change_id, changed_at, change_type = 'delete' AS deleted,
           {", ".join(f"IF(deleted, NULL, {name}) AS {name}" for name in ITEMS.attributes)}
    FROM latest"""

STREAM_DAILY_SALES = f"""
    WITH {LATEST_CHANGES_CTE}
    SELECT order_date, count(DISTINCT order_id) AS orders_count, {MONEY_AGGREGATES},
           {rounded_mean_sql("revenue", "orders_count")} AS avg_order_value
    FROM latest WHERE change_type != 'delete' GROUP BY order_date"""

STREAM_QUALITY_ALERTS = f"""
    SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
           count(*) FILTER (NOT ({NOT_NULL_PREDICATE})) AS incomplete, count(*) FILTER (sales_amount <= 0) AS nonpositive,
           count(*) FILTER (discount NOT BETWEEN 0 AND 1) AS bad_discount,
           count(*) FILTER (NOT ({NOT_NULL_PREDICATE} AND sales_amount > 0 AND discount BETWEEN 0 AND 1)) AS bad_changes,
           10 * bad_changes > changes AS alert
    FROM (SELECT DISTINCT * FROM order_line_changes WHERE change_type != 'delete') GROUP BY hour_start"""

STREAM_HOURLY_CATEGORY_SALES = f"""
    WITH {_BOOKINGS_CTE}
    SELECT date_trunc('hour', changed_at) AS hour_start, category, count(*) AS line_count,
           sum(quantity)::BIGINT AS units_sold, {MONEY_AGGREGATES}
    FROM booked LEFT JOIN wh_products USING (product_id) GROUP BY ALL"""

STREAM_TRENDING_PRODUCTS = f"""
    WITH {_BOOKINGS_CTE},
    totals AS (
        SELECT time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(back) AS period_start, product_id,
               sum(quantity)::BIGINT AS units_sold, sum(sales_amount)::DECIMAL(24,4) AS revenue
        FROM booked, unnest([0, 6, 12, 18]) AS steps(back) GROUP BY ALL)
    SELECT period_start,
           (row_number() OVER (PARTITION BY period_start ORDER BY revenue DESC, product_id))::INTEGER AS position,
           product_id, units_sold, revenue
    FROM totals QUALIFY position <= 10"""

STREAM_BUYING_SESSIONS = f"""
    WITH {_BOOKINGS_CTE},
    gaps AS (SELECT *, lag(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS before FROM booked),
    started AS (
        SELECT *, max(changed_at) FILTER (before IS NULL OR changed_at > before + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY customer_id ORDER BY changed_at) AS session_start
        FROM gaps)
    SELECT customer_id, session_start, max(changed_at) AS session_end, count(*) AS line_count,
           sum(sales_amount)::DECIMAL(24,4) AS revenue
    FROM started GROUP BY ALL"""

STREAM_QUICK_CANCELLATIONS = f"""
    WITH {_BOOKINGS_CTE}
    SELECT DISTINCT b.change_id AS insert_id, d.change_id AS delete_id, b.item_id, b.order_id,
           b.changed_at AS booked_at, d.changed_at AS cancelled_at, b.sales_amount
    FROM booked b JOIN order_line_changes d ON d.item_id = b.item_id AND d.change_type = 'delete'
    WHERE d.changed_at BETWEEN b.changed_at AND b.changed_at + INTERVAL 24 HOURS"""
