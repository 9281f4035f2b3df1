"""DuckDB reference SQL for the exact analytics queries, using brute force where that is simplest."""

from orderloom.queries.dashboard_sql import LINES_CTE, MONEY_AGGREGATES
from orderloom.queries.ingestion_sql import CLEAN_LINES_CTES

_CONNECTED_COMPONENTS_CTES = """
    links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM traits a JOIN traits b ON a.trait = b.trait),
    reached(id, other) AS (SELECT id, id FROM traits UNION SELECT id, b FROM reached JOIN links ON other = a),
    grouped AS (SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id)"""

_PRODUCT_PAIRS_CTES = """
    members AS (SELECT DISTINCT order_id, product_id FROM wh_order_items),
    pairs AS (
        SELECT a.product_id AS a, b.product_id AS b, count(*) AS shared
        FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id != b.product_id GROUP BY ALL)"""

SALES_CUBE = f"""
    WITH {LINES_CTE}
    SELECT year(order_date)::INTEGER AS order_year, region, segment, category, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS items, {MONEY_AGGREGATES}
    FROM lines GROUP BY CUBE (order_year, region, segment, category) HAVING count(*) > 0"""

MONTHLY_GROWTH = """
    WITH months AS (
        SELECT state, date_trunc('month', order_date)::DATE AS order_month, sum(sales_total)::DECIMAL(24,4) AS revenue
        FROM wh_orders GROUP BY ALL)
    SELECT m.*,
           (SELECT sum(revenue) FROM months e WHERE e.state = m.state
            AND e.order_month BETWEEN date_trunc('year', m.order_month) AND m.order_month
           )::DECIMAL(24,4) AS ytd_revenue,
           100 * (m.revenue - one.revenue) / nullif(one.revenue, 0) AS mom_pct,
           100 * (m.revenue - twelve.revenue) / nullif(twelve.revenue, 0) AS yoy_pct
    FROM months m
    LEFT JOIN months one ON one.state = m.state AND one.order_month = m.order_month - INTERVAL 1 MONTH
    LEFT JOIN months twelve ON twelve.state = m.state AND twelve.order_month = m.order_month - INTERVAL 12 MONTHS"""

ROLLING_STATE_REVENUE = """
    WITH sold AS (SELECT state, order_date, sum(sales_total)::DECIMAL(24,4) AS revenue FROM wh_orders GROUP BY ALL)
    SELECT d.*, (sum(e.revenue) FILTER (e.order_date > d.order_date - 7))::DECIMAL(24,4) AS revenue_7d,
           (sum(e.revenue) FILTER (e.order_date > d.order_date - 28))::DECIMAL(24,4) AS revenue_28d,
           sum(e.revenue)::DECIMAL(24,4) AS running_revenue
    FROM sold d JOIN sold e ON e.state = d.state AND e.order_date <= d.order_date GROUP BY ALL"""

DAILY_REVENUE_ALERTS = """
    WITH calendar AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
        FROM wh_orders),
    sold AS (
        SELECT region, order_date, ifnull(sum(sales_total), 0)::DECIMAL(24,4) AS revenue
        FROM (SELECT DISTINCT region FROM wh_orders) JOIN calendar ON true
        LEFT JOIN wh_orders USING (region, order_date) GROUP BY ALL),
    compared AS (
        SELECT *, sum(revenue) OVER earlier AS history, count(*) OVER earlier AS weeks_known FROM sold
        WINDOW earlier AS (
            PARTITION BY region, dayofweek(order_date) ORDER BY order_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
    SELECT region, order_date, revenue, history / 8 AS baseline,
           CASE WHEN 4 * revenue > history THEN 'spike' WHEN 16 * revenue < history THEN 'drop' END AS alert
    FROM compared WHERE weeks_known = 8 AND history > 0 AND alert IS NOT NULL"""

SHIPPING_LEAD_TIMES = """
    SELECT ship_mode, region, orders, negative_orders, list_avg(waits) AS mean_days,
           waits[(50 * len(waits) + 99) // 100] AS median_days, waits[(95 * len(waits) + 99) // 100] AS p95_days,
           waits[-1] AS max_days
    FROM (SELECT ship_mode, region, count(*) AS orders, count(*) FILTER (ship_date < order_date) AS negative_orders,
                 list_sort(list((ship_date - order_date)::INTEGER) FILTER (ship_date >= order_date)) AS waits
          FROM wh_orders GROUP BY ALL)"""

PRICE_VOLUME_BRIDGE = f"""
    WITH {LINES_CTE},
    sold AS (
        SELECT product_id, category, year(order_date) AS y, sum(sales_amount) AS r, sum(quantity) AS q
        FROM lines GROUP BY ALL),
    paired AS (
        SELECT y, category, ifnull(n.r, 0) AS r1, ifnull(b.r, 0) AS r0, n.q AS q1, b.q AS q0,
               ifnull(n.q > 0 AND b.q > 0, false) AS continues
        FROM sold n FULL JOIN (SELECT * REPLACE (y + 1 AS y) FROM sold) b USING (product_id, category, y))
    SELECT y::INTEGER AS order_year, category, sum(r0)::DECIMAL(24,4) AS previous_revenue,
           sum(r1)::DECIMAL(24,4) AS revenue, ifnull(sum((q1 - q0) * (r0 / q0)) FILTER (continues), 0) AS volume_effect,
           ifnull(sum(r1 - r0) FILTER (continues), 0) - volume_effect AS price_effect,
           ifnull(sum(r1 - r0) FILTER (NOT continues), 0)::DECIMAL(24,4) AS assortment_effect
    FROM paired WHERE y > (SELECT min(y) FROM sold) AND y <= (SELECT max(y) FROM sold) GROUP BY y, category"""

DISCOUNT_BAND_PROFIT = f"""
    SELECT category, sub_category,
           CASE WHEN discount > 1 THEN 'invalid' WHEN discount > 0.4 THEN 'high' WHEN discount > 0.2 THEN 'medium'
                WHEN discount > 0 THEN 'low' WHEN discount = 0 THEN 'none' ELSE 'invalid' END AS band,
           count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines, sum(quantity)::BIGINT AS units_sold,
           {MONEY_AGGREGATES}, ifnull(100 * sum(profit) / nullif(sum(sales_amount), 0), 0) AS margin
    FROM wh_order_items JOIN wh_products USING (product_id) GROUP BY category, sub_category, band"""

TOP_PRODUCTS_PER_STATE_CATEGORY = f"""
    WITH {LINES_CTE}
    SELECT state, category, (row_number() OVER (market ORDER BY revenue DESC, product_id))::INTEGER AS position,
           product_id, product_name, units_sold, revenue,
           ifnull(100 * revenue / nullif(sum(revenue) OVER market, 0), 0) AS revenue_share
    FROM (SELECT state, category, product_id, product_name, sum(quantity)::BIGINT AS units_sold, {MONEY_AGGREGATES}
          FROM lines GROUP BY ALL)
    WINDOW market AS (PARTITION BY state, category) QUALIFY position <= 3"""

PRODUCT_ABC_CLASSES = """
    SELECT product_id, row_number() OVER ranking AS position, revenue,
           (sum(revenue) OVER ranking)::DECIMAL(24,4) AS cumulative_revenue,
           CASE WHEN revenue > 0 AND cumulative_revenue - revenue < 0.8 * sum(revenue) OVER () THEN 'A'
                WHEN revenue > 0 AND cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
                ELSE 'C' END AS abc_class
    FROM (SELECT product_id, ifnull(sum(sales_amount), 0)::DECIMAL(24,4) AS revenue
          FROM wh_products LEFT JOIN wh_order_items USING (product_id) GROUP BY product_id)
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)"""

CUSTOMER_ADDRESS_HISTORY = """
    WITH visits AS (
        SELECT *, [segment, country, city, state, region] AS address FROM wh_orders
        QUALIFY order_id = max(order_id) OVER (PARTITION BY customer_id, order_date)),
    moves AS (
        FROM visits QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY order_date))
    SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version, segment, country, city, state, region,
           order_date AS valid_from, lead(order_date) OVER in_time AS valid_to
    FROM moves WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)"""

CUSTOMER_RFM_SCORES = """
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ())::INTEGER AS value_score
    FROM (SELECT customer_id, ((SELECT max(order_date) FROM wh_orders) - max(order_date))::INTEGER AS recency_days,
                 count(*) AS orders_count, sum(sales_total)::DECIMAL(24,4) AS lifetime_value
          FROM wh_orders SEMI JOIN wh_customers USING (customer_id) GROUP BY customer_id)"""

COHORT_RETENTION = """
    WITH firsts AS (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM wh_orders GROUP BY 1),
    cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM firsts)
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, 100 * active_customers / cohort_size AS retention_pct,
           sum(sales_total)::DECIMAL(24,4) AS revenue
    FROM wh_orders JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size"""

ROLLING_ACTIVE_CUSTOMERS = """
    WITH visits AS (
        SELECT customer_id, order_date AS seen, min(order_date) OVER (PARTITION BY customer_id) AS since FROM wh_orders)
    SELECT order_date, count(DISTINCT customer_id) FILTER (since = order_date) AS new_customers,
           count(DISTINCT customer_id) FILTER (seen = order_date) AS customers,
           count(DISTINCT customer_id) FILTER (seen > order_date - 30) AS active_30d,
           count(DISTINCT customer_id) AS active_365d
    FROM (SELECT DISTINCT order_date FROM wh_orders) JOIN visits ON seen BETWEEN order_date - 364 AND order_date
    GROUP BY order_date"""

CUSTOMER_IDENTITY_GROUPS = f"""
    WITH RECURSIVE {CLEAN_LINES_CTES},
    traits AS (
        SELECT DISTINCT customer_id AS id,
               CASE WHEN customer_name != '' AND postal_code != '' THEN [lower(customer_name), postal_code] END AS trait
        FROM clean WHERE customer_id != ''),
    {_CONNECTED_COMPONENTS_CTES}
    SELECT id AS customer_id, group_id, group_size FROM grouped"""

PRODUCT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE {CLEAN_LINES_CTES},
    traits AS (SELECT DISTINCT product_id AS id, nullif(product_name, '') AS trait FROM clean WHERE product_id != ''),
    {_CONNECTED_COMPONENTS_CTES}
    SELECT group_id, count(DISTINCT product_id) AS product_ids,
           count(DISTINCT nullif(product_name, '')) AS product_names, sum(sales)::DECIMAL(24,4) AS revenue
    FROM clean JOIN grouped ON id = product_id GROUP BY group_id"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH {_PRODUCT_PAIRS_CTES}, held AS (SELECT product_id, count(*) AS baskets FROM members GROUP BY product_id)
    SELECT a AS product_a, b AS product_b, shared AS pair_orders, x.baskets AS orders_a, y.baskets AS orders_b,
           shared / x.baskets AS confidence,
           (SELECT count(DISTINCT order_id) FROM members) * shared / (x.baskets * y.baskets) AS lift
    FROM pairs JOIN held x ON x.product_id = a JOIN held y ON y.product_id = b WHERE a < b AND shared >= 3"""

COPURCHASE_PRODUCT_RANK = f"""
    WITH RECURSIVE {_PRODUCT_PAIRS_CTES},
    shares AS MATERIALIZED (
        SELECT a, b, shared / sum(shared) OVER (PARTITION BY a) AS share, (SELECT count(DISTINCT a) FROM pairs) AS n
        FROM pairs),
    scores(iteration, product_id, neighbours, score) AS (
        SELECT 0, a, count(*), 1 / n FROM shares GROUP BY a, n
        UNION ALL
        SELECT iteration + 1, b, count(*), 0.15 / n + 0.85 * sum(score * share)
        FROM scores JOIN shares ON a = product_id WHERE iteration < 20 GROUP BY iteration, b, n)
    SELECT product_id, neighbours, score FROM scores WHERE iteration = 20"""

FREQUENT_BASKETS = """
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT DISTINCT order_id, sub_category FROM wh_order_items JOIN wh_products USING (product_id)),
    size AS (SELECT count(DISTINCT order_id) AS n FROM members),
    held(order_id, labels) AS (
        SELECT DISTINCT order_id, []::VARCHAR[] FROM members
        UNION ALL
        SELECT order_id, list_append(labels, sub_category) AS larger FROM held JOIN members USING (order_id)
        WHERE len(labels) = 0 OR sub_category > labels[-1]
        QUALIFY count(*) OVER (PARTITION BY larger) >= (SELECT greatest(2, n / 500) FROM size))
    SELECT array_to_string(labels, '|') AS sub_categories, len(labels)::INTEGER AS set_size, count(*) AS orders,
           count(*) / (SELECT n FROM size) AS support
    FROM held WHERE len(labels) > 0 GROUP BY labels"""

OPEN_ORDER_BACKLOG = """
    WITH orders AS (FROM wh_orders WHERE ship_date >= order_date),
    days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM orders)
    SELECT regions.region, day AS backlog_date, count(*) FILTER (order_date = day) AS placed,
           count(*) FILTER (ship_date = day) AS shipped, count(*) FILTER (ship_date > day) AS open_orders,
           ifnull(sum(sales_total) FILTER (ship_date > day), 0)::DECIMAL(24,4) AS open_value,
           (day - min(order_date) FILTER (ship_date > day))::INTEGER AS oldest_open_days
    FROM (SELECT DISTINCT region FROM orders) regions CROSS JOIN days
    LEFT JOIN orders ON orders.region = regions.region AND day BETWEEN order_date AND ship_date
    GROUP BY regions.region, day"""
