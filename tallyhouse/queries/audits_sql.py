"""DuckDB reference SQL for the ``audits`` queries."""

from tallyhouse.model import SOURCES_WITH_FEEDS, FOREIGN_KEYS, SOURCES
from tallyhouse.queries import base_sql as base
from tallyhouse.queries.base_sql import ITEMS, ORDERS, enrich_items, union_all

TABLE_AUDIT = union_all(
    f"""SELECT '{source.name}' AS table_name, '{column}' AS column_name, {position} AS column_no,
        replace(replace(lower(typeof(any_value({column}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
        count(*) AS row_count, count(*) - count({column}) AS null_rows FROM {source.name}"""
    for source in SOURCES
    for position, column in enumerate(source.columns, start=1)
)

PRIMARY_KEY_AUDIT = union_all(
    f"""SELECT '{source.name}' AS table_name, count(*) AS row_count, count(*) - count({source.key}) AS null_key_rows,
        count(DISTINCT {source.key}) AS distinct_keys,
        (SELECT count(id) FROM (SELECT {source.key} AS id FROM {source.name} GROUP BY ALL HAVING count(*) > 1))
            AS repeated_keys,
        (SELECT count(id) FROM (
            SELECT {source.key} AS id FROM (SELECT DISTINCT * FROM {source.name}) GROUP BY ALL HAVING count(*) > 1))
            AS conflicting_keys
    FROM {source.name}"""
    for source in SOURCES
)

ORPHAN_REFERENCE_AUDIT = union_all(
    f"""SELECT '{source.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_rows, count({column}) FILTER (id IS NULL) AS orphan_rows,
        count(DISTINCT {column}) FILTER (id IS NULL) AS orphan_ids
    FROM {source.name} LEFT JOIN (SELECT DISTINCT {target.key} AS id FROM {target.name}) ON {column} = id"""
    for source, column, target in FOREIGN_KEYS
)

ORDERS_WITHOUT_LINES = f"""
SELECT order_id, count(*) AS header_rows, min(order_date) AS order_date
FROM {ORDERS} ANTI JOIN order_details USING (order_id) WHERE order_id IS NOT NULL GROUP BY ALL"""

CUSTOMER_NAMESAKE_AUDIT = """
SELECT customer_name, city, country, count(DISTINCT customer_id) AS customer_count,
    min(customer_id) AS lowest_customer_id, max(customer_id) AS highest_customer_id,
    count(DISTINCT order_id) AS total_orders
FROM customers JOIN order_headers USING (customer_id) SEMI JOIN order_details USING (order_id)
GROUP BY ALL HAVING customer_count > 1"""

REVENUE_RECONCILIATION = f"""
WITH headers AS (SELECT order_id, count(*) AS copies, max(order_date) AS order_date FROM {ORDERS} GROUP BY ALL)
SELECT CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN copies IS NULL THEN 'unknown_order'
        WHEN copies > 1 THEN 'repeated_order' WHEN order_date IS NULL THEN 'undated_order' ELSE 'clean' END AS bucket,
    count(*) AS line_count, count(*) - count(i.line_revenue) AS unvalued_lines,
    sum(i.line_revenue)::DOUBLE AS line_revenue, sum(i.line_revenue * coalesce(copies, 1))::DOUBLE AS mart_revenue
FROM {ITEMS} i LEFT JOIN headers USING (order_id) GROUP BY bucket"""

CONFLICTING_ORDER_HEADERS = f"""
WITH headers AS (
    SELECT order_id, count(*) AS header_rows, concat_ws(',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [employee_id]) > 1 THEN 'employee_id' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
        CASE WHEN count(DISTINCT [shipper_id]) > 1 THEN 'shipper_id' END) AS conflicting_columns
    FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT h.*, count(i.order_id) AS line_count, sum(line_revenue * (header_rows - 1))::DOUBLE AS surplus_revenue
FROM headers h LEFT JOIN {ITEMS} i ON h.order_id = i.order_id WHERE conflicting_columns <> '' GROUP BY ALL"""

PRICE_RESTATEMENT = f"""
WITH prices AS (
    SELECT product_id, o.price AS old, n.price AS new
    FROM {base.latest_records("product_feed", "product_id")} n LEFT JOIN products o USING (product_id))
SELECT product_id, old::DOUBLE AS old_price, new::DOUBLE AS new_price, count(*) AS line_count,
    (old * sum(quantity))::DOUBLE AS old_revenue, (new * sum(quantity))::DOUBLE AS new_revenue,
    (coalesce(new * sum(quantity), 0) - coalesce(old * sum(quantity), 0))::DOUBLE AS revenue_change
FROM prices JOIN order_details USING (product_id) WHERE old IS DISTINCT FROM new GROUP BY product_id, old, new"""

BATCH_STREAM_DRIFT = f"""
WITH lines AS (
    SELECT product_id, line_revenue, true AS batch FROM {enrich_items(base.UPSERTED_DETAILS, base.UPSERTED_PRODUCTS)}
    UNION ALL SELECT product_id, line_revenue, false FROM {ITEMS}
    UNION ALL SELECT product_id, line_revenue, false
    FROM {enrich_items("detail_feed", "(FROM products UNION ALL BY NAME FROM product_feed)")})
SELECT product_id, count(*) FILTER (batch) AS batch_lines, count(*) FILTER (NOT batch) AS stream_lines,
    coalesce(sum(line_revenue) FILTER (batch), 0)::DOUBLE AS batch_revenue,
    coalesce(sum(line_revenue) FILTER (NOT batch), 0)::DOUBLE AS stream_revenue,
    coalesce(sum(if(batch, -line_revenue, line_revenue)), 0)::DOUBLE AS revenue_gap
FROM lines GROUP BY product_id"""

ORDER_ARRIVAL_LAG = f"""
WITH first_rows AS (
    SELECT * FROM order_feed ANTI JOIN order_headers USING (order_id) WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_no, row_seq) = 1)
SELECT delivery_no, (landed_at::DATE - {base.parse_iso_date("order_date")})::INT AS lag_days, count(*) AS new_orders
FROM first_rows GROUP BY ALL"""

_FEEDS = [source.feed for source in SOURCES_WITH_FEEDS]
_LANDING_HOURS = union_all(
    f"SELECT '{feed}' AS feed, date_trunc('hour', landed_at) moment FROM {feed}"
    for feed in _FEEDS
)

FEED_LANDING_GAPS = f"""
WITH landed AS ({_LANDING_HOURS}),
clock AS (SELECT unnest(generate_series(min(moment), max(moment), INTERVAL 1 HOUR)) AS moment FROM landed),
silent AS (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY feed ORDER BY moment)) AS stretch
    FROM (SELECT unnest({_FEEDS}) AS feed, moment FROM clock EXCEPT FROM landed))
SELECT feed, min(moment)::DATE AS start_date, hour(min(moment))::INT AS start_hour, count(*)::INT AS silent_hours
FROM silent GROUP BY feed, stretch"""
