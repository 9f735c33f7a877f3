"""DuckDB SQL that reproduces the final results of the queries in ``streams``."""

from tallyhouse.model import SOURCES
from tallyhouse.queries import base_sql as base
from tallyhouse.queries.base_sql import REVENUE, enrich_items, enrich_orders
from tallyhouse.queries.loading_sql import mart_rows
from tallyhouse.queries.quality_sql import (
    ITEM_CHECKS,
    VALID_ITEM_PREDICATE,
    ORDER_CHECKS,
    VALID_ORDER_PREDICATE,
    failed_rules,
    rule_counts,
)

_ENRICHED_FEED_ORDERS = enrich_orders("order_feed")
_ENRICHED_FEED_ITEMS = enrich_items("detail_feed")
_ALL_ORDERS = f"""(FROM {base.ORDERS} UNION ALL BY NAME
    FROM {enrich_orders("order_feed", "(FROM customers UNION ALL BY NAME FROM customer_feed)")})"""
_ALL_ITEMS = f"""(FROM {base.ITEMS} UNION ALL BY NAME
    FROM {enrich_items("detail_feed", "(FROM products UNION ALL BY NAME FROM product_feed)")})"""
_CURRENT_LINES = base.upsert_feed(
    "(FROM order_details LIMIT 0)", "detail_feed", "order_detail_id"
)
_LANDED_ROW_COUNTS = base.union_all(
    f"SELECT {run_no} AS run_no, '{source.name}' AS table_name, count(*) AS new_rows FROM {input_table or 'range(0)'}"
    for source in SOURCES
    for run_no, input_table in enumerate([source.name, source.feed, None], start=1)
)

STREAM_REFRESH = f"""
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM {mart_rows(_ALL_ITEMS, _ALL_ORDERS, "items")}"""

_LATEST_ORDERS = f"(FROM {base.ORDERS} UNION ALL BY NAME FROM {enrich_orders('order_feed', base.UPSERTED_CUSTOMERS)})"
_LATEST_ITEMS = f"(FROM {base.ITEMS} UNION ALL BY NAME FROM {enrich_items('detail_feed', base.UPSERTED_PRODUCTS)})"

STREAM_REFRESH_LATEST_MASTER_DATA = f"""
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM {mart_rows(_LATEST_ITEMS, _LATEST_ORDERS, "items")}"""

STREAM_QUARANTINE = f"""
SELECT if({VALID_ORDER_PREDICATE}, 'orders_enriched', 'orders_quarantine') AS table_name, order_id,
    NULL::BIGINT AS order_detail_id, NULL::DOUBLE AS line_revenue, {failed_rules(ORDER_CHECKS)}
FROM (FROM {base.ORDERS} UNION ALL BY NAME FROM {_ENRICHED_FEED_ORDERS})
UNION ALL SELECT if({VALID_ITEM_PREDICATE}, 'order_items_enriched', 'order_items_quarantine'), order_id, order_detail_id,
    line_revenue::DOUBLE, {failed_rules(ITEM_CHECKS)}
FROM (FROM {base.ITEMS} UNION ALL BY NAME FROM {_ENRICHED_FEED_ITEMS})"""

_FIRST_WAVE_CUSTOMERS = base.upsert_feed(
    "customers", "(FROM customer_feed WHERE delivery_no <= 3)", "customer_id"
)
_FIRST_WAVE_ORDERS = (
    "(FROM order_headers UNION ALL BY NAME FROM order_feed WHERE delivery_no <= 3)"
)

STREAM_REBUILD_AND_RESUME = f"""
SELECT order_id, order_date, customer_name, contact_name, customer_city, customer_country
FROM (FROM {enrich_orders(_FIRST_WAVE_ORDERS, _FIRST_WAVE_CUSTOMERS)}
    UNION ALL BY NAME FROM {enrich_orders("(FROM order_feed WHERE delivery_no > 3)", base.UPSERTED_CUSTOMERS)})"""

STREAM_RAW_LAYER_INGEST = f"""
SELECT *, sum(new_rows) OVER (PARTITION BY table_name ORDER BY run_no)::BIGINT AS total_rows FROM ({_LANDED_ROW_COUNTS})"""

STREAM_RESTART_EXACTLY_ONCE = "SELECT * EXCLUDE (landed_at) FROM detail_feed"

STREAM_SCHEMA_PIN = """
SELECT product_id, product_name, suppliers_id, category_id, unit, price::DOUBLE AS price
FROM (FROM products UNION ALL BY NAME FROM product_feed)"""

STREAM_NEW_ROWS_ONLY = """
SELECT row_seq, delivery_no, order_id, order_date, if(delivery_no <= 3, 1, 2) AS run_no FROM order_feed"""

STREAM_ORDERS_ENRICHED = f"""
SELECT row_seq, order_id, {base.ORDER_COLUMNS}, {VALID_ORDER_PREDICATE} AS passes_rules FROM {_ENRICHED_FEED_ORDERS}"""

STREAM_ITEMS_ENRICHED = f"SELECT row_seq, {base.ITEM_COLUMNS}, {VALID_ITEM_PREDICATE} AS passes_rules FROM {_ENRICHED_FEED_ITEMS}"

STREAM_MART_REFRESH = base.monthly_mart(
    base.join_sales_lines(_ENRICHED_FEED_ITEMS, _ENRICHED_FEED_ORDERS)
)

STREAM_RULE_METRICS = f"""
SELECT 'orders_enriched' AS table_name, * FROM ({rule_counts(_ENRICHED_FEED_ORDERS, ORDER_CHECKS, "delivery_no")})
UNION ALL SELECT 'order_items_enriched', * FROM ({rule_counts(_ENRICHED_FEED_ITEMS, ITEM_CHECKS, "delivery_no")})"""

STREAM_PRICE_ON_ARRIVAL = """
SELECT d.row_seq, d.delivery_no, d.product_id, d.quantity, p.product_name, p.price::DOUBLE AS price,
    (p.price::DECIMAL(28, 2) * d.quantity)::DOUBLE AS line_revenue
FROM detail_feed d LEFT JOIN (FROM products UNION ALL BY NAME FROM product_feed) p
    ON d.product_id = p.product_id AND coalesce(p.delivery_no, -2147483648) <= d.delivery_no
QUALIFY row_number() OVER (PARTITION BY d.row_seq ORDER BY p.delivery_no DESC, p.row_seq DESC) = 1"""

STREAM_UPSERT_CUSTOMERS = f"SELECT * FROM {base.UPSERTED_CUSTOMERS}"

STREAM_DROP_RESENT_ROWS = (
    "SELECT DISTINCT order_detail_id, order_id, product_id, quantity FROM detail_feed"
)

STREAM_HOURLY_INTAKE = f"""
SELECT landed_at::DATE AS landed_date, hour(landed_at)::INT AS landed_hour, category_name, count(*) AS line_count,
    {REVENUE}, sum(quantity)::BIGINT AS total_items
FROM {_ENRICHED_FEED_ITEMS} GROUP BY ALL"""

STREAM_ORDER_LINE_MATCH = """
SELECT d.row_seq AS line_row_seq, h.row_seq AS header_row_seq, d.order_id, d.quantity, h.customer_id
FROM detail_feed d LEFT JOIN order_feed h ON d.order_id = h.order_id
    AND h.landed_at BETWEEN d.landed_at - INTERVAL 48 HOURS AND d.landed_at + INTERVAL 48 HOURS"""

STREAM_ORDER_TOTALS = f"""
SELECT order_id, count(*) AS line_count, {REVENUE}, sum(quantity)::BIGINT AS total_items
FROM {enrich_items(_CURRENT_LINES)} WHERE order_id IS NOT NULL GROUP BY ALL"""
