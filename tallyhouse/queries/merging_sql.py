"""DuckDB SQL equivalents of the queries in ``merging``."""

from tallyhouse.model import SOURCES, Source
from tallyhouse.queries import base_sql as base
from tallyhouse.queries.base_sql import (
    UPSERTED_CUSTOMERS,
    UPSERTED_DETAILS,
    UPSERTED_HEADERS,
    enrich_orders,
)


def _delivery_metrics(source: Source) -> str:
    key = source.key
    row_expr = f"row({', '.join(source.columns)})"
    return f"""
        WITH delivered AS (
            SELECT delivery_no, {key} AS id, {row_expr} AS content,
                {key} IS NOT NULL AND row_seq < max(row_seq) OVER (PARTITION BY {key}, delivery_no) AS superseded
            FROM {source.feed}),
        exported AS (SELECT {key} AS id, list(DISTINCT {row_expr}) AS contents FROM {source.name} GROUP BY ALL),
        chained AS (
            SELECT *, lag([content]) OVER (PARTITION BY id, superseded ORDER BY delivery_no) AS earlier FROM delivered),
        outcomes AS (
            SELECT delivery_no, CASE WHEN superseded THEN 'superseded'
                WHEN id IS NULL OR coalesce(earlier, contents) IS NULL THEN 'new'
                WHEN coalesce(earlier, contents) IS NOT DISTINCT FROM [content] THEN 'unchanged'
                ELSE 'updated' END AS outcome
            FROM chained LEFT JOIN exported USING (id))
        SELECT '{source.name}' AS table_name, delivery_no, count(*) AS incoming_rows,
            count(*) FILTER (outcome = 'superseded') AS superseded_rows, count(*) FILTER (outcome = 'new') AS new_rows,
            count(*) FILTER (outcome = 'updated') AS updated_rows,
            count(*) FILTER (outcome = 'unchanged') AS unchanged_rows,
            (SELECT count(*) FROM {source.name})
                + sum(count(*) FILTER (outcome = 'new')) OVER (ORDER BY delivery_no)::BIGINT AS total_rows
        FROM outcomes GROUP BY delivery_no"""


def _scd2_history(export: str, feed: str, key: str, columns: str) -> str:
    return f"""
        WITH landed AS (SELECT * FROM {export} UNION ALL BY NAME SELECT * FROM {feed} WHERE {key} IS NOT NULL),
        opening AS (
            SELECT * FROM landed
            WINDOW arrival AS (PARTITION BY {key} ORDER BY delivery_no NULLS FIRST, row_seq)
            QUALIFY lag(row({key}, {columns})) OVER arrival IS DISTINCT FROM row({key}, {columns}))
        SELECT {key}, row_number() OVER arrival::INT AS version_no, {columns}, delivery_no AS from_delivery,
            lead(delivery_no) OVER arrival AS to_delivery, lead({key}) OVER arrival IS NULL AS is_current
        FROM opening WINDOW arrival AS (PARTITION BY {key} ORDER BY delivery_no NULLS FIRST, row_seq)"""


def _customer_mart(customers: str) -> str:
    return f"""(
        SELECT customer_name, customer_city, customer_country, sum(line_revenue) AS revenue, {base.ORDER_COUNT},
            sum(quantity) AS items
        FROM {base.join_sales_lines(base.ITEMS, enrich_orders(customers=customers))} GROUP BY ALL)"""


UPSERT_ORDER_DETAILS = f"SELECT * FROM {UPSERTED_DETAILS}"

_UNDELETED_DETAILS = "(FROM order_details ANTI JOIN (FROM detail_feed WHERE quantity = 0) USING (order_detail_id))"
_FEED_AFTER_LAST_DELETE = """(
    FROM detail_feed f WHERE quantity IS DISTINCT FROM 0 AND NOT EXISTS (
        FROM detail_feed c WHERE c.order_detail_id = f.order_detail_id AND c.quantity = 0
            AND (c.delivery_no, c.row_seq) > (f.delivery_no, f.row_seq)))"""

MERGE_WITH_DELETES = f"SELECT * FROM {base.upsert_feed(_UNDELETED_DETAILS, _FEED_AFTER_LAST_DELETE, 'order_detail_id')}"

UPSERT_ORDERS_BY_MONTH = f"""
WITH copies AS (
    SELECT order_id, customer_id, employee_id, order_date, shipper_id,
        count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM (SELECT *, false AS is_new FROM order_headers UNION ALL SELECT *, true FROM {UPSERTED_HEADERS}) GROUP BY ALL)
SELECT strftime({base.parse_iso_date("order_date")}, '%Y-%m') AS year_month, sum(old_copies)::BIGINT AS rows_before,
    sum(new_copies)::BIGINT AS rows_after, bool_or(old_copies <> new_copies) AS rewritten
FROM copies GROUP BY ALL"""

CLASSIFY_ORDER_CHANGES = """
WITH chained AS (
    SELECT *, lag(row_seq) OVER (PARTITION BY order_id ORDER BY delivery_no, row_seq) AS earlier_seq
    FROM order_feed WHERE order_id IS NOT NULL),
predecessors AS (
    SELECT c.row_seq, p.customer_id, p.employee_id, p.order_date, p.shipper_id
    FROM chained c JOIN order_feed p ON p.row_seq = c.earlier_seq
    UNION ALL SELECT c.row_seq, p.customer_id, p.employee_id, p.order_date, p.shipper_id
    FROM chained c JOIN order_headers p USING (order_id) WHERE c.earlier_seq IS NULL),
compared AS (
    SELECT f.row_seq, f.order_id, count(p.row_seq) AS predecessors, nullif(concat_ws(',',
        CASE WHEN bool_or(f.customer_id IS DISTINCT FROM p.customer_id) THEN 'customer_id' END,
        CASE WHEN bool_or(f.employee_id IS DISTINCT FROM p.employee_id) THEN 'employee_id' END,
        CASE WHEN bool_or(f.order_date IS DISTINCT FROM p.order_date) THEN 'order_date' END,
        CASE WHEN bool_or(f.shipper_id IS DISTINCT FROM p.shipper_id) THEN 'shipper_id' END), '') AS changed
    FROM order_feed f LEFT JOIN predecessors p ON f.row_seq = p.row_seq GROUP BY f.row_seq, f.order_id)
SELECT row_seq, order_id,
    CASE WHEN predecessors = 0 THEN 'inserted' WHEN changed IS NULL THEN 'unchanged' ELSE 'updated' END AS change_kind,
    CASE WHEN predecessors > 0 THEN changed END AS changed_columns
FROM compared"""

LOAD_METRICS_BY_DELIVERY = base.union_all(
    _delivery_metrics(source) for source in SOURCES if source.feed
)

MERGE_DUPLICATE_KEY_GUARD = """
WITH deliveries AS (
    SELECT delivery_no, count(product_id) FILTER (copies > 1) AS repeated_ids
    FROM (SELECT delivery_no, product_id, count(*) AS copies FROM product_feed GROUP BY ALL) GROUP BY ALL),
accepted AS (
    SELECT product_id, price, NULL AS since FROM products
    UNION ALL SELECT product_id, price, delivery_no FROM product_feed JOIN deliveries USING (delivery_no)
    WHERE repeated_ids = 0),
stored AS (
    SELECT * FROM deliveries LEFT JOIN accepted ON since IS NULL OR since <= delivery_no
    QUALIFY product_id IS NULL OR row_number() OVER (PARTITION BY delivery_no, product_id ORDER BY since DESC) = 1)
SELECT delivery_no, if(repeated_ids > 0, 'refused', 'merged') AS status, repeated_ids,
    count(coalesce(product_id, since)) AS total_rows, sum(price)::DOUBLE AS price_sum
FROM stored GROUP BY delivery_no, repeated_ids"""

MERGE_ENRICHED_ORDERS = f"""
SELECT order_id, {base.ORDER_COLUMNS} FROM {enrich_orders(UPSERTED_HEADERS, UPSERTED_CUSTOMERS)}"""

MERGE_ENRICHED_ITEMS = f"""
SELECT {base.ITEM_COLUMNS} FROM {base.enrich_items(UPSERTED_DETAILS, base.UPSERTED_PRODUCTS)}"""

MERGE_CUSTOMER_MART = f"""
SELECT coalesce(n.customer_name, o.customer_name) AS customer_name,
    coalesce(n.customer_city, o.customer_city) AS customer_city,
    coalesce(n.customer_country, o.customer_country) AS customer_country,
    CASE WHEN o.total_orders IS NULL THEN 'inserted' WHEN n.total_orders IS NULL THEN 'deleted'
        WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'unchanged' END AS change_kind,
    n.revenue::DOUBLE AS total_revenue, n.total_orders, n.items::BIGINT AS total_items_bought
FROM {_customer_mart("customers")} o FULL JOIN {_customer_mart(UPSERTED_CUSTOMERS)} n
    ON o.customer_name IS NOT DISTINCT FROM n.customer_name AND o.customer_city IS NOT DISTINCT FROM n.customer_city
    AND o.customer_country IS NOT DISTINCT FROM n.customer_country"""

INCREMENTAL_SALES_OVERVIEW = base.monthly_mart(
    base.join_sales_lines(
        base.enrich_items(UPSERTED_DETAILS), enrich_orders(UPSERTED_HEADERS)
    )
)

CUSTOMER_HISTORY = f"""
SELECT * RENAME (contract_name AS contact_name)
FROM ({_scd2_history("customers", "customer_feed", "customer_id", "customer_name, contract_name, city, country")})"""

PRODUCT_PRICE_HISTORY = f"""
SELECT * REPLACE (price::DOUBLE AS price) FROM ({_scd2_history("products", "product_feed", "product_id", "price")})"""
