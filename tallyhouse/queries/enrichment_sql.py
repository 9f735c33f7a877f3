"""DuckDB reference SQL for the ``enrichment`` queries."""

from tallyhouse.queries.base_sql import (
    ITEM_COLUMNS,
    ITEMS,
    LINES,
    ORDER_COLUMNS,
    ORDERS,
    parse_iso_date,
)

EMPLOYEES_CLEANED = f"""
SELECT employee_id, last_name, first_name, {parse_iso_date("birth_date")} AS birth_date,
    concat_ws(' ', first_name, last_name) AS full_name
FROM employees"""

ORDER_DATE_PARSING = f"""
WITH texts AS (SELECT order_date AS raw_date, count(*) AS row_count FROM order_headers GROUP BY order_date),
readings AS (
    SELECT *, {parse_iso_date("raw_date")} AS iso,
        CASE WHEN regexp_full_match(raw_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN try_strptime(raw_date, '%m/%d/%Y')::DATE END AS fallback
    FROM texts)
SELECT raw_date, row_count,
    CASE WHEN iso IS NOT NULL THEN 'iso' WHEN fallback IS NOT NULL THEN 'fallback'
        WHEN raw_date IS NULL THEN 'missing' ELSE 'invalid' END AS parsed_as,
    coalesce(iso, fallback) AS order_date, year(coalesce(iso, fallback))::INT AS "year",
    month(coalesce(iso, fallback))::INT AS "month", strftime(coalesce(iso, fallback), '%Y-%m') AS year_month
FROM readings"""

PRODUCT_CATALOGUE = """
SELECT p.product_id, p.product_name, p.suppliers_id AS supplier_id, p.category_id, p.unit, p.price::DOUBLE AS price,
    c.category_name, c.description_text AS description,
    s.suppliers_name AS supplier_name, s.city AS supplier_city, s.country AS supplier_country
FROM products p
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN suppliers s ON p.suppliers_id = s.supplier_id"""

ORDERS_ENRICHED = f"SELECT order_id, {ORDER_COLUMNS} FROM {ORDERS}"

ORDER_ITEMS_ENRICHED = f"SELECT {ITEM_COLUMNS} FROM {ITEMS}"

SALES_LINES = f"SELECT {ITEM_COLUMNS}, {ORDER_COLUMNS} FROM {LINES}"

PREVIEW_ENRICHED_ITEMS = f"""
SELECT row_number() OVER (ORDER BY order_detail_id, order_id, product_id, quantity)::INT AS sort_position,
    order_detail_id, order_id, product_id, quantity, product_name, line_revenue::DOUBLE AS line_revenue
FROM {ITEMS} QUALIFY sort_position <= 3"""
