"""DuckDB SQL equivalents of the queries in ``marts``."""

from tallyhouse.queries.base_sql import (
    ITEMS,
    LINES,
    AVG_LINE_REVENUE,
    ORDER_COUNT,
    REVENUE,
    rounded_average,
    monthly_mart,
)

SALES_OVERVIEW = f"""
SELECT year_month[1:4]::INT AS "year", year_month[6:7]::INT AS "month", * FROM ({monthly_mart(LINES)})"""

PRODUCT_PERFORMANCE = f"""
SELECT product_id, product_name, category_name, unit, price::DOUBLE AS price,
    sum(quantity)::BIGINT AS total_quantity_sold, {REVENUE}, {ORDER_COUNT}
FROM {ITEMS} GROUP BY ALL"""

CUSTOMER_GEOGRAPHY = f"""
SELECT customer_name, customer_city, customer_country, {REVENUE}, {ORDER_COUNT},
    sum(quantity)::BIGINT AS total_items_bought
FROM {LINES} GROUP BY ALL"""

EMPLOYEE_PERFORMANCE = f"""
SELECT employee_name, {REVENUE}, {ORDER_COUNT}, sum(quantity)::BIGINT AS total_items_sold,
    {AVG_LINE_REVENUE} AS avg_revenue_per_order
FROM {LINES} GROUP BY employee_name"""

SHIPPER_PERFORMANCE = f"""
SELECT shipper_name, {REVENUE}, {ORDER_COUNT}, sum(quantity)::BIGINT AS total_items_shipped
FROM {LINES} GROUP BY ALL"""

SUPPLIER_PERFORMANCE = f"""
SELECT supplier_name, supplier_city, supplier_country, {REVENUE}, {ORDER_COUNT},
    sum(quantity)::BIGINT AS total_quantity_sold, count(DISTINCT product_id) AS products_sold
FROM {ITEMS} GROUP BY ALL"""

DASH_SALES_KPIS = f"""
WITH totals AS (
    SELECT sum(line_revenue) AS revenue, sum(quantity) AS items,
        count(DISTINCT (year_month, order_id)) FILTER (order_id IS NOT NULL) AS orders
    FROM {LINES})
SELECT revenue::DOUBLE AS total_revenue, orders AS total_orders, items::BIGINT AS total_items_sold,
    {rounded_average("revenue", "orders")} AS revenue_per_order
FROM totals"""

DASH_MONTHLY_TREND = f"""
SELECT year_month, row_number() OVER (ORDER BY year_month NULLS FIRST)::INT AS sort_position, {REVENUE}, {ORDER_COUNT}
FROM {LINES} GROUP BY year_month"""

DASH_REVENUE_BY_SHIPPER = f"""
SELECT shipper_name, row_number() OVER (ORDER BY sum(line_revenue) DESC, shipper_name)::INT AS sort_position, {REVENUE}
FROM {LINES} GROUP BY shipper_name"""

DASH_REVENUE_BY_CATEGORY = f"SELECT category_name, {REVENUE} FROM {ITEMS} GROUP BY ALL"

DASH_TOP_PRODUCTS_REVENUE = f"""
SELECT row_number() OVER (ORDER BY sum(line_revenue) DESC, product_id)::INT AS sort_position,
    product_id, product_name, {REVENUE}
FROM {ITEMS} GROUP BY product_id, product_name QUALIFY sort_position <= 10"""

DASH_TOP_PRODUCTS_QUANTITY = f"""
SELECT row_number() OVER (ORDER BY sum(quantity) DESC, product_id)::INT AS sort_position,
    product_id, product_name, sum(quantity)::BIGINT AS total_quantity_sold
FROM {ITEMS} GROUP BY product_id, product_name QUALIFY sort_position <= 10"""

DASH_BY_COUNTRY = f"""
SELECT customer_country, {REVENUE},
    count(DISTINCT (customer_name, customer_city, order_id)) FILTER (order_id IS NOT NULL) AS total_orders
FROM {LINES} GROUP BY customer_country"""

DASH_EMPLOYEE_SUMMARY = f"""
SELECT employee_name, {REVENUE}, {ORDER_COUNT},
    {rounded_average("sum(line_revenue)", "count(DISTINCT order_id)")} AS revenue_per_order
FROM {LINES} GROUP BY employee_name"""

DASH_TOP_CUSTOMERS = f"""
SELECT row_number() OVER (
        ORDER BY sum(line_revenue) DESC, customer_name, customer_city, customer_country)::INT AS sort_position,
    customer_name, customer_city, customer_country, {REVENUE}, {ORDER_COUNT}
FROM {LINES} GROUP BY customer_name, customer_city, customer_country QUALIFY sort_position <= 10"""
