"""DuckDB reference SQL for the ``analytics`` queries that have exact, deterministic results."""

from tallyhouse.queries.base_sql import ITEMS, LINES, ORDER_COUNT, ORDERS, REVENUE

_ORDER_PRODUCTS_CTE = """members AS (
    SELECT DISTINCT order_id, product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""

SALES_CUBE = f"""
SELECT grouping(year_month) = 0 AS by_month, grouping(customer_country) = 0 AS by_country,
    grouping(category_name) = 0 AS by_category, year_month, customer_country, category_name,
    {REVENUE}, {ORDER_COUNT}, sum(quantity)::BIGINT AS total_items_sold
FROM {LINES} GROUP BY CUBE (year_month, customer_country, category_name) HAVING count(*) > 0"""

TOP_PRODUCTS_PER_COUNTRY = f"""
SELECT customer_country,
    row_number() OVER (PARTITION BY customer_country ORDER BY sum(line_revenue) DESC, product_id)::INT AS sort_position,
    product_id, product_name, {REVENUE}
FROM {LINES} WHERE line_revenue IS NOT NULL GROUP BY customer_country, product_id, product_name
QUALIFY sort_position <= 10"""

CATEGORY_MONTHLY_GROWTH = f"""
WITH monthly AS (
    SELECT category_name, year_month, date_trunc('month', order_date) AS first_day, sum(line_revenue) AS revenue
    FROM {LINES} WHERE year_month IS NOT NULL AND line_revenue IS NOT NULL GROUP BY ALL)
SELECT m.category_name, m.year_month, m.revenue::DOUBLE AS total_revenue,
    sum(e.revenue) FILTER (e.first_day = m.first_day - INTERVAL 1 MONTH)::DOUBLE AS previous_month_revenue,
    sum(e.revenue) FILTER (e.first_day = m.first_day - INTERVAL 1 YEAR)::DOUBLE AS previous_year_revenue,
    sum(e.revenue) FILTER (year(e.first_day) = year(m.first_day))::DOUBLE AS year_to_date_revenue
FROM monthly m JOIN monthly e ON m.category_name IS NOT DISTINCT FROM e.category_name AND e.first_day <= m.first_day
GROUP BY m.category_name, m.year_month, m.revenue"""

PRODUCT_REVENUE_CONCENTRATION = f"""
WITH earning AS (SELECT product_id, sum(line_revenue) AS revenue FROM {ITEMS} GROUP BY ALL HAVING revenue > 0)
SELECT product_id, row_number() OVER ranking AS sort_position, revenue::DOUBLE AS total_revenue,
    sum(revenue) OVER ranking::DOUBLE / sum(revenue) OVER ()::DOUBLE AS cumulative_share
FROM earning WINDOW ranking AS (ORDER BY revenue DESC, product_id)"""

COUNTRY_TRADE_FLOWS = f"""
SELECT supplier_country, customer_country, {REVENUE}, {ORDER_COUNT}, sum(quantity)::BIGINT AS total_items
FROM {LINES} GROUP BY ALL"""

CUSTOMER_VALUE_SCORES = f"""
WITH buyers AS (
    SELECT customer_id, max(order_date) AS last_day, {ORDER_COUNT}, coalesce(sum(line_revenue), 0) AS revenue
    FROM {LINES} WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, (max(last_day) OVER () - last_day)::INT AS recency_days, total_orders,
    revenue::DOUBLE AS total_revenue,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS value_score
FROM buyers"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_day,
        strftime(first_day, '%Y-%m') AS cohort_month
    FROM {ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', first_day, order_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_ACCOUNT_CLUSTERS = """
WITH RECURSIVE folded AS (
    SELECT customer_id, nullif(lower(trim(COLUMNS(* EXCLUDE customer_id), ' ')), '') FROM customers),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM folded a JOIN folded b USING (city, country, customer_name)
    UNION SELECT a.customer_id, b.customer_id FROM folded a JOIN folded b USING (city, country, contract_name)),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, other FROM reach JOIN links ON reached = one)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_ORDER_PRODUCTS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 5"""

PRODUCT_COPURCHASE_RANK = f"""
WITH RECURSIVE {_ORDER_PRODUCTS_CTE},
edges AS MATERIALIZED (
    SELECT a.product_id AS sender, b.product_id AS receiver,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id),
nodes AS MATERIALIZED (SELECT sender AS product_id, count(*) AS neighbours FROM edges GROUP BY ALL),
scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / (SELECT count(*) FROM nodes) FROM nodes
    UNION ALL SELECT iteration + 1, receiver, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share)
    FROM scores JOIN edges ON product_id = sender WHERE iteration < 20 GROUP BY iteration, receiver)
SELECT product_id, neighbours, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 20"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_ORDER_PRODUCTS_CTE},
needed AS (SELECT greatest(5, (count(DISTINCT order_id) + 999) // 1000) FROM members),
holders(order_id, ids, order_count) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) AS baskets FROM members
    QUALIFY baskets >= (FROM needed)
    UNION ALL SELECT h.order_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id) AS baskets
    FROM holders h JOIN members m ON h.order_id = m.order_id AND product_id > ids[-1]
    QUALIFY baskets >= (FROM needed))
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, order_count
FROM holders WHERE len(ids) > 1"""
