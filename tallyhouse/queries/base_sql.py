"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The SQL runs against views named after the archive's tables. It implements the definitions directly, with line-level
calculations and plain joins, and uses none of the optimizations in the Spark plans.
"""


def parse_iso_date(column: str) -> str:
    return (
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_cast(substr({column}, 1, 10) AS DATE) END"
    )


def rounded_average(total: str, count: str) -> str:
    cents = f"(abs({total}) * 100)::HUGEINT"
    return f"(sign({total}) * ((2 * {cents} + {count}) // nullif(2 * {count}, 0)))::DOUBLE / 100"


def latest_records(feed: str, key: str) -> str:
    """Return SQL for the latest feed row per non-null key, with only the export columns."""
    return f"""(
        SELECT * EXCLUDE (row_seq, delivery_no, landed_at) FROM {feed} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivery_no DESC, row_seq DESC) = 1)"""


def upsert_feed(export: str, feed: str, key: str) -> str:
    """Return SQL for an export with its whole feed upserted."""
    latest = latest_records(feed, key)
    return f"""(
        SELECT s.* FROM {export} s ANTI JOIN {latest} n ON s.{key} = n.{key}
        UNION ALL SELECT n.* FROM {latest} n LEFT JOIN {export} s ON s.{key} = n.{key}
        UNION ALL SELECT * EXCLUDE (row_seq, delivery_no, landed_at) FROM {feed} WHERE {key} IS NULL)"""


def enrich_orders(orders: str = "order_headers", customers: str = "customers") -> str:
    return f"""(
        SELECT h.* EXCLUDE (order_date), h.order_date AS raw_date, {parse_iso_date("h.order_date")} AS order_date,
            strftime({parse_iso_date("h.order_date")}, '%Y-%m') AS year_month,
            c.customer_name, c.contract_name AS contact_name, c.city AS customer_city, c.country AS customer_country,
            CASE WHEN e.employee_id IS NOT NULL THEN concat_ws(' ', e.first_name, e.last_name) END AS employee_name,
            s.shipper_name
        FROM {orders} h
        LEFT JOIN {customers} c ON h.customer_id = c.customer_id
        LEFT JOIN employees e ON h.employee_id = e.employee_id
        LEFT JOIN shippers s ON h.shipper_id = s.shipper_id)"""


def enrich_items(details: str = "order_details", products: str = "products") -> str:
    return f"""(
        SELECT d.*, p.product_name, p.unit, p.price, p.category_id, c.category_name, c.description_text AS description,
            s.suppliers_name AS supplier_name, s.city AS supplier_city, s.country AS supplier_country,
            p.price::DECIMAL(28, 2) * d.quantity AS line_revenue
        FROM {details} d
        LEFT JOIN {products} p ON d.product_id = p.product_id
        LEFT JOIN categories c ON p.category_id = c.category_id
        LEFT JOIN suppliers s ON p.suppliers_id = s.supplier_id)"""


def join_sales_lines(items: str, orders: str) -> str:
    return f"""(
        SELECT i.*, o.customer_id, o.order_date, o.year_month, o.customer_name, o.contact_name, o.customer_city,
            o.customer_country, o.employee_name, o.shipper_name
        FROM {items} i LEFT JOIN {orders} o ON i.order_id = o.order_id)"""


def monthly_mart(lines: str) -> str:
    return f"""
        SELECT year_month, {REVENUE}, {ORDER_COUNT}, sum(quantity)::BIGINT AS total_items_sold,
            {AVG_LINE_REVENUE} AS avg_order_value
        FROM {lines} GROUP BY year_month"""


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


ORDERS = enrich_orders()
ITEMS = enrich_items()
LINES = join_sales_lines(ITEMS, ORDERS)

UPSERTED_CUSTOMERS = upsert_feed("customers", "customer_feed", "customer_id")
UPSERTED_PRODUCTS = upsert_feed("products", "product_feed", "product_id")
UPSERTED_HEADERS = upsert_feed("order_headers", "order_feed", "order_id")
UPSERTED_DETAILS = upsert_feed("order_details", "detail_feed", "order_detail_id")

REVENUE = "sum(line_revenue)::DOUBLE AS total_revenue"
ORDER_COUNT = "count(DISTINCT order_id) AS total_orders"
AVG_LINE_REVENUE = rounded_average("sum(line_revenue)", "count(line_revenue)")

ORDER_COLUMNS = "order_date, customer_name, contact_name, customer_city, customer_country, employee_name, shipper_name"
ITEM_COLUMNS = """product_id, order_detail_id, order_id, quantity, product_name, unit, price::DOUBLE AS price,
    category_name, description, supplier_name, supplier_city, supplier_country, line_revenue::DOUBLE AS line_revenue"""
