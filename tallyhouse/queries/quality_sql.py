"""DuckDB SQL equivalents of the queries in ``quality``."""

from tallyhouse.queries import base_sql as base
from tallyhouse.queries.base_sql import ITEMS, ORDERS

ORDER_CHECKS = {
    "valid_customer": "customer_name IS NOT NULL",
    "valid_order_date": "order_date IS NOT NULL",
    "valid_order_id": "order_id IS NOT NULL",
}
ITEM_CHECKS = {
    "positive_price": "coalesce(price > 0, false)",
    "positive_quantity": "coalesce(quantity > 0, false)",
    "valid_order_id": "order_id IS NOT NULL",
    "valid_product": "product_name IS NOT NULL",
}
VALID_ORDER_PREDICATE = " AND ".join(ORDER_CHECKS.values())
VALID_ITEM_PREDICATE = " AND ".join(ITEM_CHECKS.values())


def rule_counts(relation: str, checks: dict[str, str], group_by: str = "") -> str:
    return base.union_all(
        f"""SELECT '{name}' AS rule_name, {group_by and group_by + ","} count(*) FILTER ({predicate}) AS passed_rows,
            count(*) FILTER (NOT ({predicate})) AS failed_rows FROM {relation} {group_by and "GROUP BY " + group_by}"""
        for name, predicate in checks.items()
    )


def failed_rules(checks: dict[str, str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN NOT ({predicate}) THEN '{name}' END"
        for name, predicate in checks.items()
    )
    return f"nullif(concat_ws(',', {case_exprs}), '') AS failed_rules"


EXPECT_ORDERS = rule_counts(ORDERS, ORDER_CHECKS)

EXPECT_ITEMS = rule_counts(ITEMS, ITEM_CHECKS)

DROP_INVALID_ITEMS = f"""
SELECT order_detail_id, order_id, product_id, quantity, product_name, price::DOUBLE AS price,
    line_revenue::DOUBLE AS line_revenue
FROM {ITEMS} WHERE {VALID_ITEM_PREDICATE}"""

QUARANTINE_ORDERS = f"""
SELECT order_id, customer_id, customer_name, raw_date, {failed_rules(ORDER_CHECKS)}
FROM {ORDERS} WHERE NOT ({VALID_ORDER_PREDICATE})"""

QUARANTINE_ITEMS = f"""
SELECT order_detail_id, order_id, product_id, quantity, price::DOUBLE AS price, {failed_rules(ITEM_CHECKS)}
FROM {ITEMS} WHERE NOT ({VALID_ITEM_PREDICATE})"""

QUARANTINE_REPLAY = f"""
WITH held AS (SELECT order_id, customer_id, order_date FROM {ORDERS} WHERE NOT ({VALID_ORDER_PREDICATE}))
SELECT order_id, customer_id, customer_name, {VALID_ORDER_PREDICATE} AS released, {failed_rules(ORDER_CHECKS)}
FROM held LEFT JOIN {base.UPSERTED_CUSTOMERS} USING (customer_id)"""

VALIDATED_SALES_OVERVIEW = base.monthly_mart(
    base.join_sales_lines(
        f"(FROM {ITEMS} WHERE {VALID_ITEM_PREDICATE})",
        f"(FROM {ORDERS} WHERE {VALID_ORDER_PREDICATE})",
    )
)
