"""Queries for the dashboard visuals. Each reads from a single mart."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import average_in_cents
from tallyhouse.operators.ordering import POSITION_COLUMN, get_top_n
from tallyhouse.plans.marts import CUSTOMER_KEYS, sort_for_serving


def sales_kpis(sales_overview: DataFrame) -> DataFrame:
    """Return the overall sales KPIs as a single row."""
    totals = sales_overview.agg(
        _sum_measure("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
        _sum_measure("total_items_sold"),
    )
    return totals.select("*", _revenue_per_order())


def monthly_trend(sales_overview: DataFrame) -> DataFrame:
    """Return monthly revenue and orders, numbered chronologically. The unpartitioned window has one row per month."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_first("year_month")))
    return sales_overview.select(
        "year_month", position.alias(POSITION_COLUMN), "total_revenue", "total_orders"
    )


def revenue_by_shipper(shipper_performance: DataFrame) -> DataFrame:
    """Rank shippers by descending revenue. The unpartitioned window has one row per shipper."""
    position = F.row_number().over(
        Window.orderBy(F.desc("total_revenue"), F.asc_nulls_last("shipper_name"))
    )
    return shipper_performance.select(
        "shipper_name", position.alias(POSITION_COLUMN), "total_revenue"
    )


def revenue_by_category(product_performance: DataFrame) -> DataFrame:
    """Sum revenue per category. Order counts are omitted because multi-product orders would be double-counted."""
    return product_performance.groupBy("category_name").agg(
        _sum_measure("total_revenue")
    )


def top_products(
    product_performance: DataFrame, measure: str, limit: int = 10
) -> DataFrame:
    """Return the top products by ``total_revenue`` or ``total_quantity_sold``, breaking ties by lowest product id."""
    products = product_performance.select("product_id", "product_name", measure)
    return get_top_n(products, limit, [F.desc(measure), F.asc_nulls_last("product_id")])


def by_country(customer_geography: DataFrame) -> DataFrame:
    """Sum revenue and orders per customer country."""
    return customer_geography.groupBy("customer_country").agg(
        _sum_measure("total_revenue"), _sum_measure("total_orders")
    )


def top_customers(customer_geography: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue, breaking ties by name, city and country."""
    customers = customer_geography.select(
        *CUSTOMER_KEYS, "total_revenue", "total_orders"
    )
    return get_top_n(
        customers,
        limit,
        [F.desc("total_revenue"), *map(F.asc_nulls_last, CUSTOMER_KEYS)],
    )


def employee_summary(employee_performance: DataFrame) -> DataFrame:
    """Return revenue and orders per employee, with revenue per order instead of the mart's average per line."""
    return employee_performance.select(
        "employee_name", "total_revenue", "total_orders", _revenue_per_order()
    )


def build_visuals(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build a DataFrame for each visual, keyed by title, from the five marts keyed by name."""
    sales = marts["sales_overview"]
    products = marts["product_performance"]
    customers = marts["customer_geography"]
    return {
        "Sales at a glance": sales_kpis(sales),
        "Revenue and orders by month": monthly_trend(sales),
        "Revenue by shipper": revenue_by_shipper(marts["shipper_performance"]),
        "Revenue by category": sort_for_serving(revenue_by_category(products)),
        "Top products by revenue": top_products(products, "total_revenue"),
        "Top products by quantity": top_products(products, "total_quantity_sold"),
        "Revenue and orders by country": sort_for_serving(by_country(customers)),
        "Top customers": top_customers(customers),
        "Revenue and orders by employee": sort_for_serving(
            employee_summary(marts["employee_performance"])
        ),
    }


def _sum_measure(measure: str) -> Column:
    return F.sum(measure).alias(measure)


def _revenue_per_order() -> Column:
    return average_in_cents(F.col("total_revenue"), F.col("total_orders")).alias(
        "revenue_per_order"
    )
