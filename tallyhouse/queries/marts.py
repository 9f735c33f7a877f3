"""Mart queries and the dashboard views built on them. Each mart reads only the tables it needs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import dashboard, marts
from tallyhouse.plans.enrich import (
    build_customer_orders,
    build_dated_orders,
    build_priced_lines,
    with_employee,
    with_shipper,
)
from tallyhouse.plans.sales import order_month, aggregate_order_sales
from tallyhouse.queries.base import query
from tallyhouse.sources.archive import Archive


@query
def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, items sold and average line revenue by month."""
    return marts.sort_for_serving(_build_monthly_mart(Archive(spark, data_dir)))


@query
def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity, revenue and order count for each product sold."""
    return marts.sort_for_serving(_build_product_mart(Archive(spark, data_dir)))


@query
def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and items bought by customer name, city and country."""
    return marts.sort_for_serving(_build_customer_mart(Archive(spark, data_dir)))


@query
def employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, items sold and average line revenue by employee name."""
    return marts.sort_for_serving(_build_employee_mart(Archive(spark, data_dir)))


@query
def shipper_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and items shipped by shipper name."""
    return marts.sort_for_serving(_build_shipper_mart(Archive(spark, data_dir)))


@query
def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, units and distinct products sold by supplier name, city and country."""
    archive = Archive(spark, data_dir)
    return marts.supplier_performance(
        archive["order_details"], archive["products"], archive["suppliers"]
    )


@query
def dash_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales KPIs: revenue, order count, items sold and revenue per order."""
    return dashboard.sales_kpis(_build_monthly_mart(Archive(spark, data_dir)))


@query
def dash_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by month, numbered in chronological order."""
    return dashboard.monthly_trend(_build_monthly_mart(Archive(spark, data_dir)))


@query
def dash_revenue_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shippers by the revenue of the orders they shipped."""
    return dashboard.revenue_by_shipper(_build_shipper_mart(Archive(spark, data_dir)))


@query
def dash_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product category."""
    return dashboard.revenue_by_category(_build_product_mart(Archive(spark, data_dir)))


@query
def dash_top_products_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return dashboard.top_products(
        _build_product_mart(Archive(spark, data_dir)), "total_revenue"
    )


@query
def dash_top_products_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return dashboard.top_products(
        _build_product_mart(Archive(spark, data_dir)), "total_quantity_sold"
    )


@query
def dash_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by customer country."""
    return dashboard.by_country(_build_customer_mart(Archive(spark, data_dir)))


@query
def dash_employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and revenue per order for each employee."""
    return dashboard.employee_summary(_build_employee_mart(Archive(spark, data_dir)))


@query
def dash_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return dashboard.top_customers(_build_customer_mart(Archive(spark, data_dir)))


def _build_monthly_mart(archive: Archive) -> DataFrame:
    return marts.sales_overview(
        aggregate_order_sales(
            build_priced_lines(archive), build_dated_orders(archive), [order_month()]
        )
    )


def _build_product_mart(archive: Archive) -> DataFrame:
    revenue = marts.product_revenue(
        archive["order_details"], archive["products"], archive["categories"]
    )
    return revenue.select(
        *marts.PRODUCT_KEYS, "total_quantity_sold", "total_revenue", "total_orders"
    )


def _build_customer_mart(archive: Archive) -> DataFrame:
    return marts.customer_geography(
        _aggregate_sales_by(
            archive, build_customer_orders(archive), *marts.CUSTOMER_KEYS
        )
    )


def _build_employee_mart(archive: Archive) -> DataFrame:
    orders = with_employee(archive["order_headers"], archive["employees"])
    return marts.employee_performance(
        _aggregate_sales_by(archive, orders, "employee_name")
    )


def _build_shipper_mart(archive: Archive) -> DataFrame:
    orders = with_shipper(archive["order_headers"], archive["shippers"])
    return marts.shipper_performance(
        _aggregate_sales_by(archive, orders, "shipper_name")
    )


def _aggregate_sales_by(
    archive: Archive, enriched_orders: DataFrame, *columns: str
) -> DataFrame:
    return aggregate_order_sales(
        build_priced_lines(archive),
        enriched_orders,
        columns,
        headers=archive["order_headers"],
    )
