"""Queries for the cleaned and enriched tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import DETAILS
from tallyhouse.operators.ordering import POSITION_COLUMN, get_top_n
from tallyhouse.plans import sales
from tallyhouse.plans.cleaning import clean, parse_order_dates
from tallyhouse.plans.enrich import (
    enrich_items,
    enrich_orders,
    with_category,
    with_product,
    with_supplier,
)
from tallyhouse.queries.base import query
from tallyhouse.sources.archive import Archive

_SALES_LINE_COLUMNS = """
    product_id order_detail_id order_id quantity product_name unit price category_name description supplier_name
    supplier_city supplier_country line_revenue order_date customer_name contact_name customer_city customer_country
    employee_name shipper_name
""".split()


@query
def employees_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with a parsed birth date and a full name, dropping the photo and notes columns."""
    return clean("employees", Archive(spark, data_dir)["employees"])


@query
def order_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order date string with its matching format and derived calendar columns."""
    return parse_order_dates(Archive(spark, data_dir)["order_headers"])


@query
def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, including unsold ones, with standardized column names, category and supplier."""
    archive = Archive(spark, data_dir)
    products = clean("products", archive["products"])
    enriched = with_supplier(
        with_category(products, archive["categories"]), archive["suppliers"], products
    )
    return enriched.select(
        *products.columns,
        *[name for name in enriched.columns if name not in products.columns]
    )


@query
def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row with a parsed date and its customer, employee and shipper."""
    archive = Archive(spark, data_dir)
    return enrich_orders(archive["order_headers"], archive)


@query
def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item with its product, category, supplier and revenue."""
    archive = Archive(spark, data_dir)
    return enrich_items(archive["order_details"], archive)


@query
def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join enriched line items to enriched orders to build the wide table that the marts aggregate."""
    archive = Archive(spark, data_dir)
    headers = archive["order_headers"]
    products = archive["products"]
    # Join the longest strings last, so customer columns are shuffled once per order and category columns not at all.
    items = with_product(
        archive["order_details"], products, suppliers=archive["suppliers"]
    )
    lines = sales.sales_lines(items, enrich_orders(headers, archive), headers)
    return with_category(lines, archive["categories"], products).select(
        *_SALES_LINE_COLUMNS
    )


@query
def preview_enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three line items in a deterministic order. The limit is applied before the product lookup."""
    archive = Archive(spark, data_dir)
    preview = get_top_n(
        archive["order_details"],
        3,
        [F.asc_nulls_last(name) for name in DETAILS.columns],
    )
    return with_product(preview, archive["products"]).select(
        POSITION_COLUMN, *DETAILS.columns, "product_name", "line_revenue"
    )
