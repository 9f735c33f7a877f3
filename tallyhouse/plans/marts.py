"""Data marts. Customers, employees and shippers are grouped by name, so those with the same name share a row."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import average_in_cents
from tallyhouse.operators.codebook import Codebook, digest
from tallyhouse.operators.joins import (
    deduplicate_rows,
    null_safe_join,
    union_by_name,
    union_with_labels,
)
from tallyhouse.operators.key_filter import KeyFilter
from tallyhouse.plans.enrich import with_product
from tallyhouse.plans.sales import (
    has_poor_order_locality,
    repartition_by_order,
    order_month,
    aggregate_order_sales,
    aggregate_product_totals,
    roll_up_sales,
    total_quantity,
    total_revenue,
    weight_by_header_count,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sizing import is_small, estimate_in_memory_partitions
from tallyhouse.sources.scratch import cached, materialize

CUSTOMER_KEYS = ("customer_name", "customer_city", "customer_country")
EMPLOYEE_KEYS = ("employee_name",)
SHIPPER_KEYS = ("shipper_name",)
PRODUCT_KEYS = ("product_id", "product_name", "category_name", "unit", "price")
SUPPLIER_KEYS = ("supplier_name", "supplier_city", "supplier_country")


@dataclass(frozen=True)
class MartSpec:
    """A mart's key columns and the name of its total quantity column."""

    keys: tuple[str, ...]
    quantity: str


MART_SPECS = {
    "sales_overview": MartSpec(("year_month",), "total_items_sold"),
    "product_performance": MartSpec(PRODUCT_KEYS, "total_quantity_sold"),
    "customer_geography": MartSpec(CUSTOMER_KEYS, "total_items_bought"),
    "employee_performance": MartSpec(EMPLOYEE_KEYS, "total_items_sold"),
    "shipper_performance": MartSpec(SHIPPER_KEYS, "total_items_shipped"),
}


def sales_overview(sales: DataFrame) -> DataFrame:
    """Aggregate order sales by month. Despite its name, ``avg_order_value`` is the mean revenue per line item."""
    monthly_sales = roll_up_sales(
        sales, ["year_month"], "total_items_sold", _mean_line_revenue("avg_order_value")
    )
    return monthly_sales.select(
        F.substring("year_month", 1, 4).cast("int").alias("year"),
        F.substring("year_month", 6, 2).cast("int").alias("month"),
        "*",
    )


def customer_geography(
    sales: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS
) -> DataFrame:
    """Aggregate order sales by customer name, city and country."""
    return roll_up_sales(sales, keys, "total_items_bought")


def employee_performance(
    sales: DataFrame, keys: Sequence[str] = EMPLOYEE_KEYS
) -> DataFrame:
    """Aggregate order sales by employee name. Despite its name, ``avg_revenue_per_order`` is the mean per line item."""
    return roll_up_sales(
        sales, keys, "total_items_sold", _mean_line_revenue("avg_revenue_per_order")
    )


def shipper_performance(
    sales: DataFrame, keys: Sequence[str] = SHIPPER_KEYS
) -> DataFrame:
    """Aggregate order sales by shipper name."""
    return roll_up_sales(sales, keys, "total_items_shipped")


def product_performance(items: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Aggregate enriched items by product. A product sold under several names or prices has a row for each.

    Each line counts once, or once per order header if the items' order-level ``sales`` are provided.

    Counting distinct orders shuffles nearly every line, so amounts and long descriptions are excluded from that
    shuffle: the product id plus a 64-bit hash is enough to distinguish a product's few versions. For large inputs,
    the hash is only computed for products with multiple versions or a null id.
    """
    weighted_items = items if sales is None else weight_by_header_count(items, sales)
    totals = weighted_items.groupBy(*PRODUCT_KEYS).agg(
        total_quantity("total_quantity_sold"), total_revenue()
    )
    lines, version = items.where(F.isnotnull("order_id")), digest(PRODUCT_KEYS)
    if not is_small(items):
        totals = materialize(totals)
        revised_filter = KeyFilter(
            materialize(totals.groupBy("product_id").count().where("count > 1")),
            "product_id",
        )
        totals, lines = (revised_filter.flag(df, "_revised") for df in (totals, lines))
        version = F.when(F.col("_revised") | F.isnull("product_id"), version)
    join_keys = ["product_id", "version"]
    purchases = lines.select("product_id", version.alias("version"), "order_id")
    order_counts = (
        deduplicate_rows(purchases, "product_id", "order_id", keys_from=items)
        .groupBy(*join_keys)
        .count()
    )
    return null_safe_join(
        totals.withColumn("version", version), order_counts, join_keys, "left"
    ).select(
        *PRODUCT_KEYS,
        "total_quantity_sold",
        "total_revenue",
        F.coalesce("count", F.lit(0)).alias("total_orders"),
    )


def product_revenue(
    details: DataFrame, products: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Compute each product's sales at its current price from the raw tables, aggregating lines before any join."""
    return with_product(
        aggregate_product_totals(details), products, categories
    ).withColumnsRenamed(
        {"quantity": "total_quantity_sold", "line_revenue": "total_revenue"}
    )


def supplier_performance(
    details: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate sales by supplier name, city and country from the raw tables.

    Only the order count needs line-level data. All other metrics are derived from per-product totals.
    """
    quantities = details.groupBy("product_id").agg(total_quantity("quantity"))
    lines = with_product(
        details,
        products,
        suppliers=suppliers,
        tasks=estimate_in_memory_partitions(details),
    )
    supplier_orders = repartition_by_order(
        lines.select(*SUPPLIER_KEYS, "order_id"), details
    )[0].distinct()
    return (
        union_by_name(
            [with_product(quantities, products, suppliers=suppliers), supplier_orders]
        )
        .groupBy(*SUPPLIER_KEYS)
        .agg(
            total_revenue(),
            F.count("order_id").alias("total_orders"),
            total_quantity("total_quantity_sold"),
            F.count("product_id").alias("products_sold"),
        )
    )


@contextmanager
def all_marts(
    items: DataFrame, orders: DataFrame, products_per_header: bool = True
) -> Iterator[dict[str, DataFrame]]:
    """Yield the five marts by name. Within the context, they share one cached join of enriched items and orders.

    With ``products_per_header`` the product mart counts a line once per order header, as the other marts do,
    so that all five have the same totals. Without it, the product mart counts each line once.

    Unless ``orders`` is small, names are dictionary-encoded for the join and aggregation, then decoded in the results.
    """
    key_sets = (CUSTOMER_KEYS, EMPLOYEE_KEYS, SHIPPER_KEYS)
    to_encode = () if is_small(orders) else key_sets
    codebooks = dict(
        zip(
            to_encode,
            map_concurrently(orders.sparkSession, partial(Codebook, orders), to_encode),
        )
    )
    orders = orders.select("*", *[codebook.code for codebook in codebooks.values()])
    order_keys = [codebook.name for codebook in codebooks.values()] or [
        name for keys in key_sets for name in keys
    ]
    lines, tasks = (
        repartition_by_order(items) if has_poor_order_locality(items) else (items, None)
    )
    with cached(
        aggregate_order_sales(lines, orders, [order_month(), *order_keys], tasks=tasks)
    ) as sales:

        def build_mart(
            mart_fn: Callable[..., DataFrame], keys: tuple[str, ...]
        ) -> DataFrame:
            return (
                codebooks[keys].decode(mart_fn(sales, [codebooks[keys].name]))
                if codebooks
                else mart_fn(sales)
            )

        yield {
            "sales_overview": sales_overview(sales),
            "product_performance": product_performance(
                items, sales if products_per_header else None
            ),
            "customer_geography": build_mart(customer_geography, CUSTOMER_KEYS),
            "employee_performance": build_mart(employee_performance, EMPLOYEE_KEYS),
            "shipper_performance": build_mart(shipper_performance, SHIPPER_KEYS),
        }


def sort_for_serving(mart: DataFrame) -> DataFrame:
    """Sort by month if present, otherwise by descending revenue. Stored files are unordered, so readers must sort."""
    return mart.orderBy(
        F.asc_nulls_first("year_month")
        if "year_month" in mart.columns
        else F.desc("total_revenue")
    )


def union_marts(marts: Mapping[str, DataFrame], *extra_columns: Column) -> DataFrame:
    """Union all marts into a common schema, with their keys cast to strings in ``group_1`` to ``group_5``."""
    max_keys = max(len(spec.keys) for spec in MART_SPECS.values())

    def align_schema(name: str) -> DataFrame:
        spec = MART_SPECS[name]
        key_columns = [*map(F.col, spec.keys)] + [F.lit(None)] * (
            max_keys - len(spec.keys)
        )
        return marts[name].select(
            *[
                column.cast("string").alias(f"group_{index}")
                for index, column in enumerate(key_columns, start=1)
            ],
            "total_revenue",
            "total_orders",
            F.col(spec.quantity).alias("total_items"),
            *extra_columns,
        )

    return union_with_labels({name: align_schema(name) for name in marts}, "mart")


def compute_control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart. Marts built from the same lines have equal ``total_revenue`` and ``total_items``."""

    def compute_totals(name: str) -> DataFrame:
        return marts[name].agg(
            F.count("*").alias("mart_rows"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum(MART_SPECS[name].quantity).alias("total_items"),
            F.sum("total_orders").alias("summed_orders"),
        )

    return union_with_labels({name: compute_totals(name) for name in marts}, "mart")


def _mean_line_revenue(name: str) -> Column:
    return average_in_cents(F.sum("line_revenue"), F.sum("valued_lines")).alias(name)
