"""Dimension lookups that enrich orders and line items, for both batch and streaming DataFrames.

Every lookup is a left join, so no fact rows are dropped and null or unmatched keys yield null attributes. Spark never
eliminates a left join whose columns are unused, so each lookup can also be called on its own. When chaining lookups,
pass the first DataFrame in the chain as ``keys_from`` so that hot key detection does not recompute earlier joins.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.money import line_revenue
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.cleaning import clean
from tallyhouse.sizing import fits_broadcast, estimate_in_memory_partitions

# Raw tables keyed by name, e.g. from an archive or the raw layer of a warehouse.
RawTables = Mapping[str, DataFrame]

ORDER_FOREIGN_KEYS = ("customer_id", "employee_id", "shipper_id")


def with_customer(
    df: DataFrame, customers: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    customer_dim = clean("customers", customers).selectExpr(
        "customer_id",
        "customer_name",
        "contact_name",
        "city AS customer_city",
        "country AS customer_country",
    )
    return lookup(df, customer_dim, "customer_id", keys_from=keys_from)


def with_employee(
    df: DataFrame, employees: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    employee_dim = clean("employees", employees).selectExpr(
        "employee_id", "full_name AS employee_name"
    )
    return lookup(df, employee_dim, "employee_id", keys_from=keys_from)


def with_shipper(
    df: DataFrame, shippers: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    return lookup(
        df,
        shippers.select("shipper_id", "shipper_name"),
        "shipper_id",
        keys_from=keys_from,
    )


def with_category(
    df: DataFrame, categories: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    category_dim = clean("categories", categories).select(
        "category_id", "category_name", "description"
    )
    return lookup(df, category_dim, "category_id", keys_from=keys_from)


def with_supplier(
    df: DataFrame, suppliers: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    supplier_dim = clean("suppliers", suppliers).selectExpr(
        "supplier_id",
        "supplier_name",
        "city AS supplier_city",
        "country AS supplier_country",
    )
    return lookup(df, supplier_dim, "supplier_id", keys_from=keys_from)


def with_product(
    df: DataFrame,
    products: DataFrame,
    categories: DataFrame | None = None,
    suppliers: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add product attributes and ``line_revenue``, plus category and supplier attributes if those tables are given.

    If any dimension is too large to broadcast, the dimensions are joined to each other first, so ``df`` is shuffled
    only once and before it is widened. ``tasks``, if given, sets the number of partitions for that shuffle.
    """
    product_dim = clean("products", products).select(
        "product_id", "product_name", "supplier_id", "category_id", "unit", "price"
    )

    def join_subdimensions(base_df: DataFrame) -> DataFrame:
        if categories is not None:
            base_df = with_category(base_df, categories, product_dim)
        return (
            base_df
            if suppliers is None
            else with_supplier(base_df, suppliers, product_dim)
        )

    if all(
        fits_broadcast(dim)
        for dim in (product_dim, categories, suppliers)
        if dim is not None
    ):
        enriched = join_subdimensions(lookup(df, product_dim, "product_id"))
    else:
        enriched = lookup(
            df, join_subdimensions(product_dim), "product_id", tasks=tasks
        )
    columns = dict.fromkeys(
        ["product_id", *df.columns, *product_dim.columns, *enriched.columns]
    )
    return enriched.select(*columns).withColumn("line_revenue", line_revenue())


def join_order_dimensions(orders: DataFrame, raw: RawTables) -> DataFrame:
    """Join cleaned orders to the customer, employee and shipper dimensions, keeping all three foreign keys."""
    enriched = with_employee(
        with_customer(orders, raw["customers"]), raw["employees"], orders
    )
    return with_shipper(enriched, raw["shippers"], orders)


def enrich_orders(orders: DataFrame, raw: RawTables) -> DataFrame:
    """Parse order dates and replace the foreign keys with dimension attributes."""
    return join_order_dimensions(clean("order_headers", orders), raw).drop(
        *ORDER_FOREIGN_KEYS
    )


def enrich_items(details: DataFrame, raw: RawTables) -> DataFrame:
    """Enrich line items with revenue and with product, category and supplier attributes."""
    enriched = with_product(
        details, raw["products"], raw["categories"], raw["suppliers"]
    )
    return enriched.drop("supplier_id", "category_id")


def build_priced_lines(raw: RawTables, in_small_tasks: bool = False) -> DataFrame:
    """Return line items enriched with only product attributes and revenue.

    ``in_small_tasks`` limits how much data each task sorts for the join. Use it when all columns are needed;
    otherwise, column pruning may make the input small enough for Spark to broadcast.
    """
    details = raw["order_details"]
    return with_product(
        details,
        raw["products"],
        tasks=estimate_in_memory_partitions(details) if in_small_tasks else None,
    )


def build_dated_orders(raw: RawTables) -> DataFrame:
    """Return orders with parsed dates, without joining any dimensions."""
    return clean("order_headers", raw["order_headers"])


def build_customer_orders(raw: RawTables) -> DataFrame:
    """Return orders with parsed dates, joined to the customer dimension only."""
    return with_customer(build_dated_orders(raw), raw["customers"])
