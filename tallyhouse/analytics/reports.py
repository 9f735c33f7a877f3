"""Sales reports that can't be derived from the five marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_month_index
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import POSITION_COLUMN, Slices, get_top_n_per_group
from tallyhouse.plans.enrich import with_product
from tallyhouse.plans.sales import (
    conflicting_order_id,
    repartition_by_order,
    group_order_headers,
    order_month,
    aggregate_order_sales,
    scale_by_header_count,
    roll_up_sales,
    total_quantity,
    total_revenue,
)
from tallyhouse.sources.scratch import materialize


def sales_cube(
    items: DataFrame,
    orders: DataFrame,
    headers: DataFrame | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Aggregate revenue, distinct orders and items for every combination of month, customer country and category.

    A plain ``cube`` would shuffle eight copies of every order for the distinct count. Order counts are additive across
    months and countries, except for orders with conflicting headers. Orders are therefore pre-aggregated, with and
    without category, and only those aggregates and the few conflicting orders go through the cube.
    """
    items, num_partitions = repartition_by_order(items, details)
    expanded = items.withColumn(
        "by_category", F.explode(F.lit([True, False]))
    ).withColumn("category_name", F.when(F.col("by_category"), F.col("category_name")))
    category_cols = ["by_category", "category_name"]
    pre_agg = (
        aggregate_order_sales(
            expanded,
            orders,
            [order_month(), "customer_country"],
            category_cols,
            headers,
            num_partitions,
        )
        .groupBy(
            "year_month",
            "customer_country",
            *category_cols,
            conflicting_order_id().alias("disputed")
        )
        .agg(
            F.sum("line_revenue").alias("line_revenue"),
            total_quantity("quantity"),
            F.count_if("headers_agree").alias("agreed"),
        )
    )
    subsets = (
        [],
        ["year_month"],
        ["customer_country"],
        ["year_month", "customer_country"],
    )
    cube = pre_agg.groupingSets(
        [dims + category_cols for dims in subsets],
        "year_month",
        "customer_country",
        *category_cols
    ).agg(
        (F.grouping("year_month") == 0).alias("by_month"),
        (F.grouping("customer_country") == 0).alias("by_country"),
        total_revenue(),
        (F.sum("agreed") + F.count_distinct("disputed")).alias("total_orders"),
        total_quantity("total_items_sold"),
    )
    dims = (
        "by_month",
        "by_country",
        "by_category",
        "year_month",
        "customer_country",
        "category_name",
    )
    return cube.select(*dims, "total_revenue", "total_orders", "total_items_sold")


def trade_flows(
    items: DataFrame,
    orders: DataFrame,
    headers: DataFrame | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Aggregate revenue, orders and items by supplier country and customer country."""
    items, num_partitions = repartition_by_order(items, details)
    sales = aggregate_order_sales(
        items,
        orders,
        ["customer_country"],
        ["supplier_country"],
        headers,
        num_partitions,
    )
    return roll_up_sales(sales, ["supplier_country", "customer_country"])


def top_products_per_country(
    details: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue in each customer country. Prices are joined after summing quantities."""
    lines = lookup(
        details, group_order_headers(orders, ["customer_country"]), "order_id"
    )
    units = lines.groupBy("customer_country", "product_id").agg(
        F.sum(scale_by_header_count("quantity")).alias("quantity")
    )
    revenue = with_product(materialize(units), products).withColumnRenamed(
        "line_revenue", "total_revenue"
    )
    ranked = get_top_n_per_group(
        revenue.where(F.isnotnull("total_revenue")),
        "customer_country",
        top_n,
        [F.desc("total_revenue"), F.col("product_id")],
    )
    return ranked.select(
        "customer_country",
        POSITION_COLUMN,
        "product_id",
        "product_name",
        "total_revenue",
    )


def category_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return monthly revenue per category with its previous-month, year-ago and year-to-date revenue."""
    dated_orders = orders.where(F.isnotnull("order_date"))
    monthly_revenue = (
        aggregate_order_sales(
            items.where(F.isnotnull("line_revenue")),
            dated_orders,
            [order_month()],
            ["category_name"],
        )
        .where(F.isnotnull("year_month"))
        .groupBy("category_name", "year_month")
        .agg(total_revenue())
    )
    # Use range frames on the month index rather than row frames, so a month without sales is a gap and not skipped.
    month_window = Window.partitionBy("category_name").orderBy(
        to_month_index(F.col("year_month").cast("date"))
    )
    ytd_window = Window.partitionBy(
        "category_name", F.substring("year_month", 1, 4)
    ).orderBy("year_month")
    revenue = F.sum("total_revenue")
    return monthly_revenue.withColumns(
        {
            "previous_month_revenue": revenue.over(month_window.rangeBetween(-1, -1)),
            "previous_year_revenue": revenue.over(month_window.rangeBetween(-12, -12)),
            "year_to_date_revenue": revenue.over(ytd_window),
        }
    )


def revenue_concentration(product_revenue: DataFrame) -> DataFrame:
    """Rank products with positive revenue in descending order and compute their cumulative revenue share."""
    products = materialize(
        product_revenue.select("product_id", "total_revenue").where("total_revenue > 0")
    )
    total = products.agg(F.sum("total_revenue").cast("double")).scalar()
    ranked = Slices.of(
        products.withColumn("falling", -F.col("total_revenue")),
        ["falling", "product_id"],
    ).with_columns(
        running_total={POSITION_COLUMN: F.lit(1), "cumulative": F.col("total_revenue")}
    )
    share = F.col("cumulative").cast("double") / total
    return ranked.rows.select(
        "product_id", POSITION_COLUMN, "total_revenue", share.alias("cumulative_share")
    )
