"""Joins of line items to orders, at line level or pre-aggregated.

Every line counts once per header row with its ``order_id``, or once if there is no match. Orders without lines are
excluded. If ``orders`` is the result of lookup joins, pass the stored rows it maps to one-to-one as ``headers``, so
that hot key detection does not recompute those joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_month
from tallyhouse.operators.joins import Salt, deduplicate_rows, gather, union_by_name
from tallyhouse.operators.key_filter import KeyFilter
from tallyhouse.sizing import is_small, estimate_in_memory_partitions
from tallyhouse.sources.scratch import materialize

AMOUNTS = ("line_revenue", "quantity", "line_count", "valued_lines")
_BOOKKEEPING = ("order_id", "header_rows", "headers_agree")
_GLIMPSED_LINES = 4096
# An aggregated row is about twice the size of a line, so partial aggregation must at least halve the row count to help.
_MOST_ORDERS_PER_LINE = 0.5


def sales_lines(
    items: DataFrame, orders: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Build the denormalized sales table, with one row per line and matching order.

    The items feed the join directly from a shuffle, the plan shape AQE needs to split a skewed order's partition.
    """
    order_columns = [name for name in orders.columns if name != "order_id"]
    return (
        _build_header_salt(headers or orders)
        .left_join_to(items, orders)
        .select(*items.columns, *order_columns)
    )


def order_month() -> Column:
    return year_month(F.col("order_date")).alias("year_month")


def order_totals(items: DataFrame, item_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the ``AMOUNTS`` by order and ``item_keys``. Null order ids are grouped together."""
    return items.groupBy("order_id", *item_keys).agg(
        F.sum("line_revenue").alias("line_revenue"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("line_count"),
        F.count("line_revenue").alias("valued_lines"),
    )


def group_order_headers(
    orders: DataFrame, order_keys: Sequence[str | Column]
) -> DataFrame:
    """Group headers by non-null order id and ``order_keys``, with each group's row count in ``header_rows``."""
    return (
        orders.where("order_id IS NOT NULL")
        .groupBy("order_id", *order_keys)
        .agg(F.count("*").alias("header_rows"))
    )


def scale_by_header_count(amount: str) -> Column:
    """Multiply the ``amount`` column by ``header_rows``, leaving it unchanged if the order has no header."""
    return F.expr(
        f"CASE WHEN header_rows > 1 THEN {amount} * header_rows ELSE {amount} END"
    )


def repartition_by_order(
    items: DataFrame, details: DataFrame | None = None
) -> tuple[DataFrame, int | None]:
    """Return the items in small partitions by order id, and the partition count. Small inputs are left unchanged.

    Aggregating by order and an item column yields nearly as many groups as lines, too many for a task that reads a
    whole file split. ``details`` is the stored table that the items derive from.
    """
    if is_small(items):
        return items, None
    tasks = estimate_in_memory_partitions(items)
    return gather(items, "order_id", tasks, details), tasks


def has_poor_order_locality(items: DataFrame) -> bool:
    """Estimate from the first rows whether each order's lines are scattered, as after a shuffle by product.

    If so, partial aggregation fills task memory and only enlarges the shuffle, so call ``repartition_by_order`` first.
    """
    if is_small(items):
        return False
    sample = items.select("order_id").head(_GLIMPSED_LINES)
    return len(set(sample)) > _MOST_ORDERS_PER_LINE * len(sample)


def aggregate_order_sales(
    items: DataFrame,
    orders: DataFrame,
    order_keys: Sequence[str | Column],
    item_keys: Sequence[str] = (),
    headers: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the totals of ``sales_lines`` by order, ``order_keys`` and ``item_keys`` without building that table.

    Both sides are pre-aggregated, so the join shuffles orders rather than lines, and a hot key on either side
    (especially null) is reduced to one row per group. ``headers_agree`` is true where an order is known to have a
    single value of ``order_keys``. For items from ``repartition_by_order``, pass its partition count as ``tasks``.
    """
    headers_agree = (F.count("*").over(Window.partitionBy("order_id")) == 1).alias(
        "headers_agree"
    )
    salt = _build_header_salt(headers or orders)
    if not salt.hot_hashes and (tasks or not is_small(orders)):
        # Repartition by the join key so the aggregation and the join share one shuffle.
        orders = (
            orders.repartition(tasks, "order_id")
            if tasks
            else orders.repartition("order_id")
        )
    joined = salt.left_join_to(
        order_totals(items, item_keys),
        group_order_headers(orders, order_keys),
        headers_agree,
    )
    return joined.withColumns(
        {amount: scale_by_header_count(amount) for amount in AMOUNTS}
    )


def roll_up_sales(
    sales: DataFrame,
    keys: Sequence[str],
    quantity_alias: str = "total_items",
    *aggs: Column,
) -> DataFrame:
    """Roll up revenue, distinct orders and quantity from ``aggregate_order_sales`` by ``keys``.

    ``keys`` must include its ``item_keys``. An order can only appear twice in a group if its headers conflict in a
    non-key column. Only those few orders need a distinct count; all others use a plain count.
    """
    if set(sales.columns) <= {*keys, *AMOUNTS, *_BOOKKEEPING}:
        order_count = F.count("order_id")
    else:
        order_count = F.count_if("headers_agree") + F.count_distinct(
            conflicting_order_id()
        )
    return sales.groupBy(*keys).agg(
        total_revenue(),
        order_count.alias("total_orders"),
        total_quantity(quantity_alias),
        *aggs,
    )


def conflicting_order_id() -> Column:
    """Return ``order_id`` if the order's headers may conflict, and null otherwise."""
    return F.expr("CASE WHEN headers_agree THEN NULL ELSE order_id END")


def weight_by_header_count(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Scale each item's quantity and revenue by its order's header count, to match the totals of ``sales_lines``.

    ``sales`` is the items' ``aggregate_order_sales`` result. Only the few orders with multiple headers need a lookup.
    """
    candidates = sales.where(
        (F.col("header_rows") > 1) | conflicting_order_id().isNotNull()
    )
    header_counts = candidates.groupBy("order_id").agg(
        F.sum("header_rows").alias("header_rows")
    )
    joined = KeyFilter(
        materialize(header_counts.where("header_rows > 1")), "order_id"
    ).lookup(items)
    return joined.withColumns(
        {
            amount: scale_by_header_count(amount)
            for amount in ("line_revenue", "quantity")
        }
    )


def aggregate_product_totals(details: DataFrame) -> DataFrame:
    """Compute the line count, quantity and distinct order count per product id.

    A product has one price, so looking it up after this step gives the same revenue as pricing every line. Counting
    distinct orders shuffles nearly every line, so large inputs shuffle only the ids and sum the amounts separately.
    """
    aggs = F.count("*").alias("line_count"), total_quantity("quantity")
    if is_small(details):
        return details.groupBy("product_id").agg(*aggs, total_orders())
    purchases = details.select("product_id", "order_id").where(F.isnotnull("order_id"))
    combined = union_by_name(
        [
            details.groupBy("product_id").agg(*aggs),
            deduplicate_rows(purchases, "product_id", "order_id"),
        ]
    )
    return combined.groupBy("product_id").agg(
        F.sum("line_count").alias("line_count"),
        total_quantity("quantity"),
        F.count("order_id").alias("total_orders"),
    )


def total_revenue() -> Column:
    return F.sum("line_revenue").alias("total_revenue")


def total_orders() -> Column:
    return F.count_distinct("order_id").alias("total_orders")


def total_quantity(name: str) -> Column:
    return F.sum("quantity").alias(name)


def _build_header_salt(orders: DataFrame) -> Salt:
    """Build a salt to prevent join skew when a large share of the headers have a placeholder order id."""
    return Salt.for_rows(orders.where("order_id IS NOT NULL"), "order_id")
