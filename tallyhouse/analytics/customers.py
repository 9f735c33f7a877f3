"""Customer analytics: RFM scores, cohort retention and duplicate account detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_month_index, year_month
from tallyhouse.functions.text import normalize_for_matching
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import Slices
from tallyhouse.plans.sales import aggregate_order_sales, total_orders
from tallyhouse.sources.scratch import materialize

NUM_SCORE_BINS = 5


def compute_rfm_scores(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value.

    A score is ``1 + floor(5 * p)``, where ``p`` is the fraction of customers ranked strictly lower, so ties share it.
    """
    sales = aggregate_order_sales(
        items,
        orders.dropna(subset=["customer_id", "order_date"]),
        ["customer_id", "order_date"],
    )
    customers = materialize(
        sales.where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            total_orders(),
            F.zeroifnull(F.sum("line_revenue")).alias("total_revenue"),
        )
    )
    customer_count, last_day = customers.agg(F.count("*"), F.max("last_day")).first()
    metrics = {
        "recency_score": "last_day",
        "frequency_score": "total_orders",
        "value_score": "total_revenue",
    }
    score_exprs = _build_quantile_bin_exprs(
        customers, list(metrics.values()), customer_count
    )
    return customers.select(
        "customer_id",
        (F.lit(last_day) - F.col("last_day")).alias("recency_days"),
        "total_orders",
        "total_revenue",
        *[score_exprs[metric].alias(name) for name, metric in metrics.items()],
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-order-month cohort."""
    active_months = (
        orders.select("customer_id", F.trunc("order_date", "month").alias("month"))
        .dropna()
        .distinct()
    )
    # Deduplicating to one row per customer and month bounds the partition size of both windows. The whole cohort is
    # active in its first month, so the maximum active count is the cohort size.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_counts = (
        active_months.withColumn("first_month", first_month)
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("first_month")),
        )
    )
    return cohort_counts.select(
        year_month(F.col("first_month")).alias("cohort_month"),
        (to_month_index(F.col("month")) - to_month_index(F.col("first_month"))).alias(
            "months_since"
        ),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def cluster_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Transitively cluster cleaned customers that match on city, country and either customer or contact name.

    Accounts with the same match key are linked to the lowest id among them, so each needs only one edge per key.
    """
    location = [
        normalize_for_matching("city").alias("city"),
        normalize_for_matching("country").alias("country"),
    ]
    names = F.array(
        normalize_for_matching("customer_name"), normalize_for_matching("contact_name")
    )
    match_keys = materialize(
        customers.select(
            "customer_id", *location, F.posexplode(names).alias("kind", "name")
        )
        .dropna()
        .select(
            "customer_id", F.struct("kind", "name", "city", "country").alias("trait")
        )
    )
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("accounts")
    )
    edges = lookup(
        match_keys, key_stats.where("accounts > 1"), "trait", "inner"
    ).select("customer_id", "first_id")

    roots = connected_components(edges)
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("cluster_size"))
    clustered = lookup(roots, sizes, "root", "inner").unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return customers.join(
        clustered, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("root", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _build_quantile_bin_exprs(
    df: DataFrame, metrics: list[str], row_count: int
) -> dict[str, Column]:
    """Build an expression per metric that assigns each row to its quantile bin.

    Only distinct values are ranked, and only each bin's lower bound is collected to the driver.
    """
    value_counts = (
        df.unpivot([], metrics, "measure", "value").groupBy("measure", "value").count()
    )
    ranked = (
        Slices.of(value_counts, ["value"], key="measure")
        .with_columns(running_total={"up_to": F.col("count")})
        .rows
    )
    bin_expr = F.expr(
        f"1 + {NUM_SCORE_BINS} * (up_to - count) div {max(row_count, 1)}"
    ).alias("band")
    bounds = (
        ranked.groupBy("measure", bin_expr).agg(F.min("value").alias("start")).collect()
    )
    return {
        metric: F.array_max(
            F.array(
                F.lit(1),
                *[
                    F.when(F.col(metric) >= row.start, row.band)
                    for row in bounds
                    if row.measure == metric
                ],
            )
        )
        for metric in metrics
    }
