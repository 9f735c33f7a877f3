"""Reports, approximate aggregates, market basket analysis and models over the exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    baskets,
    centrality,
    customers,
    estimates,
    forecast,
    itemsets,
    recommendations,
    repeat_purchase,
    reports,
    segments,
)
from tallyhouse.plans.cleaning import clean
from tallyhouse.plans.enrich import (
    build_customer_orders,
    build_dated_orders,
    build_priced_lines,
    with_product,
)
from tallyhouse.plans.marts import product_revenue
from tallyhouse.queries.base import query
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.warehouse import MARTS, Warehouse

# The exports cover 2022 to 2024. Customer models hold out the last six months; the forecast holds out the last month.
FIRST_DAY = date(2022, 1, 1)
HELD_OUT_FROM = date(2024, 7, 1)
LAST_FORECAST_TRAINING_DAY = date(2024, 11, 30)
LAST_DAY = date(2024, 12, 31)


@query
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of revenue, distinct orders and items sold over month, country and category."""
    archive = Archive(spark, data_dir)
    items = _get_categorised_lines(archive)
    orders = build_customer_orders(archive)
    return reports.sales_cube(
        items, orders, archive["order_headers"], archive["order_details"]
    )


@query
def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each customer country."""
    archive = Archive(spark, data_dir)
    return reports.top_products_per_country(
        archive["order_details"], build_customer_orders(archive), archive["products"]
    )


@query
def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue with its previous-month, previous-year and year-to-date revenue."""
    archive = Archive(spark, data_dir)
    return reports.category_growth(
        _get_categorised_lines(archive), build_dated_orders(archive)
    )


@query
def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and compute their cumulative revenue share."""
    archive = Archive(spark, data_dir)
    return reports.revenue_concentration(
        product_revenue(archive["order_details"], archive["products"])
    )


@query
def country_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by supplier country and customer country."""
    archive = Archive(spark, data_dir)
    items = with_product(
        archive["order_details"], archive["products"], suppliers=archive["suppliers"]
    )
    return reports.trade_flows(
        items,
        build_customer_orders(archive),
        archive["order_headers"],
        archive["order_details"],
    )


@query
def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) scores for each customer."""
    archive = Archive(spark, data_dir)
    return customers.compute_rfm_scores(
        build_priced_lines(archive), build_dated_orders(archive)
    )


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    return customers.compute_cohort_retention(
        build_dated_orders(Archive(spark, data_dir))
    )


@query
def customer_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate accounts that are transitively linked by shared names or contacts."""
    return customers.cluster_duplicate_accounts(
        clean("customers", Archive(spark, data_dir)["customers"])
    )


@query
def approx_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders by month and category, with subtotals and a grand total, from stored sketches."""
    archive = Archive(spark, data_dir)
    sketches = Warehouse.temporary(spark).table(MARTS, "order_sketches")
    sketches.replace(
        estimates.order_sketches(
            _get_categorised_lines(archive), build_dated_orders(archive)
        )
    )
    return estimates.roll_up_sketches(sketches.read())


@query
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value for each month."""
    archive = Archive(spark, data_dir)
    return estimates.estimate_order_value_quantiles(
        build_priced_lines(archive), build_dated_orders(archive)
    )


@query
def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products on roughly 0.5% of line items or more) without counting every product."""
    return estimates.find_frequent_products(Archive(spark, data_dir)["order_details"])


@query
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, and compute their lift."""
    return baskets.bought_together(Archive(spark, data_dir)["order_details"])


@query
def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.compute_copurchase_pagerank(
        Archive(spark, data_dir)["order_details"]
    )


@query
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products, as candidates for bundles."""
    return itemsets.frequent_product_sets(Archive(spark, data_dir)["order_details"])


@query
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order frequency, quantity and value."""
    archive = Archive(spark, data_dir)
    return segments.customer_segments(
        build_priced_lines(archive), archive["order_headers"]
    )


@query
def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, training on orders before the six-month holdout period."""
    archive = Archive(spark, data_dir)
    purchases = recommendations.purchases_before(
        archive["order_details"], build_dated_orders(archive), HELD_OUT_FROM
    )
    return recommendations.recommend(purchases)


@query
def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for the holdout month."""
    archive = Archive(spark, data_dir)
    demand = forecast.compute_daily_demand(
        build_priced_lines(archive), build_dated_orders(archive)
    )
    horizon = (LAST_DAY - LAST_FORECAST_TRAINING_DAY).days
    return forecast.forecast_demand(
        demand, FIRST_DAY, LAST_FORECAST_TRAINING_DAY, horizon
    )


@query
def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of ordering in the six-month holdout period, and the actual outcome."""
    orders = build_dated_orders(Archive(spark, data_dir))
    return repeat_purchase.repeat_purchase_scores(
        orders, HELD_OUT_FROM, (LAST_DAY - HELD_OUT_FROM).days + 1
    )


def _get_categorised_lines(archive: Archive) -> DataFrame:
    return with_product(
        archive["order_details"], archive["products"], archive["categories"]
    )
