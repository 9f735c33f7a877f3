"""Customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.sales import aggregate_order_sales, roll_up_sales
from tallyhouse.sources.scratch import materialize_with_count

_METRIC_COLUMNS = ("total_orders", "total_items", "total_revenue")


def customer_segments(
    items: DataFrame, orders: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers by order count, item count and revenue.

    Only line items with a positive price and quantity are included. Features are log-transformed and standardised, so
    that a few very large customers don't dominate the clustering.
    """
    sales = aggregate_order_sales(
        items.where("price > 0 AND quantity > 0"), orders, ["customer_id"]
    )
    customers, customer_count = materialize_with_count(
        roll_up_sales(sales.where(F.isnotnull("customer_id")), ["customer_id"]).select(
            "customer_id", *_METRIC_COLUMNS
        )
    )
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))

    log_cols = {f"log_{metric}": F.log1p(metric) for metric in _METRIC_COLUMNS}
    features = VectorAssembler(inputCols=list(log_cols), outputCol="logs").transform(
        customers.withColumns(log_cols)
    )
    features = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=5,
        maxIter=100,
        tol=0.005,
        predictionCol="segment",
    )
    return (
        kmeans.fit(features).transform(features).select(*customers.columns, "segment")
    )
