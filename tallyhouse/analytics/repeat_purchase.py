"""Repeat purchase propensity model, trained on customer behaviour in earlier periods."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

_LOOKBACK_WINDOWS_DAYS = (90, 365)


def repeat_purchase_scores(
    orders: DataFrame, cutoff: date, horizon_days: int, training_periods: int = 2
) -> DataFrame:
    """Predict the ``probability`` that each customer with an order before ``cutoff`` reorders within the horizon.

    Training uses no data on or after the cutoff, only point-in-time snapshots for the ``training_periods`` preceding
    horizons, whose labels were known by then. ``ordered_again`` is the actual outcome.
    """
    horizon = timedelta(days=horizon_days)
    cutoffs = [cutoff - horizon * periods for periods in range(training_periods + 1)]
    snapshots = materialize(_build_customer_features(orders, cutoffs, horizon_days))
    probability = _fit_logistic_regression(snapshots.where(F.col("cutoff") < cutoff))
    customers = snapshots.where(F.col("cutoff") == cutoff)
    return customers.select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def _build_customer_features(
    orders: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build features and the ``ordered_again`` label per customer and cutoff. Ages are in days before the cutoff."""
    age = F.datediff("cutoff", "order_date")
    past_age = F.when(age > 0, age)
    per_order = (
        orders.select("customer_id", "order_id", "order_date")
        .dropna()
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("cutoff", "customer_id", "order_id")
        .agg(
            F.min(past_age).alias("age"),
            F.bool_or(age.between(1 - horizon_days, 0)).alias("follows"),
        )
    )
    customers = per_order.groupBy("cutoff", "customer_id").agg(
        F.count("age").alias("past_orders"),
        F.min("age").alias("recency"),
        F.max("age").alias("tenure"),
        *[
            F.count_if(F.col("age") <= days).alias(f"orders_in_{days}")
            for days in _LOOKBACK_WINDOWS_DAYS
        ],
        F.bool_or("follows").alias("ordered_again"),
    )
    return customers.where("past_orders > 0")


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over the feature columns."""
    positives, total = train_df.agg(F.count_if("ordered_again"), F.count("*")).first()
    if positives in (0, total):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((positives + 1) / (total + 2))

    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = F.col("past_orders") * F.col("recency") / F.col("tenure")
    inputs = [
        "past_orders",
        "recency",
        "tenure",
        expected_orders,
        *[f"orders_in_{days}" for days in _LOOKBACK_WINDOWS_DAYS],
    ]
    features = [F.log1p(column) for column in inputs]
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
        train_df.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("ordered_again").cast("double").alias("label"),
        )
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
