"""Daily demand forecasts per category, based on trend, annual seasonality and day of week.

A seasonal baseline is fitted on all categories combined, since most have too little data to fit their own. It is then
scaled to each category's demand over the last year.
"""

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.sales import aggregate_order_sales
from tallyhouse.sources.scratch import materialize

_DAYS_PER_YEAR = 365.25
_FOURIER_ORDER = 2
_LEVEL_WINDOW_DAYS = 365


def compute_daily_demand(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count distinct ``orders`` per ``category_id`` and ``day``. Days without orders are omitted."""
    sales = aggregate_order_sales(
        items, orders, [F.col("order_date").alias("day")], ["category_id"]
    )
    return (
        sales.dropna(subset=["category_id", "day"])
        .groupBy("category_id", "day")
        .agg(F.count("*").alias("orders"))
    )


def forecast_demand(
    demand: DataFrame, train_start: date, train_end: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual demand for the ``horizon_days`` after training, per category with training demand."""
    demand = materialize(demand)
    train_df = demand.where(F.col("day").between(train_start, train_end))
    baseline = _fit_seasonal_baseline(train_df, train_start, train_end, horizon_days)

    level_start = train_end - timedelta(days=_LEVEL_WINDOW_DAYS - 1)
    baseline_level = sum(
        value for day, value in baseline.items() if level_start <= day <= train_end
    )
    factors = [
        F.struct(F.lit(day).alias("day"), F.lit(value / baseline_level).alias("share"))
        for day, value in baseline.items()
        if day > train_end
    ]
    level = F.sum(F.when(F.col("day") >= level_start, F.col("orders")).otherwise(0))
    forecasts = (
        train_df.groupBy("category_id")
        .agg(level.alias("level"))
        .select("*", F.inline(F.array(*factors)))
    )
    return forecasts.join(demand, ["category_id", "day"], "left").select(
        "category_id",
        F.col("day").alias("forecast_date"),
        F.zeroifnull("orders").alias("actual_orders"),
        (F.col("level") * F.col("share")).alias("forecast_orders"),
    )


def _fit_seasonal_baseline(
    train_df: DataFrame, train_start: date, train_end: date, horizon_days: int
) -> dict[date, float]:
    """Fit a log-linear regression on total demand and return its prediction for each training and forecast day."""
    day_count = (train_end - train_start).days + 1 + horizon_days
    calendar = train_df.sparkSession.range(0, day_count, 1, 1).select(
        F.date_add(F.lit(train_start), F.col("id").cast("int")).alias("day"),
        (F.col("id") / _DAYS_PER_YEAR).alias("years"),
    )
    features = {"trend": F.col("years")}
    features |= {
        f"weekday_{weekday}": F.weekday("day") == weekday for weekday in range(1, 7)
    }
    for harmonic in range(1, _FOURIER_ORDER + 1):
        angle = 2 * math.pi * harmonic * F.col("years")
        features |= {f"sin_{harmonic}": F.sin(angle), f"cos_{harmonic}": F.cos(angle)}
    days = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        calendar.withColumns(features)
    )

    daily_totals = train_df.groupBy("day").agg(F.sum("orders").alias("orders"))
    observed = days.where(F.col("day") <= train_end).join(daily_totals, "day", "left")
    examples = materialize(
        observed.select("features", F.log1p(F.zeroifnull("orders")).alias("label"))
    )
    model = LinearRegression(solver="normal", regParam=1e-6).fit(examples)
    return dict(model.transform(days).select("day", F.exp("prediction")).collect())
