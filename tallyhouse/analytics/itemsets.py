"""Frequent itemset mining by prefix extension, one product at a time.

Each frequent itemset has a projected database: for every basket containing it, the higher-id products that can still
extend it. Infrequent extensions are pruned. MLlib's FP-growth is not used because its tree depth grows with basket
size, and a basket with a few hundred frequent products causes a stack overflow on the executor.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.sources.scratch import materialize, materialize_with_count


def frequent_product_sets(
    details: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all itemsets of two or more products in at least ``min_baskets`` and ``min_support`` of all baskets."""
    members = materialize(details.select("order_id", "product_id").dropna().distinct())
    min_count = max(
        min_baskets,
        math.ceil(min_support * members.select("order_id").distinct().count()),
    )
    frequent_products = (
        members.groupBy("product_id").count().where(F.col("count") >= min_count)
    )

    # At most (mean basket size / min_support) products can be frequent, which bounds the collected lists.
    baskets = (
        lookup(members, materialize(frequent_products), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("rest"))
        .select(
            F.array().cast("array<bigint>").alias("prefix"),
            "rest",
            F.lit(1).alias("baskets"),
        )
    )
    levels = []
    while True:
        projected = materialize(_extend_prefixes(baskets))
        itemsets, count = materialize_with_count(
            _count_extensions(projected).where(F.col("order_count") >= min_count)
        )
        levels.append(itemsets)
        if count < 2:
            break
        extensions = itemsets.groupBy("prefix").agg(
            F.collect_list("product_id").alias("frequent")
        )
        baskets = lookup(
            projected, extensions.where(F.size("frequent") > 1), "prefix", "inner"
        ).withColumn("rest", F.sort_array(F.array_intersect("rest", "frequent")))

    itemset = F.array_append("prefix", F.col("product_id"))
    return union_by_name(levels).select(
        F.array_join(itemset.cast("array<string>"), ",").alias("product_ids"),
        F.size(itemset).alias("set_size"),
        "order_count",
    )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each product in ``rest``, keep the remaining suffix, and aggregate identical results."""
    exploded = baskets.select("*", F.posexplode("rest").alias("position", "product_id"))
    return (
        exploded.where(F.col("position") + 1 < F.size("rest"))
        .groupBy(
            F.array_append("prefix", F.col("product_id")).alias("prefix"),
            F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _count_extensions(projected: DataFrame) -> DataFrame:
    extensions = projected.select(
        "prefix", F.explode("rest").alias("product_id"), "baskets"
    )
    return extensions.groupBy("prefix", "product_id").agg(
        F.sum("baskets").alias("order_count")
    )
