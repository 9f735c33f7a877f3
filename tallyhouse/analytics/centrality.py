"""Weighted PageRank over the product co-purchase graph, without materializing its edge list.

An edge's weight is the number of shared baskets. A product's incoming contribution is therefore the sum, over its
baskets, of all contributions in the basket minus its own. Each iteration is linear in the number of line items,
regardless of basket size.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.baskets import basket_members, count_neighbours
from tallyhouse.operators.joins import Salt
from tallyhouse.sizing import fits_broadcast
from tallyhouse.sources.scratch import cached, materialize, materialize_with_count


def compute_copurchase_pagerank(
    details: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``neighbours`` count and PageRank ``score`` of each co-purchased product. Scores sum to 1."""
    members = basket_members(details).where("basket_size > 1")
    weighted_degree = F.sum(F.col("basket_size") - 1)
    products, product_count = materialize_with_count(
        members.groupBy("product_id").agg(
            F.count("*").alias("baskets"), weighted_degree.alias("weight")
        )
    )
    uniform_score = 1 / max(product_count, 1)
    scores = products.withColumn("score", F.lit(uniform_score))
    contribution = F.col("score") / F.col("weight")

    with _basket_message_aggregator(
        members.select("order_id", "product_id")
    ) as aggregate_messages:
        for _ in range(iterations):
            received = aggregate_messages(
                scores.select("product_id", contribution.alias("sent"))
            )
            score = (1 - damping) * uniform_score + damping * (
                F.col("received") - F.col("baskets") * contribution
            )
            scores = materialize(
                scores.join(received, "product_id").select(
                    *products.columns, score.alias("score")
                )
            )
    return count_neighbours(members).join(
        scores.select("product_id", "score"), "product_id"
    )


@contextmanager
def _basket_message_aggregator(
    members: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sums ``sent`` per basket, then sums each product's basket totals as ``received``.

    ``members`` is partitioned and cached once per join key, and reused across calls.
    """
    product_salt, basket_salt = (
        Salt.for_rows(members, key) for key in ("product_id", "order_id")
    )
    with cached(product_salt.arrange(members)) as by_product, cached(
        basket_salt.arrange(members)
    ) as by_basket:

        def aggregate_messages(sent: DataFrame) -> DataFrame:
            # A broadcast join preserves the partitioning by basket, so the per-basket sum needs no shuffle.
            joined = (
                by_basket.join(sent, "product_id")
                if fits_broadcast(sent)
                else product_salt.join(by_product, sent)
            )
            totals = (
                joined.groupBy("order_id")
                .agg(F.sum("sent").alias("pool"))
                .hint("merge")
            )
            return (
                basket_salt.join(by_basket, totals)
                .groupBy("product_id")
                .agg(F.sum("pool").alias("received"))
            )

        yield aggregate_messages
