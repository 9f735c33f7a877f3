"""Tests for market basket analysis and account clustering against brute-force results."""

import itertools
import random
import re
from collections import Counter

import pytest
from tallyhouse.analytics.centrality import compute_copurchase_pagerank
from tallyhouse.analytics.customers import cluster_duplicate_accounts
from tallyhouse.analytics.itemsets import frequent_product_sets
from tallyhouse.operators.components import connected_components
from tests.support import to_multiset, create_df


def create_details_df(spark, orders):
    lines = [
        (order_id, product_id)
        for order_id, product_ids in enumerate(orders)
        for product_id in product_ids
    ]
    return create_df(
        spark,
        [*lines, *lines[:20], (None, 1), (None, 2), (0, None)],
        "order_id long, product_id long",
    )


def count_subsets(orders, sizes):
    sorted_baskets = map(sorted, orders)
    return Counter(
        subset
        for basket in sorted_baskets
        for size in sizes
        for subset in itertools.combinations(basket, size)
    )


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(8)
    orders = [rng.sample(range(-2, 12), rng.randint(1, 7)) for _ in range(60)] + [
        list(range(6, 13))
    ] * 5
    expected = [
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in count_subsets(orders, range(2, 8)).items()
        if count >= 5
    ]
    assert to_multiset(
        frequent_product_sets(create_details_df(spark, orders))
    ) == to_multiset(expected)


def test_basket_with_all_frequent_products_counts_toward_support(spark):
    orders = (
        [[product_id] for product_id in range(700)] * 4
        + [list(range(700))]
        + [[8, 9, 10]] * 4
    )
    itemsets_df = frequent_product_sets(create_details_df(spark, orders))
    assert to_multiset(itemsets_df) == to_multiset(
        [("8,9", 2, 5), ("8,10", 2, 5), ("9,10", 2, 5), ("8,9,10", 3, 5)]
    )


def test_connected_components_handles_long_chains_with_random_node_ids(spark):
    nodes = random.Random(2).sample(range(-300, 300), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)] + [
        (999, 999),
        (nodes[0], nodes[7]),
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert to_multiset(
        connected_components(create_df(spark, edges, "one long, other long"))
    ) == to_multiset(expected)


def test_many_accounts_with_same_name_form_one_cluster(spark, as_if_huge):
    customers_df = spark.range(90_000).selectExpr(
        "id AS customer_id",
        "if(id % 3 = 1, 'Same', string(id)) AS customer_name",
        "if(id IN (0, 4), ' SHARED', '') AS contact_name",
        "'Northby' AS city",
        "'Southland' AS country",
    )
    clusters_df = (
        cluster_duplicate_accounts(customers_df)
        .where("cluster_size > 1")
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert to_multiset(clusters_df) == to_multiset([(0, 30_001, 30_001)])
