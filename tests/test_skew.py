"""Tests for data skew: with a third of all rows on one key, results stay correct and the hot key is split across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import Slices
from tallyhouse.plans.sales import (
    aggregate_order_sales,
    roll_up_sales,
    sales_lines,
    total_orders,
    total_quantity,
    total_revenue,
)
from tallyhouse.sources.warehouse import ENRICHED
from tallyhouse.streaming.enrich import join_products_as_of_delivery
from tallyhouse.streaming.matching import OrderLineMatches
from tallyhouse.streaming.runner import append_stream
from tests.support import to_multiset, get_query_plan, settings

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def many_tasks(spark, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield


def create_skewed_df(spark, hot_key="7", name="key"):
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 500) AS {name}"
    )


def get_largest_partition_fraction(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    return partition_sizes.agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_distributes_identical_hot_key_rows_across_partitions(spark, hot, how):
    df = create_skewed_df(spark, hot).drop("id")
    lookup_df = spark.range(300).selectExpr("int(id % 290) AS key", "id AS detail")
    assert to_multiset(lookup(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )
    assert get_largest_partition_fraction(lookup(df, lookup_df, "key", how)) < 0.25


def test_plain_join_produces_skewed_partition(spark):
    assert (
        get_largest_partition_fraction(
            create_skewed_df(spark).join(spark.range(300).toDF("key"), "key", "left")
        )
        > 1 / 3
    )


def test_headers_with_hot_order_id_are_distributed_across_partitions(spark):
    orders = create_skewed_df(spark, name="order_id").selectExpr(
        "order_id", "id AS customer_id", "id % 4 AS shipper_id"
    )
    items = spark.range(520).selectExpr(
        "nullif(id, 3) AS order_id", "2 AS quantity", "decimal(id) AS line_revenue"
    )
    expected_lines = items.join(orders, "order_id", "left")
    sales = aggregate_order_sales(items, orders, ["customer_id", "shipper_id"])

    assert to_multiset(sales_lines(items, orders)) == to_multiset(expected_lines)
    expected_totals = expected_lines.groupBy("shipper_id").agg(
        total_revenue(), total_orders(), total_quantity("items")
    )
    assert to_multiset(roll_up_sales(sales, ["shipper_id"])) == to_multiset(
        expected_totals
    )
    assert get_largest_partition_fraction(sales_lines(items, orders)) < 0.25
    assert get_largest_partition_fraction(sales) < 0.25


def test_aqe_splits_skewed_order_line_partition(spark):
    with settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512"}
    ):
        items = create_skewed_df(spark, name="order_id").withColumn(
            "filler", F.sha2(F.col("id").cast("string"), 256)
        )
        lines = sales_lines(
            items, spark.range(500).selectExpr("id AS order_id", "1 AS shipper_id")
        )
        assert len(lines.collect()) == NUM_ROWS
        assert "skew=true" in get_query_plan(lines)


def test_streaming_lookup_distributes_hot_key(spark, warehouse, tmp_path):
    create_skewed_df(spark).withColumn(
        "filler", F.sha2(F.col("id").cast("string"), 256)
    ).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("id long, key long, filler string").parquet(
        f"{tmp_path}/in"
    )
    table = warehouse.append_only(ENRICHED, "looked_up")
    with settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512"}
    ):
        append_stream(lookup(stream, spark.range(500).toDF("key"), "key"), table)
    rows_per_task = [
        row["count"]
        for row in table.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == NUM_ROWS and max(rows_per_task) < NUM_ROWS / 4


def test_as_of_price_join_distributes_hot_product_key(spark, warehouse, tmp_path):
    lines = create_skewed_df(spark).selectExpr(
        "id AS row_seq", "key AS product_id", "id % 4 AS delivery_no", "1 AS quantity"
    )
    lines.write.parquet(f"{tmp_path}/in")
    products = spark.range(500).selectExpr(
        "id AS product_id", "'Tea' AS product_name", "1 AS price"
    )
    changes = products.withColumns(
        {"price": F.lit(2), "delivery_no": F.lit(2), "row_seq": F.col("product_id")}
    )
    table = warehouse.append_only(ENRICHED, "priced")
    stream = spark.readStream.schema(lines.schema).parquet(f"{tmp_path}/in")
    append_stream(
        join_products_as_of_delivery(stream, products, changes, keys_from=lines), table
    )
    rows_per_task = [
        row["count"]
        for row in table.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_task) < NUM_ROWS / 4 and to_multiset(
        table.read().select("price")
    ) == {(1,): NUM_ROWS / 2, (2,): NUM_ROWS / 2}


def test_order_line_matching_distributes_hot_order_key(spark, warehouse):
    common_exprs = [
        "id AS row_seq",
        "timestamp_ntz'2025-01-01' AS landed_at",
        "1 AS quantity",
        "1 AS customer_id",
    ]
    lines = create_skewed_df(spark, name="order_id").selectExpr(
        *common_exprs, "order_id", "true AS is_line", "true AS is_new"
    )
    headers = spark.range(500).selectExpr(*common_exprs, "id", "false", "true")
    pairs = OrderLineMatches(warehouse)._new_pairs(lines.union(headers))
    assert pairs.count() == NUM_ROWS and get_largest_partition_fraction(pairs) < 0.25


@pytest.mark.parametrize("key", ["key", None])
def test_slices_split_hot_key_and_match_window_functions(spark, key):
    df = create_skewed_df(spark).selectExpr(
        "id", "nullif(key, 5) AS key", "nullif(id % 7, 0) AS amount"
    )
    amount = F.col("amount")
    slices = Slices.of(df, ["id"], key)
    assert get_largest_partition_fraction(slices.sliced.repartition("_slice")) < 0.25

    # This filter empties entire slices in the middle of the hot key's range.
    predicate = F.expr("id NOT BETWEEN 1000 AND 3000")
    result = slices.where(predicate).with_columns(
        {"before": amount}, {"after": amount}, {"so_far": amount}
    )
    window = Window.partitionBy(key or F.lit(0)).orderBy("id")
    expected_df = df.where(predicate).select(
        "*",
        F.lag(amount).over(window),
        F.lead(amount).over(window),
        F.sum(F.zeroifnull(amount)).over(window),
    )
    assert to_multiset(result.rows) == to_multiset(expected_df)
