"""Tests for KeyFilter, which shuffles only the matching stored rows when a delivery is too large to broadcast."""

import pytest

from tallyhouse.operators import key_filter
from tallyhouse.operators.key_filter import KeyFilter
from tallyhouse.sources.scratch import materialize
from tests.support import to_multiset, get_query_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    "max_blocks", [key_filter.MAX_BLOCKS, 1], ids=["exact", "hashed"]
)
def test_lookups_match_plain_joins(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    edge_case_ids = spark.sql(
        f"SELECT explode(array({-(2**63)}L, {2**63 - 1}L, NULL)) AS id"
    )
    df = materialize(
        spark.range(-3000, 6000)
        .union(edge_case_ids)
        .selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    )
    lookup_df = materialize(
        spark.range(-2800, 9000, 7)
        .union(edge_case_ids)
        .selectExpr("id AS key", "string(id) AS detail")
    )
    lookup_filter = KeyFilter(lookup_df, "key")
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert to_multiset(lookup_filter.lookup(df, how)) == to_multiset(
            df.join(lookup_df, "key", how)
        )
    assert to_multiset(lookup_filter.flag(df, "named")) == to_multiset(
        df.join(lookup_df.selectExpr("key", "true"), "key", "left")
    )


def test_rows_are_flagged_without_a_shuffle(spark):
    df = materialize(spark.range(9000))
    lookup_df = materialize(spark.range(0, 9000, 7))
    assert "Exchange hashpartitioning" not in get_query_plan(
        KeyFilter(lookup_df, "id").flag(df, "named")
    )
