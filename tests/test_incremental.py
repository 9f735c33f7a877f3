"""Tests for incremental updates of downstream tables."""

from decimal import Decimal

import pytest

from tallyhouse.model import CUSTOMERS, DETAILS, ORDERS
from tallyhouse.plans.incremental import EnrichedOrders, MonthlySales
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.partitioning import NULL_PARTITION
from tests.support import Crash, crashing_before_commit, create_df, write_archive

INITIAL_MONTHLY_TOTALS = {"2023-01": 1, "2023-02": 2, "2023-03": 4, None: 24}


@pytest.fixture
def raw(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path,
        products=[(1, "Sencha", 1, 1, "tin", Decimal(1))],
        order_headers=[(month, 1, 1, f"2023-0{month}-15", 1) for month in (1, 2, 3)],
        order_details=[
            (1, 1, 1, 1),
            (2, 2, 1, 2),
            (3, 3, 1, 4),
            (4, 9, 1, 8),
            (5, None, 1, 16),
        ],
    )
    return Archive(spark, archive_dir)


@pytest.fixture
def monthly(warehouse, raw):
    sales = MonthlySales(warehouse)
    sales.rebuild(raw)
    return sales


def apply_delivery(monthly, raw, orders=(), lines=()):
    return monthly.update(
        raw,
        create_df(raw.spark, orders, ORDERS.schema),
        create_df(raw.spark, lines, DETAILS.schema),
    )


def revenue(monthly):
    return {row.year_month: row.total_revenue for row in monthly.mart.read().collect()}


def test_order_date_change_moves_revenue_and_rewrites_only_affected_partitions(
    monthly, raw
):
    files_before = set(monthly.per_order.read(["2023-03", NULL_PARTITION]).inputFiles())
    assert apply_delivery(monthly, raw, orders=[(1, 1, 1, "2023-02-01", 1)]) == {
        "2023-01",
        "2023-02",
    }
    assert revenue(monthly) == {"2023-02": 3, "2023-03": 4, None: 24}
    assert (
        set(monthly.per_order.read(["2023-03", NULL_PARTITION]).inputFiles())
        == files_before
    )


def test_late_header_and_corrected_line_empty_null_partition(monthly, raw):
    affected_months = apply_delivery(
        monthly, raw, orders=[(9, 1, 1, "2023-09-01", 1)], lines=[(5, 3, 1, 16)]
    )
    assert affected_months == {"2023-03", "2023-09", NULL_PARTITION}
    assert revenue(monthly) == {"2023-01": 1, "2023-02": 2, "2023-03": 20, "2023-09": 8}


def test_update_can_be_retried_after_failure_before_mart_commit(
    monthly, raw, monkeypatch
):
    updated_orders = [(1, 1, 1, "2023-02-01", 1)]
    with crashing_before_commit(monkeypatch, monthly.mart.name), pytest.raises(Crash):
        apply_delivery(monthly, raw, orders=updated_orders)
    assert revenue(monthly) == INITIAL_MONTHLY_TOTALS
    apply_delivery(monthly, raw, orders=updated_orders)
    assert revenue(monthly) == {"2023-02": 3, "2023-03": 4, None: 24}


def test_late_arriving_customer_backfills_orders_and_update_is_idempotent(
    spark, warehouse, raw
):
    enriched = EnrichedOrders(warehouse)
    enriched.rebuild(raw)
    customers = create_df(spark, [(1, "Latecomer", None, None, None)], CUSTOMERS.schema)
    null_key_order = create_df(spark, [(None, 1, 1, "2023-04-01", 1)], ORDERS.schema)
    for _ in range(2):
        enriched.update(
            null_key_order,
            customers,
            raw.exports() | {"customers": customers},
            stamp="monday",
        )
    assert [row.customer_name for row in enriched.read().collect()] == ["Latecomer"] * 4
