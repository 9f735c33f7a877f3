"""Tests that evaluate the ML models against held-out data and simple baselines."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyhouse.analytics.forecast import forecast_demand
from tallyhouse.analytics.repeat_purchase import repeat_purchase_scores
from tallyhouse.analytics.segments import customer_segments
from tallyhouse.plans.enrich import build_dated_orders
from tallyhouse.queries import analytics
from tallyhouse.queries.base_sql import LINES, ORDERS
from tallyhouse.sources.archive import Archive
from tests.support import to_multiset, create_df, run_sql, write_archive

CUTOFF_DATE = date(2024, 7, 1)


def area_under_curve(scores, labels):
    scores = np.array(scores, float)
    labels = np.array(labels, bool)
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return (differences > 0).mean() + (differences == 0).mean() / 2


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize("shop", ["odd_shop", "small_shop", "medium_shop"])
def test_segments_converge_with_lower_inertia_than_revenue_quintiles(
    spark, request, shop
):
    archive_dir = request.getfixturevalue(shop)
    rows = sorted(
        analytics.customer_segments(spark, archive_dir).collect(),
        key=lambda row: (row.total_revenue, row[0]),
    )
    _, expected_totals = run_sql(
        f"""SELECT customer_id, count(DISTINCT order_id), sum(quantity), sum(line_revenue)::DOUBLE FROM {LINES}
        WHERE customer_id IS NOT NULL AND price > 0 AND quantity > 0 GROUP BY ALL""",
        archive_dir,
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected_totals)

    log_features = np.log1p([row[1:4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = (
        ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == segments).mean() >= 0.97
    assert within_cluster_sum_of_squares(
        points, segments
    ) <= within_cluster_sum_of_squares(points, np.arange(len(rows)) * 5 // len(rows))


def test_five_imbalanced_customer_profiles_get_distinct_segments(spark):
    quantities = [1] * 400 + [2, 3, 4, 900]
    items = create_df(
        spark,
        [
            (order_id, 1, quantity, quantity)
            for order_id, quantity in enumerate(quantities)
        ],
        "order_id long, price int, quantity int, line_revenue int",
    )
    orders = items.select("order_id", F.col("order_id").alias("customer_id"))
    assignments = {
        (row.total_items, row.segment)
        for row in customer_segments(items, orders).collect()
    }
    assert sorted(segment for _, segment in assignments) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    ("shop", "least_gain"), [("odd_shop", 0), ("medium_shop", 1.03)]
)
def test_recommendations_are_complete_exclude_past_purchases_and_beat_bestsellers(
    spark, request, shop, least_gain
):
    archive_dir = request.getfixturevalue(shop)
    _, purchases = run_sql(
        f"""SELECT DISTINCT order_date < '{CUTOFF_DATE}', customer_id, product_id FROM {LINES}
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL""",
        archive_dir,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for is_before_cutoff, customer, product in purchases:
        (train if is_before_cutoff else holdout)[customer].add(product)
    for row in sorted(analytics.product_recommendations(spark, archive_dir).collect()):
        recommendations[row.customer_id].append(row)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = bestseller_hits = 0
    assert set(recommendations) <= set(train)
    for customer, products in train.items():
        candidates, rows = [
            product for product in bestsellers if product not in products
        ], recommendations[customer]
        assert [row.sort_position for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & set(candidates)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += sum(row.product_id in holdout[customer] for row in rows)
        bestseller_hits += len(holdout[customer].intersection(candidates[:10]))
    assert hits >= least_gain * bestseller_hits


@pytest.mark.parametrize(
    ("shop", "error_ratio"),
    [("small_shop", 1.05), ("medium_shop", 0.9), ("large_shop", 0.5)],
)
def test_forecast_beats_last_years_mean(spark, request, shop, error_ratio):
    archive_dir = request.getfixturevalue(shop)
    _, daily_counts = run_sql(
        f"""SELECT category_id, order_date, count(DISTINCT order_id) FROM {LINES}
        WHERE category_id IS NOT NULL AND order_date >= '2022-01-01' GROUP BY ALL""",
        archive_dir,
    )
    demand = Counter(
        {(category, day): order_count for category, day, order_count in daily_counts}
    )
    forecast_dates = [date(2024, 12, day) for day in range(1, 32)]
    baseline = {
        category: sum(
            demand[category, forecast_dates[0] - timedelta(lag)]
            for lag in range(1, 366)
        )
        / 365
        for category in {
            category for category, day in demand if day < forecast_dates[0]
        }
    }

    rows = analytics.category_demand_forecast(spark, archive_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (category_id, day, demand[category_id, day])
        for category_id in baseline
        for day in forecast_dates
    )
    assert all(row.forecast_orders >= 0 for row in rows)
    squared_error = sum((row.forecast_orders - row.actual_orders) ** 2 for row in rows)
    assert squared_error <= error_ratio * sum(
        (baseline[row.category_id] - row.actual_orders) ** 2 for row in rows
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    train_start = date(2022, 1, 1)
    train_end = date(2023, 12, 31)
    days = [
        train_start + timedelta(offset)
        for offset in range((train_end - train_start).days + 1)
    ]
    history = [(1, day, 20 if day.weekday() == 6 else 100) for day in days]

    def run_forecast(rows):
        demand = create_df(spark, rows, "category_id long, day date, orders long")
        return [
            row.forecast_orders
            for row in sorted(
                forecast_demand(demand, train_start, train_end, 7).collect()
            )
        ]

    predictions = run_forecast(history)
    assert predictions == pytest.approx([100] * 6 + [20], abs=1)
    assert run_forecast(
        [*history, (1, date(2024, 1, 2), 5000), (2, date(2024, 1, 3), 7)]
    ) == pytest.approx(predictions)


@pytest.mark.parametrize("shop", ["medium_shop", "large_shop"])
def test_repeat_purchase_scores_rank_better_than_recency_and_are_calibrated(
    spark, request, shop
):
    archive_dir = request.getfixturevalue(shop)
    _, customer_stats = run_sql(
        f"""SELECT customer_id, count(DISTINCT order_id) FILTER (order_date < '{CUTOFF_DATE}') AS past_orders,
            bool_or(order_date BETWEEN '{CUTOFF_DATE}' AND '2024-12-31'), max(order_date) FILTER (order_date < '{CUTOFF_DATE}')
        FROM {ORDERS} WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL HAVING past_orders > 0 ORDER BY customer_id""",
        archive_dir,
    )
    rows = sorted(analytics.repeat_purchase_scores(spark, archive_dir).collect())
    assert [row[:3] for row in rows] == [stats[:3] for stats in customer_stats]

    labels = [row.ordered_again for row in rows]
    probabilities = [row.probability for row in rows]
    recency_auc = area_under_curve(
        [stats[3].toordinal() for stats in customer_stats], labels
    )
    assert area_under_curve(probabilities, labels) >= recency_auc
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_repeat_purchase_scores_ignore_orders_after_cutoff(spark, small_shop):
    orders = build_dated_orders(Archive(spark, small_shop))

    def predict_probabilities(df):
        return {
            row.customer_id: row.probability
            for row in repeat_purchase_scores(df, CUTOFF_DATE, 184).collect()
        }

    assert predict_probabilities(orders) == pytest.approx(
        predict_probabilities(orders.where(F.col("order_date") < CUTOFF_DATE))
    )


def test_predictions_stay_in_range_on_edge_case_data(spark, odd_shop):
    assert all(
        0 <= row.probability <= 1
        for row in analytics.repeat_purchase_scores(spark, odd_shop).collect()
    )
    assert all(
        0 <= row.forecast_orders < 1e3
        for row in analytics.category_demand_forecast(spark, odd_shop).collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_segments",
        "product_recommendations",
        "category_demand_forecast",
        "repeat_purchase_scores",
    ],
)
def test_models_return_no_rows_for_empty_input(spark, tmp_path, name):
    assert getattr(analytics, name)(spark, write_archive(tmp_path)).isEmpty()
