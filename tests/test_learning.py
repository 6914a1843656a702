"""Test that models beat simple baselines on holdout data, avoid data leakage and handle dirty input."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_sql,
    write_tables,
)
from tillhouse.crosscheck import build_duckdb_sql
from tillhouse.learning import jobs, recommendations
from tillhouse.sources.schemas import RAW_TABLES

CUTOFF, QUARTER = jobs.CUTOFF, jobs.NEXT_QUARTER


def records(data_dir: str, query_name: str) -> list[dict]:
    return run_duckdb_sql(data_dir, build_duckdb_sql(query_name)).to_pylist()


def orders_by_buyer(data_dir: str) -> dict[str, list[tuple]]:
    """Return each buyer's orders as (order date, spend) tuples."""
    buyer_orders = defaultdict(list)
    for order in records(data_dir, "fct_orders"):
        if order["customer_id"] is not None and order["order_date"]:
            spend = (
                order["gross_order_amount"]
                if order["order_status"] in ("completed", "shipped")
                else 0
            )
            buyer_orders[order["customer_id"]].append((order["order_date"], spend))
    return buyer_orders


def split_orders_at_cutoff(data_dir: str) -> list[tuple]:
    """Return (buyer, prior orders, next-quarter orders) for each buyer who ordered before the cutoff."""
    splits = (
        (
            buyer,
            [o for o in orders if o[0] < QUARTER.start],
            [o for o in orders if QUARTER.start <= o[0] < QUARTER.end],
        )
        for buyer, orders in sorted(orders_by_buyer(data_dir).items())
    )
    return [row for row in splits if row[1]]


def total_spend(orders: list[tuple]):
    return sum(spend for _, spend in orders)


def read_product_categories(data_dir: str) -> dict[str, str]:
    products = [
        product
        for product in records(data_dir, "stg_products")
        if product["category"] is not None
    ]
    return dict(
        sorted(
            (
                (product["product_id"], product["category"].lower())
                for product in products
            ),
            reverse=True,
        )
    )


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Split each customer's purchased products into train (before the cutoff) and holdout (on or after it) sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for sale in records(data_dir, "realised_sales"):
        if None not in (
            sale["customer_id"],
            sale["product_id"],
            sale["order_timestamp"],
        ):
            (train if sale["order_timestamp"] < CUTOFF else holdout)[
                sale["customer_id"]
            ].add(sale["product_id"])
    return train, holdout


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_customer_value_beats_mean_baseline(spark, larger_sample_dir):
    predictions = jobs.predict_customer_value(spark, larger_sample_dir).toPandas()
    actual = predictions.actual_spend.astype(float)
    predicted = predictions.predicted_spend
    assert (actual - predicted).abs().mean() <= 0.8 * (
        actual - actual.mean()
    ).abs().mean()
    assert 0.75 <= predicted.sum() / actual.sum() <= 1.33


def test_repeat_purchase_beats_recency_and_constant_baselines(spark, larger_sample_dir):
    predictions = jobs.predict_repeat_purchase(spark, larger_sample_dir).toPandas()
    labels = predictions.ordered_again
    assert roc_auc(labels, predictions.probability) >= roc_auc(
        labels, predictions.last_order_date
    )
    assert ((predictions.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, larger_sample_dir):
    predictions = (
        jobs.predict_order_return(spark, larger_sample_dir).drop("placed_at").toPandas()
    )
    assert roc_auc(predictions.was_returned, predictions.return_probability) >= 0.65
    assert predictions.return_probability.mean() == pytest.approx(
        predictions.was_returned.mean(), abs=0.03
    )


def test_each_labelled_holdout_order_is_scored_once(spark, untidy_dir):
    rows_by_order = defaultdict(list)
    for order in records(untidy_dir, "stg_orders"):
        if order["order_timestamp"] and order["order_status"] in (
            "completed",
            "shipped",
            "returned",
        ):
            rows_by_order[order["order_id"]].append(
                (order["order_timestamp"], order["order_status"] == "returned")
            )
    orders = sorted(
        (order_id, min(rows)[0], any(returned for _, returned in rows))
        for order_id, rows in rows_by_order.items()
    )
    predictions = collect_sorted_rows(jobs.predict_order_return(spark, untidy_dir))
    assert [row[:3] for row in predictions] == [
        order for order in orders if order[1] >= CUTOFF
    ]
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_segments_have_low_within_cluster_variance(spark, larger_sample_dir):
    buyers = jobs.customer_segments(spark, larger_sample_dir).toPandas()
    features = np.log1p(
        buyers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.spend.is_monotonic_increasing
    )
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.98
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_recommendation_hit_rate_is_at_least_popularity_baseline(
    spark, larger_sample_dir
):
    train, holdout = split_purchases_at_cutoff(larger_sample_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        bool(
            holdout[customer]
            & set([p for p in best_sellers if p not in purchased][:10])
        )
        for customer, purchased in train.items()
    )
    recs = collect_sorted_rows(jobs.recommend_products(spark, larger_sample_dir))
    assert (
        len(
            {
                customer
                for customer, _, product, _ in recs
                if product in holdout[customer]
            }
        )
        >= baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, untidy_dir):
    (train, _), categories, prior = (
        split_purchases_at_cutoff(untidy_dir),
        read_product_categories(untidy_dir),
        recommendations.PRIOR_PURCHASES,
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    category_counts = Counter(map(categories.get, buyer_counts.elements()))

    def score_product(purchased: set, product: str) -> float:
        category = categories.get(product)
        affinity = (
            0
            if category is None
            else sum(categories.get(p) == category for p in purchased)
            * buyer_counts.total()
            / category_counts[category]
        )
        return (
            buyer_counts[product]
            / buyer_counts.total()
            * (prior + affinity)
            / (prior + len(purchased))
        )

    recs = collect_sorted_rows(jobs.recommend_products(spark, untidy_dir))
    for customer, purchased in train.items():
        top_scores = sorted(
            (
                score_product(purchased, product)
                for product in buyer_counts.keys() - purchased
            ),
            reverse=True,
        )[:10]
        customer_recs = [row[1:] for row in recs if row[0] == customer]
        assert [rank for rank, _, _ in customer_recs] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for _, _, score in customer_recs] == pytest.approx(top_scores)
        assert len({product for _, product, _ in customer_recs} - purchased) == len(
            top_scores
        )
        assert all(
            score == pytest.approx(score_product(purchased, product))
            for _, product, score in customer_recs
        )


@pytest.mark.parametrize(
    "folder, is_predictable", [("larger_sample_dir", True), ("untidy_dir", False)]
)
def test_forecasts_cover_every_day_and_beat_seasonal_naive_baseline(
    spark, request, folder, is_predictable
):
    data_dir = request.getfixturevalue(folder)
    categories = read_product_categories(data_dir)
    sales = Counter()
    for sale in records(data_dir, "realised_sales"):
        if sale["product_id"] in categories and sale["order_date"]:
            sales[categories[sale["product_id"]], sale["order_date"]] += (
                sale["line_total"] or 0
            )
    forecast_days = [QUARTER.start + timedelta(days=offset) for offset in range(28)]
    train_categories = sorted(
        {category for category, day in sales if day < QUARTER.start}
    )

    forecasts = collect_sorted_rows(jobs.forecast_category_sales(spark, data_dir))
    assert [row[:3] for row in forecasts] == [
        (category, day, sales[category, day])
        for category in train_categories
        for day in forecast_days
    ]
    assert all(0 <= row[3] < float("inf") for row in forecasts)
    if is_predictable:
        baseline_days = {
            day: QUARTER.start + timedelta(days=offset % 7 - 7)
            for offset, day in enumerate(forecast_days)
        }
        baseline_error = sum(
            abs(actual - sales[category, baseline_days[day]])
            for category, day, actual, _ in forecasts
        )
        assert sum(
            abs(float(actual) - forecast) for _, _, actual, forecast in forecasts
        ) <= 0.9 * float(baseline_error)


@pytest.fixture(scope="module")
def other_future_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample dataset that differs only on or after the cutoff.

    Each completed order in that period is marked as returned, and an extra pending order is added for it.
    """
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in RAW_TABLES
    }
    for order in list(tables["raw_orders"]):
        if (
            order["order_timestamp"]
            and order["order_timestamp"] >= CUTOFF
            and order["order_status"] == "completed"
        ):
            order["order_status"] = "returned"
            tables["raw_orders"].append(
                {**order, "order_id": "extra", "order_status": "pending"}
            )
    return write_tables(tmp_path_factory.mktemp("other_future"), tables)


@pytest.mark.parametrize(
    "job, outcome",
    [
        (jobs.predict_customer_value, ["actual_spend"]),
        (jobs.predict_repeat_purchase, ["ordered_again"]),
        (jobs.predict_order_return, ["was_returned"]),
        (jobs.recommend_products, []),
        (jobs.forecast_category_sales, ["actual_sales"]),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, sample_dir, other_future_dir, job, outcome
):
    assert_same_rows(
        *(
            collect_sorted_rows(job(spark, data_dir).drop(*outcome))
            for data_dir in (sample_dir, other_future_dir)
        )
    )


@pytest.mark.parametrize(
    "job",
    [jobs.predict_customer_value, jobs.predict_repeat_purchase, jobs.customer_segments],
)
def test_scores_are_finite_for_low_variance_training_data(spark, small_shop_dir, job):
    predictions = collect_sorted_rows(job(spark, small_shop_dir))
    assert len(predictions) == 4 and all(
        0 <= row[-1] < float("inf") for row in predictions
    )
