"""Test that the ranking strategies for short and long purchase histories give the same results."""

import random

import pytest

from tests.support import make_df, collect_sorted_rows, with_settings
from tillhouse.learning import recommendations
from tillhouse.sources.scratch import written

BUYER_COUNT = 100
PRODUCTS = [(f"p{i}", (None, "toys", "tea", "lamps")[i % 4]) for i in range(120)]


@pytest.fixture
def purchases(spark, warehouse):
    """Train the warehouse's recommender on purchases with many ties and return those purchases.

    Two customers have bought all or nearly all products, leaving few or none to recommend.
    """
    rng = random.Random(5)
    product_ids = [product for product, _ in PRODUCTS]
    histories = {
        f"c{i}": rng.sample(product_ids, 1 + i % 6) for i in range(BUYER_COUNT)
    }
    histories |= {"all": product_ids, "most": product_ids[3:]}
    pairs = [
        (customer, product)
        for customer, history in histories.items()
        for product in history
    ]
    df = written(make_df(spark, "customer_id string, product_id string", pairs))
    recommendations.train_recommender(
        warehouse, df, make_df(spark, "product_id string, category string", PRODUCTS)
    )
    return df


def count_shuffled_rows(plan) -> int:
    row_count = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return row_count + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_short_history_recommendations_are_not_shuffled(spark, warehouse, purchases):
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        recommendations_df = recommendations.recommend(warehouse, purchases)
        assert len(recommendations_df.collect()) == 10 * BUYER_COUNT + 3
    assert (
        count_shuffled_rows(recommendations_df._jdf.queryExecution().executedPlan())
        < 10 * BUYER_COUNT
    )


def test_recommendations_are_independent_of_short_history_threshold(
    warehouse, purchases, monkeypatch, spread_out
):
    expected = collect_sorted_rows(recommendations.recommend(warehouse, purchases))
    for threshold in (0, 3):
        monkeypatch.setattr(recommendations, "SHORT_HISTORY", threshold)
        assert (
            collect_sorted_rows(recommendations.recommend(warehouse, purchases))
            == expected
        )
