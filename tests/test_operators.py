"""Test the generic operators against naive reference implementations and under key skew."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id

from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_rows
from tillhouse.operators.joins import lookup_join, semi_join, anti_join
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.rows import get_latest_records, repeat_rows, top_n_per_key
from tillhouse.operators.sequences import with_previous, with_running_totals
from tillhouse.operators.snapshots import sync_snapshot

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def steps(spark):
    rng = random.Random(5)
    groups = ["hot"] * 12 + [None] * 6 + list("abxyz")
    rows = [
        (rng.choice(groups), step, Decimal(rng.randint(-9, 9)).scaleb(-9))
        for step in range(600)
    ]
    return make_df(spark, "name string, step int, amount decimal(38,9)", rows)


def max_partition_size(df) -> int:
    return (
        df.groupBy(spark_partition_id())
        .agg(F.count(df.columns[-1]).alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )


def test_joins_match_null_keys_only_with_match_null(spark):
    left_df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    right_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(lookup_join(left_df, right_df, "key")) == [
        ("a", 1),
        ("b", None),
        (None, None),
    ]
    assert collect_sorted_rows(
        lookup_join(left_df, right_df, "key", match_null=True)
    ) == [("a", 1), ("b", None), (None, 2)]
    assert collect_sorted_rows(semi_join(left_df, right_df, "key")) == [("a",)]
    assert collect_sorted_rows(anti_join(left_df, right_df, "key")) == [("b",), (None,)]


def test_get_latest_records_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark,
        "at int, key string, tie int, value int",
        [(1, "a", 9, 7), (2, "a", 1, 8), (2, "a", 2, None)],
    )
    assert collect_sorted_rows(get_latest_records(df, ["key"], ["at", "tie"])) == [
        (2, "a", 2, None)
    ]


def test_top_n_per_key_applies_limit_before_shuffle(steps):
    plan = get_executed_plan(top_n_per_key(steps, ["name"], ["step"], 3, "rank"))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        make_df(spark, "key string, n int", [("a", 1001), ("b", 1), ("c", 0)]),
        "n",
        chunk_size=10,
    )
    assert collect_sorted_rows(repeated_df) == [("a", i) for i in range(1, 1002)] + [
        ("b", 1)
    ]
    assert max_partition_size(repeated_df) < 300


@pytest.mark.parametrize("by", [["name"], []])
def test_sequence_operators_match_window_functions(steps, by):
    window = Window.partitionBy(*by).orderBy("step")
    totals_df = with_running_totals(
        steps, by, ["step"], {"total": col("amount"), "rank": lit(1)}
    )
    expected_df = steps.withColumns(
        {"total": F.sum("amount").over(window), "rank": F.count("*").over(window)}
    )
    assert totals_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)
    lagged_df = with_previous(steps, by, ["step"], ["step"]).selectExpr(
        "step", "previous.step AS before"
    )
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        steps.select("step", lag("step").over(window))
    )


def test_running_totals_distribute_single_group_across_partitions(spark):
    df = spark.range(8000).withColumn("name", lit("only"))
    assert (
        max_partition_size(with_running_totals(df, ["name"], ["id"], {"rank": lit(1)}))
        < 1500
    )


@pytest.mark.parametrize("prune, action", [(True, "deleted"), (False, "kept")])
def test_snapshot_sync(spark, prune, action):
    current_df = make_df(
        spark,
        "key string, value int, note string",
        [("a", None, "x"), ("b", 1, "y"), ("c", 1, "z")],
    )
    observed_df = make_df(
        spark, "key string, value int", [("a", None), ("b", None), ("d", 2)]
    )
    assert collect_sorted_rows(
        sync_snapshot(current_df, observed_df, "key", prune)
    ) == [
        ("a", "unchanged", None, "x"),
        ("b", "updated", None, "y"),
        ("c", action, 1, "z"),
        ("d", "inserted", 2, None),
    ]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_matches_brute_force(spark, min_baskets):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 5, 12, 30])))
        for _ in range(30)
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    items_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = sort_rows(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted_rows(frequent_pairs(items_df, min_baskets, block_size=4))
        == expected
    )


def test_frequent_pairs_counts_large_baskets_without_row_explosion(spark):
    """Generating all pairs for the two large baskets would produce ten billion rows."""
    large_baskets_df = spark.range(200_000).selectExpr(
        "int(id % 2) AS basket", "int(id div 2) AS item"
    )
    items_df = large_baskets_df.union(
        make_df(spark, "basket int, item int", [(2, 5), (2, 99_999), (2, -1)])
    )
    assert collect_sorted_rows(frequent_pairs(items_df, 3)) == [(5, 99_999, 3)]
