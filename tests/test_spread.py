"""Test that per-order aggregations keep task sizes bounded and results correct, even with skewed order IDs."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_table,
    get_executed_plan,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tillhouse.crosscheck import build_duckdb_sql
from tillhouse.functions.dates import utc
from tillhouse.ingest.generator import Shop
from tillhouse.models import staging
from tillhouse.operators import spread
from tillhouse.reports import finance, jobs


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 200)


@pytest.mark.parametrize("order_count", [1000, 3000])
def test_margin_rollup_partition_count_scales_with_order_count(spark, order_count):
    raw_dfs = Shop(utc(2026, 1, 1), orders=order_count).tables(spark)
    table_names = ("customers", "products", "orders", "order_items")
    staged_dfs = [
        raw_dfs[f"raw_{name}"].selectExpr(*staging.select_list(f"stg_{name}"))
        for name in table_names
    ]
    plan = get_executed_plan(finance.margin_rollup(*staged_dfs))
    shuffles = re.findall(
        r"Exchange hashpartitioning\(order_id#.*?(\d+)\), (\w+)", plan
    )
    assert [origin for _, origin in shuffles] == ["REPARTITION_BY_NUM"] * 2
    row_count = raw_dfs["raw_orders"].count() + raw_dfs["raw_order_items"].count()
    assert all(
        row_count / int(num_partitions) <= spread.ROWS_PER_TASK
        for num_partitions, _ in shuffles
    )


def test_hot_keys_are_detected_and_sums_match_group_by(spark):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "id % 2 AS side"
    )
    key_spread = spread.KeySpread.of("key", df)
    assert collect_sorted_rows(key_spread.hot_keys) == [(-1,), (None,)]
    assert collect_sorted_rows(
        key_spread.sums(df, ["side"], {"n": lit(1)})
    ) == collect_sorted_rows(df.groupBy("key", "side").count())


def test_margin_rollup_matches_duckdb_with_many_hot_keys(
    spark, untidy_dir, monkeypatch
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 8)
    monkeypatch.setattr(spread, "SAMPLED_PER_TASK", 8)
    monkeypatch.setattr(spread, "tasks_for", lambda spark, row_count: 3)
    expected = run_duckdb_sql(untidy_dir, build_duckdb_sql("sales_margin_rollup"))
    assert_same_table(jobs.sales_margin_rollup(spark, untidy_dir), expected)
