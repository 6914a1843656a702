"""Test the physical plan properties that the models rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tests.support import get_executed_plan, make_df, collect_sorted_rows, with_settings
from tillhouse.functions.dates import utc
from tillhouse.ingest.generator import Shop
from tillhouse.ingest.records import select_valid_rows
from tillhouse.models import finance, operations, staging
from tillhouse.operators.joins import semi_join_with_pushdown
from tillhouse.quality.profiles import cardinality_profile, hot_keys
from tillhouse.reports.sales import realised_sales
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import written

pytestmark = pytest.mark.usefixtures("spread_out")

# AQE skew join thresholds, scaled down for test-sized data.
SKEW_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def hot_order(spark):
    """Return staged orders, order items and payments where one order ID accounts for a third of the rows."""
    generator = Shop(utc(2026, 1, 1), orders=30_000)
    tables = (
        generator.raw_orders(spark),
        generator.raw_order_items(spark),
        generator.raw_payments(spark),
    )
    skewed_id = expr("if(hash(order_id) % 3 = 0, 'hot', order_id)")
    orders_df, items_df, payments_df = (
        df.withColumn("order_id", skewed_id) for df in tables
    )
    return (
        staging.stg_orders(orders_df),
        staging.stg_order_items(items_df),
        staging.stg_payments(payments_df),
    )


def test_fct_orders_uses_skew_join_for_hot_key(spark, hot_order):
    with with_settings(spark, SKEW_SETTINGS):
        facts_df = finance.fct_orders(*hot_order)
        assert "skew=true" in get_executed_plan(
            facts_df.agg(F.max(xxhash64(*facts_df.columns)))
        )


def test_product_sales_uses_skew_join_without_fan_out(spark, hot_order):
    orders_df, items_df, _ = hot_order
    with with_settings(spark, SKEW_SETTINGS):
        assert "skew=true" in get_executed_plan(
            operations.product_sales(items_df, operations.header_counts(orders_df))
        )


def test_realised_sales_avoids_many_to_many_join_explosion(spark):
    """Joining without pre-aggregation would produce five billion rows."""
    orders_df = spark.range(10_000).selectExpr(
        "'hot' AS order_id", "'shipped' AS order_status", "id AS day"
    )
    item_exprs = (
        "'hot' AS order_id",
        "'toys' AS category",
        "1 AS quantity",
        "2BD AS line_total",
    )
    items_df = spark.range(500_000).selectExpr(*item_exprs)
    sales_df = realised_sales(orders_df, items_df, "day", "category")
    assert collect_sorted_rows(sales_df.groupBy("units", "sales").count()) == [
        (500_000, 1_000_000, 10_000)
    ]


def test_daily_revenue_prunes_unused_columns(spark, sample_dir):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            finance.fct_daily_revenue(finance.read_order_revenue(spark, sample_dir))
        )
    scanned_columns = sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )
    assert scanned_columns == [
        ["order_id", "amount", "payment_status"],
        ["order_id", "order_status", "order_timestamp"],
        ["order_id", "quantity", "unit_price"],
    ]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_semi_join_pushdown_skips_older_files(spark):
    history_df = written(
        spark.range(100_000, numPartitions=10).selectExpr(
            "format_string('%06d', id) AS key"
        )
    )
    batch_df = written(make_df(spark, "key string", [("095000",), ("099000",)]))
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = semi_join_with_pushdown(
            history_df, batch_df, "key", match_null=True
        )
        assert sorted(matched_df.collect()) == [("095000",), ("099000",)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 10_000


def test_select_valid_rows_pushes_down_filter_and_parses_json_once(spark, sample_dir):
    with with_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_executed_plan(
            select_valid_rows(
                read_input(spark, sample_dir, "load_records"), "raw_orders"
            )
        )
    assert "EqualTo(target_table,raw_orders)" in plan
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_data_generation_does_not_shuffle(spark):
    for df in Shop(utc(2026, 1, 1), orders=10).tables(spark).values():
        assert "Exchange" not in get_executed_plan(df)


@pytest.mark.parametrize(
    "profile", [cardinality_profile, lambda df: hot_keys(df, "key")]
)
def test_sketches_are_merged_in_two_stages(spark, profile):
    plan = get_executed_plan(
        profile(spark.range(1000, numPartitions=20).selectExpr("string(id % 7) AS key"))
    )
    final_exchange, first_exchange = re.findall(r"Exchange (.*)", plan)
    assert (
        first_exchange.startswith("hashpartitioning(_merge_group")
        and "_merge_group" not in final_exchange
    )
