"""Compare sketch-based approximations with exact counts."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from tests.support import make_df, collect_sorted_rows, run_duckdb_sql
from tillhouse.crosscheck import build_duckdb_sql
from tillhouse.functions.dates import utc
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.quality import jobs as quality_jobs
from tillhouse.quality.profiles import hot_keys
from tillhouse.reports import finance
from tillhouse.reports import jobs as report_jobs


@pytest.fixture(params=["untidy_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_non_null_values(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].drop_null().to_pylist()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark, data_dir):
    profile = collect_sorted_rows(
        quality_jobs.approx_column_cardinality(spark, data_dir)
    )
    assert len(profile) == 27
    for table, column, non_null_count, estimate in profile:
        values = read_non_null_values(data_dir, table, column)
        assert (
            non_null_count == len(values)
            and estimate <= non_null_count
            and estimate == approx_count(len(set(values)))
        )


def test_distinct_estimate_ignores_order_duplicates_and_partitioning(spark):
    ids_df = spark.range(50_000, numPartitions=1)
    variants = (
        ids_df,
        ids_df.orderBy(desc("id")).coalesce(1),
        ids_df.union(ids_df).repartition(40),
    )
    (estimate,) = {
        df.agg(distinct_estimate(distinct_sketch(col("id")))).first()[0]
        for df in variants
    }
    assert estimate == approx_count(50_000)


def test_hot_keys(spark, data_dir):
    report = collect_sorted_rows(quality_jobs.approx_hot_keys(spark, data_dir))
    for table, column, _ in quality_jobs.FOREIGN_KEYS:
        counts = Counter(read_non_null_values(data_dir, table, column))
        reported = {row[2]: row[3:] for row in report if row[:2] == (table, column)}
        assert {
            key for key, count in counts.items() if count >= 0.005 * counts.total()
        } <= reported.keys()
        for key, (estimate, row_count) in reported.items():
            assert row_count == counts.total() and counts[key] >= 0.0025 * row_count
            assert abs(estimate - counts[key]) <= 0.001 * row_count


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(400_000).selectExpr(
        "if(id % 200 < 3, -1 - id % 200, id) AS key"
    )
    actual = collect_sorted_rows(hot_keys(keys_df, "key"))
    assert [key for key, _, _ in actual] == [-3, -2, -1]
    assert all(abs(estimate - 2000) <= 400 for _, estimate, _ in actual)


def test_active_buyers(spark, data_dir):
    buyers_by_day = defaultdict(list)
    for _, customer_id, _, _, day in collect_sorted_rows(
        run_duckdb_sql(data_dir, build_duckdb_sql("stg_orders"))
    ):
        if customer_id is not None and day is not None:
            buyers_by_day[day].append(customer_id)
    report = collect_sorted_rows(report_jobs.approx_active_buyers(spark, data_dir))
    assert [row[0] for row in report] == sorted(buyers_by_day)
    for day, order_count, daily_count, trailing_count in report:
        trailing_buyers = {
            buyer
            for lag in range(30)
            for buyer in buyers_by_day.get(day - timedelta(days=lag), [])
        }
        assert (order_count, daily_count, trailing_count) == (
            len(buyers_by_day[day]),
            approx_count(len(set(buyers_by_day[day]))),
            approx_count(len(trailing_buyers)),
        )


def test_quantiles_preserve_decimal_precision(spark):
    net_revenue = Decimal("123456789012.123456789")
    placed_at = utc(2025, 1, 1)
    schema = "order_status string, order_timestamp timestamp, order_date date, net_order_revenue decimal(38,9)"
    orders_df = make_df(
        spark, schema, [("shipped", placed_at, placed_at.date(), net_revenue)]
    )
    assert collect_sorted_rows(finance.order_value_quantiles(orders_df)) == [
        ("2025-01", 1, net_revenue, net_revenue, net_revenue)
    ]
