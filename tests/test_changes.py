"""Tests that merges and incremental builds are idempotent and match a full rebuild."""

import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import small_shop
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_duckdb_sql,
    write_tables,
)
from tillhouse.changes import jobs, marts, orders
from tillhouse.crosscheck import build_duckdb_sql
from tillhouse.functions.dates import utc
from tillhouse.models.finance import fct_daily_revenue, fct_orders
from tillhouse.models.staging import read_staged, stg_orders
from tillhouse.sources.inputs import read_inputs


@pytest.mark.parametrize("job", [jobs.orders_upsert, jobs.fct_orders_incremental])
def test_applying_changes_is_idempotent(spark, warehouse, untidy_dir, job):
    job(spark, untidy_dir, warehouse)
    assert_same_table(
        job(spark, untidy_dir, warehouse),
        run_duckdb_sql(untidy_dir, build_duckdb_sql(job.__name__)),
    )


def test_merge_handles_out_of_order_batches(spark, warehouse, untidy_dir):
    raw_orders_df, updates_df = read_inputs(
        spark, untidy_dir, "raw_orders", "order_updates"
    )
    orders_table = warehouse.table("raw", "raw_orders")
    applied_table = warehouse.table("history", "applied")
    orders_table.replace(raw_orders_df)
    for batch_id in (2, 0, 1, 2):
        orders.merge_updates(
            orders_table,
            applied_table,
            updates_df.filter(f"update_id % 3 = {batch_id}"),
        )
    assert_same_table(
        orders_table.read(),
        run_duckdb_sql(untidy_dir, build_duckdb_sql("orders_upsert")).select(
            raw_orders_df.columns
        ),
    )


def test_incremental_build_writes_only_affected_orders(spark, warehouse, tmp_path):
    late_refund = ("Y7", "O1", "card", Decimal(20), "refunded", utc(2025, 12, 1))
    tables = {
        **small_shop.TABLES,
        "raw_payments": [*small_shop.TABLES["raw_payments"], late_refund],
        "order_updates": [
            (1, "O9", "C4", "Shipped", utc(2024, 3, 4), False, utc(2026, 1, 1)),
            (2, "O7", None, None, None, True, utc(2026, 1, 1)),
        ],
    }
    facts_df = jobs.fct_orders_incremental(
        spark, write_tables(tmp_path / "data", tables), warehouse
    )
    net_revenue = dict(
        collect_sorted_rows(facts_df.select("order_id", "net_order_revenue"))
    )
    assert (net_revenue["O1"], net_revenue["O9"], "O7" in net_revenue) == (
        480,
        900,
        False,
    )
    _, increment_path = warehouse.table("marts", "fct_orders").locations()
    assert collect_sorted_rows(
        spark.read.parquet(increment_path).select("order_id")
    ) == [("O1",), ("O7",), ("O9",)]


def test_restated_revenue_matches_full_rebuild(spark, warehouse, untidy_dir):
    raw_orders_df, updates_df = read_inputs(
        spark, untidy_dir, "raw_orders", "order_updates"
    )
    orders_df = stg_orders(
        orders.apply_updates(raw_orders_df, orders.winning_updates(updates_df))
    )
    rebuilt_df = fct_daily_revenue(
        fct_orders(
            orders_df, *read_staged(spark, untidy_dir, "order_items", "payments")
        )
    )

    assert not jobs.daily_revenue_restatement(spark, untidy_dir, warehouse).isEmpty()
    assert jobs.daily_revenue_restatement(spark, untidy_dir, warehouse).isEmpty()
    assert collect_sorted_rows(
        spark.table("ecommerce_marts.fct_daily_revenue")
    ) == collect_sorted_rows(rebuilt_df)


def test_restatement_removes_dates_with_no_remaining_orders(spark, warehouse, tmp_path):
    tables = {
        "raw_orders": [("O1", "C1", "completed", utc(2024, 3, 1))],
        "order_updates": [(1, "O1", "C1", "completed", None, False, utc(2026, 1, 1))],
    }
    jobs.daily_revenue_restatement(
        spark, write_tables(tmp_path / "data", tables), warehouse
    )
    assert collect_sorted_rows(
        warehouse.read("marts", "fct_daily_revenue").select(
            "order_date", "total_orders"
        )
    ) == [(None, 1)]


def test_handles_out_of_order_replayed_and_interrupted_batches(
    spark, warehouse, untidy_dir, tmp_path, monkeypatch
):
    updates = pq.read_table(f"{untidy_dir}/order_updates.parquet").sort_by("updated_at")
    batch_size = -(-updates.num_rows // 3)
    for batch_id in range(3):
        batch_dir = shutil.copytree(untidy_dir, tmp_path / str(batch_id))
        pq.write_table(
            updates.slice(batch_id * batch_size, batch_size),
            batch_dir / "order_updates.parquet",
        )

    def raise_interrupted(*args):
        raise InterruptedError

    for job in (jobs.fct_orders_incremental, jobs.daily_revenue_restatement):
        job(spark, str(tmp_path / "1"), warehouse)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(marts, "_pending", raise_interrupted)
            job(spark, str(tmp_path / "2"), warehouse)
        for batch_id in "01":
            job(spark, str(tmp_path / batch_id), warehouse)

    facts_df = warehouse.read("marts", "fct_orders")
    assert_same_table(
        facts_df, run_duckdb_sql(untidy_dir, build_duckdb_sql("fct_orders_incremental"))
    )
    assert collect_sorted_rows(
        warehouse.read("marts", "fct_daily_revenue")
    ) == collect_sorted_rows(fct_daily_revenue(facts_df))


def test_subsequent_batch_recomputes_only_newly_affected_orders(
    spark, warehouse, tmp_path, monkeypatch
):
    recomputed = set()

    def make_spy(compute):
        return lambda orders_df, *args: recomputed.update(
            collect_sorted_rows(orders_df[["order_id"]])
        ) or compute(orders_df, *args)

    monkeypatch.setattr(marts, "fct_orders", make_spy(marts.fct_orders))
    monkeypatch.setattr(marts, "order_revenue", make_spy(marts.order_revenue))
    updates = [
        (1, "O1", "C1", "returned", utc(2024, 3, 1), False, utc(2026, 1, 5)),
        (2, "O1", "C1", "shipped", utc(2024, 3, 1), False, utc(2026, 1, 2)),
        (3, "O2", "C1", "shipped", utc(2024, 3, 1), False, utc(2026, 1, 2)),
    ]
    payments = [
        (f"Y{n}", f"O{n}", "card", Decimal(1), "success", utc(2025, 12, 20 - n))
        for n in (3, 4)
    ]

    def run_and_get_recomputed_ids(job, tables: dict) -> list[str]:
        recomputed.clear()
        job(
            spark,
            write_tables(tmp_path / "data", {**small_shop.TABLES, **tables}),
            warehouse,
        )
        return sorted(order_id for (order_id,) in recomputed)

    first_batch = {"order_updates": updates[:1], "raw_payments": payments[:1]}
    second_batch = {"order_updates": updates, "raw_payments": payments}
    assert run_and_get_recomputed_ids(jobs.fct_orders_incremental, first_batch) == [
        "O1",
        "O3",
    ]
    assert run_and_get_recomputed_ids(jobs.fct_orders_incremental, second_batch) == [
        "O2",
        "O4",
    ]
    assert run_and_get_recomputed_ids(
        jobs.daily_revenue_restatement, {"order_updates": updates[:1]}
    ) == ["O1"]
    assert run_and_get_recomputed_ids(
        jobs.daily_revenue_restatement, {"order_updates": updates}
    ) == ["O2"]
