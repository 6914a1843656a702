"""Test that streaming jobs match batch results regardless of how input arrives or where a job is interrupted."""

import itertools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_arrow_table,
    assert_same_table,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tillhouse.cli import find_jobs
from tillhouse.crosscheck import build_duckdb_sql
from tillhouse.functions.dates import utc
from tillhouse.sources.files import Folder
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.schemas import COLUMNS, get_schema
from tillhouse.sources.tables import StoredTable
from tillhouse.streaming import jobs, monitoring

STREAMED_TABLES = {
    "stream_load_payments": ["load_records"],
    "stream_payment_dedup": ["raw_payments"],
    "stream_payment_failure_windows": ["raw_payments"],
    "stream_order_payment_match": ["raw_orders", "raw_payments"],
    "stream_daily_revenue": ["raw_orders", "raw_order_items", "raw_payments"],
    "stream_customer_tiers": ["raw_orders"],
    "stream_product_sales": ["raw_order_items"],
    "stream_order_status_counts": ["order_updates"],
    "stream_feed_gaps": ["raw_orders", "raw_payments"],
    "stream_lineage_edges": ["lineage_events"],
}
BATCH_COUNT = 3


def write_source_batch(
    source_dir: str, feed_dir: Path, streamed_tables: list[str], batch_index: int
) -> None:
    """Write one batch of each streamed table, whose rows are in random order.

    Static tables are written in full with the first batch.
    """
    for name in COLUMNS:
        arrow_table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in streamed_tables:
            arrow_table = arrow_table.take(
                list(range(batch_index, arrow_table.num_rows, BATCH_COUNT))
            )
        elif batch_index > 0:
            continue
        table_dir = feed_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table, table_dir / f"delivery-{batch_index}.parquet")


def append_source_file(feed_dir: Path, table: str, *rows: tuple) -> None:
    table_dir = feed_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(get_schema(table), rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def fail_after_next_commit(patch: pytest.MonkeyPatch) -> None:
    """Inject a failure after one table commits the micro-batch, before other tables or Spark's commit log do."""
    original_commit = StoredTable._commit

    def commit_then_fail(table, version):
        original_commit(table, version)
        raise InterruptedError("stopped for the test")

    patch.setattr(StoredTable, "_commit", commit_then_fail)


def test_batch_published_before_failure_is_counted_exactly_once(
    spark, warehouse, untidy_dir, monkeypatch
):
    original_publish = Folder.publish_rows_once

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Folder, "publish_rows_once", publish_then_fail)
        jobs.stream_lineage_edges(spark, untidy_dir, warehouse)
    edges_df = jobs.stream_lineage_edges(spark, untidy_dir, warehouse)
    assert_same_table(
        edges_df, run_duckdb_sql(untidy_dir, build_duckdb_sql("stream_lineage_edges"))
    )


def test_order_payment_match_includes_both_window_bounds_across_batches(
    spark, warehouse, tmp_path
):
    def process_payment(payment_id: str, paid_at: datetime) -> list[tuple]:
        append_source_file(
            tmp_path,
            "raw_payments",
            (payment_id, "o", "card", None, "success", paid_at),
        )
        matches_df = jobs.stream_order_payment_match(spark, str(tmp_path), warehouse)
        return collect_sorted_rows(matches_df.select("order_timestamp", "payment_id"))

    old_placed_at = utc(2024, 1, 1)
    placed_at = utc(2025, 1, 1, 2)
    append_source_file(
        tmp_path,
        "raw_orders",
        ("o", "c", "shipped", old_placed_at),
        ("o", "c", "shipped", placed_at),
    )
    assert process_payment("too_late", utc(2025, 1, 2, 2, 0, 0, 1)) == [
        (old_placed_at, None),
        (placed_at, None),
    ]
    assert process_payment("first", utc(2025, 1, 1)) == [
        (old_placed_at, None),
        (placed_at, "first"),
    ]
    assert process_payment("last", utc(2025, 1, 2, 2)) == [
        (old_placed_at, None),
        (placed_at, "first"),
        (placed_at, "last"),
    ]


def test_running_stream_splits_and_closes_gaps_on_late_data(spark, warehouse, tmp_path):
    source_dir = tmp_path / "raw_orders.parquet"
    table = warehouse.table("live", "gaps")
    source_dir.mkdir()
    stream_df = stream_input(spark, str(tmp_path), "raw_orders").select(
        "order_timestamp"
    )
    query = monitoring.monitor_feed_gaps(
        {"orders": stream_df}, table, every="100 milliseconds"
    )
    file_counter = itertools.count()

    def process_orders(*hours: int) -> list[tuple[int, int]]:
        arrow_table = make_arrow_table(
            get_schema("raw_orders"),
            [{"order_timestamp": utc(2025, 1, 1, hour)} for hour in hours],
        )
        pq.write_table(arrow_table, source_dir / "_arriving")
        (source_dir / "_arriving").rename(source_dir / f"{next(file_counter)}.parquet")
        query.processAllAvailable()
        return [
            (start.hour, end.hour)
            for _, start, end, _ in collect_sorted_rows(table.read())
        ]

    try:
        assert process_orders(0, 20) == [(0, 20)]
        assert process_orders(12) == [(0, 12), (12, 20)]
        assert process_orders(6, 14) == []
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


ROW_FACTORIES = {
    "raw_orders": lambda n, batch: (f"o{n}", f"c{n}", "shipped", utc(2025, 1, 1)),
    "raw_order_items": lambda n, batch: (f"i{n}", "o0", f"p{n}", 1, Decimal(1)),
    "order_updates": lambda n, batch: (
        n,
        f"o{n}",
        "c",
        "shipped",
        utc(2025, 1, 1),
        False,
        utc(2026, 1, batch),
    ),
    "lineage_events": lambda n, batch: (
        10_000 * batch + n,
        None,
        utc(2026, 1, batch),
        f"t{n}",
        [f"s{n}"],
    ),
}


@pytest.mark.parametrize(
    "name", ["customer_tiers", "product_sales", "order_status_counts", "lineage_edges"]
)
def test_stored_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, warehouse, tmp_path, monkeypatch, name
):
    (source_table,), feed_dir, input_files = (
        STREAMED_TABLES[f"stream_{name}"],
        tmp_path / "feed",
        [],
    )
    for table in ("raw_order_items", "raw_payments"):
        append_source_file(feed_dir, table)
    append_source_file(feed_dir, "raw_orders", ROW_FACTORIES["raw_orders"](0, 1))
    original_init = DataFrameWriter.__init__

    def record_input_files(writer, df):
        input_files.extend(
            file.removeprefix("file://")
            for file in df.inputFiles()
            if "/ecommerce_live/" in file
        )
        original_init(writer, df)

    def measure_stored_rows_read(batch: int, row_ids: range) -> int:
        append_source_file(
            feed_dir,
            source_table,
            *(ROW_FACTORIES[source_table](n, batch) for n in row_ids),
        )
        input_files.clear()
        find_jobs()[f"stream_{name}"](spark, str(feed_dir), warehouse)
        return sum(pq.read_metadata(file).num_rows for file in input_files)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_input_files)
    measure_stored_rows_read(1, range(100))
    baseline = measure_stored_rows_read(2, range(0, 100, 11))
    measure_stored_rows_read(3, range(100, 1000))
    assert measure_stored_rows_read(4, range(0, 100, 11)) <= baseline + 10 < 100


def test_status_counts_recompute_max_timestamp_when_latest_order_is_removed(
    spark, warehouse, tmp_path
):
    def process_updates(*updates: tuple[str, str | None, int]) -> list[tuple]:
        rows = [
            (day, id_, "c", status, utc(2025, 1, 1), status is None, utc(2026, 1, day))
            for id_, status, day in updates
        ]
        append_source_file(tmp_path, "order_updates", *rows)
        counts = collect_sorted_rows(
            jobs.stream_order_status_counts(spark, str(tmp_path), warehouse)
        )
        return [
            (status, count, updated_at.day)
            for day, status, count, updated_at in counts
            if day == date(2025, 1, 1)
        ]

    assert process_updates(
        ("a", "shipped", 2), ("b", "shipped", 5), ("c", "shipped", 5)
    ) == [("shipped", 3, 5)]
    assert process_updates(("b", "returned", 6), ("a", "pending", 1)) == [
        ("returned", 1, 6),
        ("shipped", 2, 5),
    ]
    assert process_updates(("b", None, 7), ("c", None, 7)) == [("shipped", 1, 2)]


def test_payment_stream_parses_scientific_notation_and_iso_8601_variants(
    spark, warehouse, tmp_path
):
    fields = '"order_id": "o", "payment_method": "card", "payment_status": "success", "amount": 1.234567890123456789E9'
    timestamps = {
        "20250101T000000Z": utc(2025, 1, 1),
        "2025-01-01T00:00:00,5Z": utc(2025, 1, 1, 0, 0, 0, 500_000),
    }
    payloads = [
        f'{{"payment_id": "{ts}", {fields}, "payment_timestamp": "{ts}"}}'
        for ts in timestamps
    ]
    append_source_file(
        tmp_path,
        "load_records",
        *((n, 1, "raw_payments", None, payload) for n, payload in enumerate(payloads)),
    )
    loaded_df = jobs.stream_load_payments(spark, str(tmp_path), warehouse).select(
        "payment_timestamp", "amount"
    )
    assert collect_sorted_rows(loaded_df) == [
        (ts, Decimal("1234567890.123456789")) for ts in timestamps.values()
    ]
