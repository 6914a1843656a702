"""Streaming jobs over a data directory.

Each job processes the available files and returns the output table. Rerun with the same ``warehouse``,
it resumes from its checkpoint and reads only new files; without one it starts from scratch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.staging import read_staged
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.warehouse import LIVE, Warehouse
from tillhouse.streaming import marts, monitoring, payments, statuses
from tillhouse.streaming.runner import await_query

MONITORED_FEEDS = {"raw_orders": "order_timestamp", "raw_payments": "payment_timestamp"}


def stream_load_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate JSON payment records, quarantine the invalid ones and upsert the rest."""
    table, quarantine = _tables(
        spark, warehouse, "loaded_payments", "quarantined_payments"
    )
    return _await_and_read(
        payments.load_payments(
            stream_input(spark, data_dir, "load_records"), table, quarantine
        ),
        table,
    )


def stream_payment_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the payment feed and deduplicate redelivered rows."""
    (table,) = _tables(spark, warehouse, "distinct_payments")
    return _await_and_read(
        payments.deduplicate_payments(
            stream_input(spark, data_dir, "raw_payments"), table
        ),
        table,
    )


def stream_payment_failure_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute payment failure rates per method over one-hour sliding windows."""
    (table,) = _tables(spark, warehouse, "payment_failure_windows")
    return _await_and_read(
        payments.monitor_failure_rates(
            stream_input(spark, data_dir, "raw_payments"), table
        ),
        table,
    )


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match orders to their timely payments, keeping orders not paid within a day as unmatched rows."""
    table, history_table = _tables(
        spark, warehouse, "order_payment_matches", "order_payment_arrivals"
    )
    streams = (
        stream_input(spark, data_dir, name) for name in ("raw_orders", "raw_payments")
    )
    return _await_and_read(
        payments.match_payments(*streams, table, history_table), table
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute daily revenue from separate streams of orders, order items and payments."""
    table, ledger = _tables(spark, warehouse, "daily_revenue", "order_ledger")
    streams = (
        stream_input(spark, data_dir, name)
        for name in ("raw_orders", "raw_order_items", "raw_payments")
    )
    return _await_and_read(marts.maintain_daily_revenue(*streams, table, ledger), table)


def stream_customer_tiers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each customer's lifetime spend and tier from a stream of orders."""
    (table,) = _tables(spark, warehouse, "customer_tiers")
    static_dfs = read_staged(spark, data_dir, "order_items", "payments")
    return _await_and_read(
        marts.maintain_customer_tiers(
            stream_input(spark, data_dir, "raw_orders"), *static_dfs, table
        ),
        table,
    )


def stream_product_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each product's units, returns and sales from a stream of order items."""
    (table,) = _tables(spark, warehouse, "product_sales")
    (orders,) = read_staged(spark, data_dir, "orders")
    return _await_and_read(
        marts.maintain_product_sales(
            stream_input(spark, data_dir, "raw_order_items"), orders, table
        ),
        table,
    )


def stream_order_status_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count orders per day and status from the out-of-order change feed."""
    (table,) = _tables(spark, warehouse, "order_status_counts")
    return _await_and_read(
        statuses.count_order_statuses(
            stream_input(spark, data_dir, "order_updates"), table
        ),
        table,
    )


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect gaps of more than six hours in the order or payment feed."""
    (table,) = _tables(spark, warehouse, "feed_gaps")
    feeds = {
        name: stream_input(spark, data_dir, name).select(column)
        for name, column in MONITORED_FEEDS.items()
    }
    return _await_and_read(monitoring.monitor_feed_gaps(feeds, table), table)


def stream_lineage_edges(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a table of lineage edges from the stream of statement events."""
    (table,) = _tables(spark, warehouse, "lineage_edges")
    events = stream_input(spark, data_dir, "lineage_events")
    return _await_and_read(monitoring.capture_lineage(events, table), table).drop(
        "last_event_id"
    )


def _tables(
    spark: SparkSession, warehouse: Warehouse | None, *names: str
) -> list[MergedTable]:
    warehouse = warehouse or Warehouse.fresh(spark)
    return [warehouse.table(LIVE, name) for name in names]


def _await_and_read(
    queries: StreamingQuery | list[StreamingQuery], table: MergedTable
) -> DataFrame:
    for query in queries if isinstance(queries, list) else [queries]:
        await_query(query)
    return table.read()
