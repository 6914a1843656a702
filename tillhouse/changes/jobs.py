"""Change data capture (CDC) jobs that read from a data directory.

Each job updates a table in the given warehouse, or in a new warehouse if none is given. If the table
doesn't exist yet, it is first initialized from the data directory.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.changes import marts, orders
from tillhouse.functions.dates import instant, utc
from tillhouse.models.finance import fct_daily_revenue, fct_orders, order_revenue
from tillhouse.models.staging import read_staged
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.build import read_table
from tillhouse.plans.project import TABLES
from tillhouse.plans.raw_layer import attach_raw_tables
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.warehouse import HISTORY, MARTS, RAW, Warehouse

LAST_BUILD_TIME = utc(2025, 12, 1)


def orders_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the order updates into the orders table and return its rows, each with its merge ``action``."""
    raw_orders, updates = read_inputs(spark, data_dir, "raw_orders", "order_updates")
    warehouse = warehouse or Warehouse.fresh(spark)
    orders_table = _initialize_table(warehouse, "raw_orders", raw_orders)
    latest = orders.merge_updates(
        orders_table, warehouse.table(HISTORY, orders.APPLIED_UPDATES_TABLE), updates
    )

    existing_ids = lookup_join(
        raw_orders.select("order_id"),
        latest.select("order_id"),
        "order_id",
        "left_semi",
    ).distinct()
    changes = latest.join(
        existing_ids.withColumn("action", lit("updated")), "order_id", "left"
    ).select(
        "order_id", coalesce("action", lit("inserted")).alias("action"), "updated_at"
    )
    return lookup_join(orders_table.read(), changes, "order_id").fillna(
        {"action": "unchanged"}
    )


def fct_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    last_build: datetime = LAST_BUILD_TIME,
) -> DataFrame:
    """Initialize the order facts as of ``last_build``, merge in later payments and order updates, and return the result.

    Merged changes are tracked in the warehouse, so later runs recompute only orders with new updates or payments.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    headers, items, payments = read_staged(
        spark, data_dir, "orders", "order_items", "payments"
    )
    is_new = coalesce(col("payment_timestamp") >= instant(last_build), lit(False))
    logs = [
        warehouse.table(HISTORY, name)
        for name in ("order_fact_updates", "order_fact_payments")
    ]
    tasks = (
        partial(
            _initialize_table,
            warehouse,
            "fct_orders",
            fct_orders(headers, items, payments.filter(~is_new)),
        ),
        partial(
            marts.log_updates, logs[0], read_input(spark, data_dir, "order_updates")
        ),
        partial(marts.log_payments, logs[1], payments.filter(is_new)),
    )
    facts = run_in_parallel(spark, tasks)[0]
    marts.refresh_order_facts(facts, *logs, items, payments)
    return facts.read()


def daily_revenue_restatement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize daily revenue, restate it for the order updates, and return the days that changed.

    Updates are tracked in the warehouse, so later runs recompute only orders with a newer update.
    If the mart or the raw tables were modified outside this job, the mart is rebuilt from the raw tables.
    """
    warehouse = attach_raw_tables(
        warehouse or Warehouse.fresh(spark), data_dir, ["fct_daily_revenue"]
    )
    mart = warehouse.table(MARTS, "fct_daily_revenue")
    log = warehouse.table(HISTORY, "daily_revenue_updates")
    marts.log_updates(log, read_input(spark, data_dir, "order_updates"))

    sources = [
        warehouse.table(RAW, name)
        for name in ("raw_orders", "raw_order_items", "raw_payments")
    ]
    fingerprint = f"restated from {[(table.locations(), table.size_bytes()) for table in sources]}"
    headers, items, payments = (
        read_table(warehouse, name) for name in TABLES["fct_orders"].inputs
    )
    published = mart.read() if mart.exists() else None
    if published is None or not (mart.current().stamp or "").startswith(fingerprint):
        rebuilt = fct_daily_revenue(order_revenue(headers, items, payments))
        mart.replace(rebuilt, TABLES["fct_daily_revenue"].notes, stamp=fingerprint)
    before = mart.read() if published is None else published
    marts.restate_daily_revenue(
        mart, log, sources[0].read(), items, payments, fingerprint
    )
    return marts.find_changed_days(before, mart.read())


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the status history of each updated order, with a validity interval per status (SCD Type 2)."""
    history = orders.build_status_history(read_input(spark, data_dir, "order_updates"))
    return (
        (warehouse or Warehouse.fresh(spark))
        .table(HISTORY, "order_status_history")
        .replace(history)
    )


def load_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted, changed or deleted between the first and last full exports."""
    return orders.diff_order_exports(read_input(spark, data_dir, "load_records"))


def _initialize_table(warehouse: Warehouse, name: str, rows: DataFrame) -> StoredTable:
    table = warehouse.table(TABLES[name].layer, name)
    if not table.exists():
        table.replace(rows, TABLES[name].notes)
    return table
