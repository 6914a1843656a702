"""Change data capture for orders: merge the change feed, build status history, and diff full exports.

An update is either a complete new version of an order header or a delete. Updates can arrive out of
order or be duplicated; the latest by ``updated_at`` takes precedence, with ``update_id`` breaking ties.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.ingest.records import select_valid_rows
from tillhouse.models import staging
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import get_latest_records
from tillhouse.operators.sequences import with_previous, with_running_totals
from tillhouse.operators.snapshots import compare_snapshots
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.schemas import RAW_COLUMNS
from tillhouse.sources.scratch import checkpointed, written

APPLIED_UPDATES_TABLE = "applied_order_updates"
UPDATE_ORDER = ("updated_at", "update_id")
ORDER_COLUMNS = tuple(RAW_COLUMNS["raw_orders"])


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, including deletes."""
    return get_latest_records(updates, ["order_id"], UPDATE_ORDER)


def get_upserted_orders(latest: DataFrame) -> DataFrame:
    """Return the raw order rows to upsert from the latest updates, excluding deletes."""
    return latest.filter(~col("is_deleted")).select(*ORDER_COLUMNS)


def apply_updates(raw_orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest updates to the raw orders. Each update replaces or deletes all rows for its order."""
    return lookup_join(
        raw_orders, latest.select("order_id"), "order_id", "left_anti"
    ).unionByName(get_upserted_orders(latest))


def merge_updates(
    orders: MergedTable, applied_updates: MergedTable, updates: DataFrame
) -> DataFrame:
    """Merge a batch of updates into the orders table and return the latest update for each order in the batch.

    ``applied_updates`` tracks the latest update per order, so a stale update in a later batch cannot
    overwrite it or undo a delete. The merge is idempotent and can be retried after a failure at any point.
    """
    latest = written(
        winning_updates(
            updates.unionByName(applied_updates.rows_for(updates, ["order_id"]))
        )
    )
    applied_updates.merge(latest, ["order_id"])
    orders.merge(
        get_upserted_orders(latest), ["order_id"], removed=latest.filter("is_deleted")
    )
    return latest


def stage_updates(updates: DataFrame) -> DataFrame:
    """Apply the ``stg_orders`` transformations to the header columns of each update."""
    return updates.selectExpr(
        *staging.select_list("stg_orders"), "is_deleted", *UPDATE_ORDER
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses and deletes. Each version is valid until the next one starts."""
    state_cols = ["order_status", "is_deleted"]
    states = (
        stage_updates(updates)
        .withColumn("order_status", when(~col("is_deleted"), col("order_status")))
        .select("order_id", *UPDATE_ORDER, *state_cols)
        .distinct()
    )
    is_change = ~col("previous").eqNullSafe(struct(*state_cols))
    changes = (
        with_previous(states, ["order_id"], UPDATE_ORDER, state_cols)
        .filter(is_change)
        .drop("previous")
    )
    numbered = with_running_totals(
        changes, ["order_id"], UPDATE_ORDER, {"version": lit(1)}
    )
    versions = checkpointed(
        numbered.selectExpr(
            "order_id", "CAST(version AS int)", *state_cols, "updated_at AS valid_from"
        )
    )
    end_times = versions.filter("version > 1").selectExpr(
        "order_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["order_id", "version"], "left").withColumn(
        "is_current", col("valid_to").isNull()
    )


def diff_order_exports(records: DataFrame) -> DataFrame:
    """Return the orders inserted, changed or deleted between the first and last full exports.

    Invalid records are ignored, and each export is deduplicated to the last record per order.
    """
    exports = records.filter(col("target_table") == "raw_orders")
    first_load_id, last_load_id = exports.agg(
        F.min("load_id"), F.max("load_id")
    ).first()

    def get_snapshot(load_id: int | None) -> DataFrame:
        orders = select_valid_rows(
            exports.filter(col("load_id") == lit(load_id)), "raw_orders", "record_id"
        )
        return get_latest_records(
            orders.selectExpr(*staging.select_list("stg_orders"), "record_id"),
            ["order_id"],
            ["record_id"],
        )

    column_aliases = {
        "customer_id": "customer_id",
        "order_status": "status",
        "order_timestamp": "timestamp",
    }
    sides = ("old", "new")
    value_cols = (
        col(side)[column].alias(f"{side}_{alias}")
        for column, alias in column_aliases.items()
        for side in sides
    )
    action = col("action")
    return (
        compare_snapshots(
            get_snapshot(first_load_id),
            get_snapshot(last_load_id),
            "order_id",
            list(column_aliases),
        )
        .filter(action != "unchanged")
        .select(
            "order_id",
            when(action == "updated", "changed").otherwise(action).alias("change"),
            *value_cols,
        )
    )
