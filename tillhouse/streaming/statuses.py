"""Order counts per day and status, maintained incrementally from an out-of-order change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    expr,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.changes.orders import UPDATE_ORDER, stage_updates, winning_updates
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.files import Folder
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.scratch import written_briefly
from tillhouse.streaming.runner import chain_batch_transform, start

GROUP_COLUMNS = ["order_date", "order_status"]

_DAY_PARTITION_EXPR = "coalesce(string(order_date), 'undated') AS day"


def count_order_statuses(
    updates: DataFrame, table: MergedTable, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the order count and last update time per day and status.

    The state store holds each order's latest update from every micro-batch it appeared in, which gives
    its previous and current version. A changed order contributes -1 to its old group and +1 to its new one.

    A maximum timestamp can't be retracted by subtraction, so the deltas are also persisted, partitioned by
    order date. A partition is read only when the order with a group's last update time leaves that group.
    """
    upstream_query, latest_updates = chain_batch_transform(
        stage_updates(updates), winning_updates, table, every=every
    )
    version = struct(*UPDATE_ORDER, *GROUP_COLUMNS, "is_deleted")
    order_versions = latest_updates.select(
        "order_id", struct(current_timestamp().alias("at"), version.alias("version"))
    )
    histories = (
        order_versions.toDF("order_id", "arrival")
        .groupBy("order_id")
        .agg(collect_list("arrival").alias("seen"))
    )
    changes = histories.withColumn("now", current_timestamp()).selectExpr(
        "array_max(filter(seen, arrival -> arrival.at <> now).version) AS old",
        "array_max(seen.version) AS new",
    )
    deltas_dir = Folder(table.spark, f"{table.path}/moves")

    def write_batch(batch_df: DataFrame, stamp: str) -> None:
        with written_briefly(table.spark, _compute_status_deltas(batch_df)) as deltas:
            partitioned_writer = (
                deltas.selectExpr("*", _DAY_PARTITION_EXPR)
                .hint("rebalance", "day")
                .write.partitionBy("day")
            )
            deltas_dir.publish_rows_once(stamp.replace(" ", "-"), partitioned_writer)
            with written_briefly(
                table.spark, _compute_updated_counts(table, deltas)
            ) as updated_counts:
                resolved_counts = _resolve_last_update_times(
                    updated_counts.filter("order_count > 0"), deltas, deltas_dir
                )
                table.merge(
                    resolved_counts,
                    GROUP_COLUMNS,
                    removed=updated_counts.filter("order_count = 0"),
                    stamp=stamp,
                )

    return [upstream_query, start(changes, table, write_batch, "update", every)]


def _compute_status_deltas(changes: DataFrame) -> DataFrame:
    """Return the net change in order count (``orders``) per group and update time."""
    deltas = changes.filter("NOT old <=> new").selectExpr(
        "stack(2, old, -1, new, 1) AS (state, orders)"
    )
    return _sum_deltas(deltas.select("state.*", "orders").filter("NOT is_deleted"))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*GROUP_COLUMNS, "updated_at")
        .agg(F.sum("orders").alias("orders"))
        .filter("orders <> 0")
    )


def _compute_updated_counts(table: MergedTable, deltas: DataFrame) -> DataFrame:
    """Return each affected group's new count and last update time, and whether an order with that time left the group."""
    existing_dfs = (
        [
            table.rows_for(deltas, GROUP_COLUMNS).toDF(
                *GROUP_COLUMNS, "orders", "updated_at"
            )
        ]
        if table.exists()
        else []
    )
    max_retracted_time = F.max(when(col("orders") < 0, col("updated_at")))
    return (
        union_by_name([deltas, *existing_dfs])
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.sum("orders").alias("order_count"),
            F.max("updated_at").alias("last_updated_at"),
            (max_retracted_time == F.max("updated_at")).alias("is_doubtful"),
        )
    )


def _resolve_last_update_times(
    counts: DataFrame, deltas: DataFrame, deltas_dir: Folder
) -> DataFrame:
    """Recompute potentially stale last update times from the persisted deltas for their dates.

    Only distinct dates are collected to the driver, so the collected size is bounded by the date range.
    """
    days = [
        day
        for (day,) in counts.filter("is_doubtful")
        .selectExpr(_DAY_PARTITION_EXPR)
        .distinct()
        .collect()
    ]
    if days:
        reader = counts.sparkSession.read.schema(deltas.schema).option(
            "recursiveFileLookup", True
        )
        net_counts = _sum_deltas(
            reader.parquet(f"{deltas_dir.path}/batch-*/day={{{','.join(days)}}}")
        )
        recomputed_times = net_counts.groupBy(*GROUP_COLUMNS).agg(
            F.max("updated_at").alias("recounted")
        )
        last_updated_at = expr("if(is_doubtful, recounted, last_updated_at)")
        counts = lookup_join(
            counts, recomputed_times, GROUP_COLUMNS, match_null=True
        ).withColumn("last_updated_at", last_updated_at)
    return counts.select(*GROUP_COLUMNS, "order_count", "last_updated_at")
