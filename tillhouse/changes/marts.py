"""Incrementally refresh the finance marts, one batch of changes at a time.

New changes in a batch are first appended to a log under the next step number. The mart then applies
all steps after the checkpoint recorded in its stamp. Batches can therefore arrive out of order or be
replayed, and a run interrupted between the two writes is completed by the next run, regardless of its input.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.changes.orders import (
    UPDATE_ORDER,
    apply_updates,
    get_upserted_orders,
    winning_updates,
)
from tillhouse.functions.money import average, subtract_totals, total
from tillhouse.models.finance import (
    HEADER_COLUMNS,
    fct_daily_revenue,
    fct_orders,
    order_revenue,
    filter_refunds,
)
from tillhouse.models.staging import stg_orders
from tillhouse.operators.joins import semi_join_with_pushdown, anti_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.scratch import written
from tillhouse.sources.tables import StoredTable


def log_updates(log: MergedTable, updates: DataFrame) -> None:
    """Log each order's latest update if it is newer than any already logged for that order."""
    logged = log.rows_for(updates, ["order_id"]).drop("step")
    latest = winning_updates(updates.unionByName(logged))
    _append_step(
        log, anti_join(latest, logged, ["order_id", *UPDATE_ORDER], match_null=True)
    )


def log_payments(log: MergedTable, payments: DataFrame) -> None:
    """Log orders that have a new payment row or a new duplicate of one, regardless of the payment timestamp."""
    counts = (
        payments.dropna(subset="order_id")
        .groupBy("order_id", xxhash64(*payments.columns).alias("digest"))
        .count()
    )
    _append_step(
        log, anti_join(counts, log.rows_for(counts, ["order_id"]), counts.columns)
    )


def refresh_order_facts(
    facts: MergedTable,
    update_log: MergedTable,
    payment_log: MergedTable,
    items: DataFrame,
    payments: DataFrame,
) -> None:
    """Recompute and merge the facts for orders affected by pending log steps.

    ``items`` and ``payments`` are the full staging tables, including new payments. If the fact table
    was rebuilt since the last refresh, both logs are replayed from the start.
    """
    latest = written(winning_updates(_pending(update_log, facts)))
    payment_only_ids = written(
        anti_join(
            _pending(payment_log, facts).select("order_id").distinct(),
            latest,
            "order_id",
        )
    )
    unchanged_headers = semi_join_with_pushdown(
        facts.read(), payment_only_ids, "order_id"
    ).select(*HEADER_COLUMNS)
    headers = written(
        unchanged_headers.unionByName(stg_orders(get_upserted_orders(latest)))
    )
    refreshed = fct_orders(
        headers,
        *(semi_join_with_pushdown(df, headers, "order_id") for df in (items, payments)),
    )
    facts.merge(
        refreshed,
        ["order_id"],
        latest.filter("is_deleted"),
        _format_checkpoint(update_log, payment_log),
    )


def restate_daily_revenue(
    mart: StoredTable,
    log: MergedTable,
    raw_orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    fingerprint: str,
) -> None:
    """Apply the revenue deltas from pending log steps to the daily revenue mart.

    Revenue is recomputed only for the updated orders, before and after the update. ``mart`` must have been
    built from ``raw_orders``, ``items`` and ``payments``, which ``fingerprint`` identifies in its stamp.
    Days with no remaining orders are removed.
    """
    latest = written(winning_updates(_pending(log, mart)))
    applied = winning_updates(
        log.rows_for(latest, ["order_id"]).filter(
            col("step") <= _get_last_applied_step(log, mart)
        )
    )
    old = written(
        apply_updates(semi_join_with_pushdown(raw_orders, latest, "order_id"), applied)
    )
    new = get_upserted_orders(latest)
    items_and_refunds = [
        written(semi_join_with_pushdown(df, latest, "order_id"))
        for df in (items, filter_refunds(payments))
    ]
    before, after = (
        fct_daily_revenue(order_revenue(stg_orders(headers), *items_and_refunds))
        for headers in (old, new)
    )
    mart.replace(
        _apply_revenue_deltas(mart.read(), before, after),
        stamp=f"{fingerprint}; {_format_checkpoint(log)}",
    )


def find_changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days whose order count or net revenue differs between two versions of daily revenue."""
    versions = union_by_name(
        df.selectExpr(
            "order_date",
            f"total_orders AS orders_{suffix}",
            f"total_net_revenue AS net_{suffix}",
        )
        for suffix, df in (("before", before), ("after", after))
    )
    return (
        versions.groupBy("order_date")
        .agg(
            *(
                total(name).alias(name)
                for name in ("orders_before", "orders_after", "net_before", "net_after")
            )
        )
        .filter("orders_before <> orders_after OR net_before <> net_after")
        .withColumn("net_change", subtract_totals(col("net_after"), col("net_before")))
    )


def _apply_revenue_deltas(
    daily_revenue: DataFrame, retractions: DataFrame, additions: DataFrame
) -> DataFrame:
    """Return daily revenue with ``retractions`` subtracted from and ``additions`` added to each day's measures."""
    is_retraction = col("is_lost").isNotNull()

    def net_total(name: str, data_type: str) -> Column:
        added = total(name, where=~is_retraction)
        removed = total(name, where=is_retraction)
        return (
            added - removed
            if data_type == "bigint"
            else subtract_totals(added, removed)
        ).alias(name)

    measures = daily_revenue.drop("order_date", "average_order_value").dtypes
    combined = union_by_name(
        [daily_revenue, additions, retractions.withColumn("is_lost", lit(True))]
    )
    totals = (
        combined.groupBy("order_date")
        .agg(*(net_total(*measure) for measure in measures))
        .filter("total_orders > 0")
    )
    return totals.withColumn(
        "average_order_value",
        average(col("total_net_revenue"), col("completed_orders")),
    )


def _append_step(log: MergedTable, df: DataFrame) -> None:
    log.append(
        df.withColumn("step", lit(log.current().number + 1 if log.exists() else 1))
    )


def _pending(log: MergedTable, mart: StoredTable) -> DataFrame:
    return log.read().filter(col("step") > _get_last_applied_step(log, mart))


def _format_checkpoint(*logs: MergedTable) -> str:
    return "; ".join(
        f"{_checkpoint_prefix(log)} {log.current().number}" for log in logs
    )


def _get_last_applied_step(log: MergedTable, mart: StoredTable) -> int:
    match = re.search(rf"\b{_checkpoint_prefix(log)} (\d+)", mart.current().stamp or "")
    return int(match[1]) if match else 0


def _checkpoint_prefix(log: MergedTable) -> str:
    return f"{log.name.partition('.')[2]} up to step"
