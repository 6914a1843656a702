"""Payment streams: ingestion, deduplication, failure rate monitoring and order matching."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROSECOND, microseconds_between, time_bucket
from tillhouse.ingest.records import bad_records, parse_records
from tillhouse.models.staging import is_realised, stg_orders, stg_payments
from tillhouse.operators.joins import anti_join
from tillhouse.operators.rows import get_latest_records, union_by_name
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.schemas import RAW_COLUMNS
from tillhouse.sources.scratch import written_briefly
from tillhouse.streaming.runner import deduplicate_stream, with_staged_batch, start

# How long before or after its order a payment can occur and still count as timely.
MAX_PAYMENT_LEAD = timedelta(hours=2)
MAX_PAYMENT_LAG = timedelta(hours=24)


def load_payments(
    records: DataFrame,
    table: MergedTable,
    quarantine: MergedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each payment's latest valid export record into ``table``; append invalid records to ``quarantine`` once."""
    key_columns = ["payment_id"]
    order_by = ["load_id", "record_id"]

    def write_batch(batch_df: DataFrame, stamp: str) -> None:
        if not quarantine.has_stamp(stamp):
            quarantine.append(bad_records(batch_df), stamp)
        valid_df = batch_df.filter(col("reason").isNull()).select(
            *RAW_COLUMNS["raw_payments"], *order_by
        )
        table.merge(
            get_latest_records(
                valid_df.unionByName(table.rows_for(valid_df, key_columns)),
                key_columns,
                order_by,
            ),
            key_columns,
            stamp=stamp,
        )

    parsed_df = parse_records(
        records.filter(col("target_table") == "raw_payments"), ["raw_payments"]
    )
    pruned_df = parsed_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
    return start(
        pruned_df, table, with_staged_batch(table.spark, write_batch), every=every
    )


def deduplicate_payments(
    raw_payments: DataFrame, table: MergedTable, every: str | None = None
) -> StreamingQuery:
    """Append each distinct cleaned payment row once, however late its duplicates arrive."""
    return start(
        deduplicate_stream(stg_payments(raw_payments)),
        table,
        table.append,
        "update",
        every,
    )


def monitor_failure_rates(
    raw_payments: DataFrame, table: MergedTable, every: str | None = None
) -> StreamingQuery:
    """Maintain the failure rate per payment method over one-hour windows that slide every 30 minutes.

    Only windows with a failed attempt are written. Failure counts never decrease, so late rows can
    add or update windows but never retract one.
    """
    status = col("payment_status")
    failure_rates = (
        stg_payments(raw_payments)
        .filter(status.isin("success", "failed"))
        .groupBy(window("payment_timestamp", "1 hour", "30 minutes"), "payment_method")
        .agg(
            count("*").alias("attempts"),
            count_if(status == "failed").alias("failed_attempts"),
        )
        .filter(col("failed_attempts") > 0)
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "failed_attempts / attempts AS failure_rate",
        )
    )

    def write_batch(updated_windows: DataFrame, stamp: str) -> None:
        table.merge(updated_windows, ["window_start", "payment_method"], stamp=stamp)

    return start(failure_rates, table, write_batch, "update", every)


def match_payments(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    table: MergedTable,
    history_table: MergedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a left join of realised order rows to their timely successful payments.

    A stream-stream outer join would need a watermark and would delay the most recent unpaid orders.
    Instead, both sides are stored in ``history_table`` and each micro-batch recomputes the matches for
    the affected orders, which also retracts an unmatched row when its payment arrives.
    """
    orders = (
        stg_orders(raw_orders)
        .filter(is_realised())
        .select("order_id", "order_timestamp")
        .dropna()
    )
    payments = (
        stg_payments(raw_payments)
        .filter(col("payment_status") == "success")
        .selectExpr(
            "order_id", "payment_id", "payment_timestamp", "payment_amount AS amount"
        )
        .dropna(subset=["order_id", "payment_timestamp"])
    )

    def write_batch(batch_df: DataFrame, stamp: str) -> None:
        if not table.has_stamp(stamp):
            headers, candidate_payments = _get_match_candidates(batch_df, history_table)
            with written_briefly(
                table.spark, _join_timely_payments(headers, candidate_payments)
            ) as matches:
                table.merge(
                    union_by_name(
                        [matches, anti_join(headers, matches, headers.columns)]
                    ),
                    headers.columns,
                    stamp=stamp,
                )
        history_table.append(batch_df, stamp)

    return start(
        union_by_name([orders, payments]),
        history_table,
        with_staged_batch(table.spark, write_batch),
        every=every,
    )


def _get_match_candidates(
    batch_df: DataFrame, history_table: MergedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the order headers whose matches a micro-batch can change, and their candidate payments.

    Both are at most about a day older than the batch's earliest row, so older ``history_table`` files are skipped.
    """
    earliest_micros = batch_df.select(
        F.min(unix_micros(coalesce("order_timestamp", "payment_timestamp")))
    ).first()[0]
    combined_df = batch_df.unionByName(history_table.rows_for(batch_df, ["order_id"]))

    def filter_by_lookback(column: str, lookback: timedelta) -> DataFrame:
        return combined_df.filter(
            col(column)
            >= timestamp_micros(
                lit(earliest_micros).cast("long") - lookback // MICROSECOND
            )
        )

    headers = filter_by_lookback("order_timestamp", MAX_PAYMENT_LAG).select(
        "order_id", "order_timestamp"
    )
    return headers, filter_by_lookback(
        "payment_timestamp", MAX_PAYMENT_LAG + MAX_PAYMENT_LEAD
    )


def _join_timely_payments(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Range join on order ID and time bucket, so a hot key's payments are compared only with headers close in time."""
    bucket_size = MAX_PAYMENT_LEAD + MAX_PAYMENT_LAG
    window_start = timestamp_micros(
        unix_micros("order_timestamp") - MAX_PAYMENT_LEAD // MICROSECOND
    )
    payment_bucket = time_bucket("payment_timestamp", bucket_size)
    bucketed_payments = payments.filter(payment_bucket.isNotNull()).select(
        "order_id",
        "payment_id",
        "payment_timestamp",
        "amount",
        explode(array(payment_bucket - 1, payment_bucket)).alias("slot"),
    )
    delay = microseconds_between("order_timestamp", "payment_timestamp")
    return (
        headers.withColumn("slot", time_bucket(window_start, bucket_size))
        .join(bucketed_payments, ["order_id", "slot"])
        .filter(
            delay.between(
                -MAX_PAYMENT_LEAD // MICROSECOND, MAX_PAYMENT_LAG // MICROSECOND
            )
        )
        .drop("slot")
    )
