"""Financial audits for data issues that pass the key tests but still distort the marts."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.dates import MICROSECOND, microseconds_between
from tillhouse.functions.money import TOTAL_TYPE, subtract_totals, round_to_cents, total
from tillhouse.models.staging import is_realised
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.sequences import with_previous
from tillhouse.sources.scratch import written


def reconcile_totals(
    marts: Mapping[str, DataFrame],
    amount_columns: Mapping[str, tuple[str | None, str]],
    baseline: str,
) -> DataFrame:
    """Return each mart's gross and net totals and their differences from the ``baseline`` mart.

    ``amount_columns`` maps each mart to its gross column (None if it has none) and its net column.
    """
    totals = union_by_name(
        marts[name].agg(
            lit(name).alias("table_name"),
            (total(gross_column) if gross_column else lit(None))
            .cast(TOTAL_TYPE)
            .alias("gross_total"),
            total(net_column).alias("net_total"),
        )
        for name, (gross_column, net_column) in amount_columns.items()
    )
    totals_struct = struct("table_name", "gross_total", "net_total")
    totals_with_baseline = totals.agg(
        collect_list(totals_struct).alias("marts"),
        F.max(when(col("table_name") == baseline, totals_struct)).alias("base"),
    )
    return totals_with_baseline.select(inline("marts"), "base").select(
        *totals.columns,
        subtract_totals(col("gross_total"), col("base.gross_total")).alias("gross_gap"),
        subtract_totals(col("net_total"), col("base.net_total")).alias("net_gap"),
    )


def find_unsettled_orders(order_facts: DataFrame) -> DataFrame:
    """Return the order rows whose payments are inconsistent with their status, with the difference.

    A realised order should be paid in full, a returned order refunded in full, and a cancelled order
    refunded whatever was paid. The amount due is the gross amount rounded to cents.
    """
    status, due, paid, refunded = map(col, ("order_status", "due", "paid", "refunded"))
    difference = (
        when(is_realised(), subtract_totals(paid, due))
        .when(status == "returned", subtract_totals(refunded, due))
        .when(status == "cancelled", subtract_totals(paid, refunded))
    )
    finding = (
        when(status == "returned", "refund_mismatch")
        .when(status == "cancelled", "cancelled_not_settled")
        .when(col("difference") > 0, "overpaid")
        .when(paid == 0, "unpaid")
        .otherwise("underpaid")
    )
    amounts = {
        "due": round_to_cents(col("gross_order_amount")).cast(TOTAL_TYPE),
        "paid": col("total_paid_amount"),
        "refunded": col("total_refunded_amount"),
    }
    return (
        order_facts.withColumns(amounts)
        .withColumn("difference", difference)
        .filter(col("difference") != 0)
        .select(
            "order_id", "order_status", finding.alias("finding"), *amounts, "difference"
        )
    )


def find_duplicate_charges(
    payments: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return successful payments within ``max_gap`` of the previous one with the same order, method and amount.

    Payments are deduplicated by id, keeping the earliest timestamp, so redelivered rows are not flagged.
    """
    charge_keys = ["order_id", "payment_method", "amount"]
    successful_payments = (
        payments.withColumnRenamed("payment_amount", "amount")
        .filter(col("payment_status") == "success")
        .dropna(subset=[*charge_keys, "payment_timestamp"])
    )
    # Almost all groups contain a single charge, so filter those out before sorting.
    duplicate_keys = (
        successful_payments.groupBy(*charge_keys)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    candidates = written(
        lookup_join(
            successful_payments, written(duplicate_keys), charge_keys, "left_semi"
        )
        .groupBy(*charge_keys, "payment_id")
        .agg(F.min("payment_timestamp").alias("payment_timestamp"))
    )
    sort_columns = ["payment_timestamp", "payment_id"]
    return (
        with_previous(candidates, charge_keys, sort_columns, sort_columns)
        .select(
            *candidates.columns,
            col("previous.payment_id").alias("previous_payment_id"),
            microseconds_between(
                "previous.payment_timestamp", "payment_timestamp"
            ).alias("gap_microseconds"),
        )
        .filter(col("gap_microseconds") <= max_gap // MICROSECOND)
    )


def find_shared_email_accounts(customers: DataFrame) -> DataFrame:
    """Return accounts that share an email address, with the earliest signup as their primary account."""
    accounts = (
        customers.filter(col("email") != "")
        .groupBy("email", "customer_id")
        .agg(F.min("signup_date").alias("since"))
    )
    signup_sort_key = struct(col("since").isNull(), "since", "customer_id")
    shared_emails = (
        accounts.groupBy("email")
        .agg(
            min_by("customer_id", signup_sort_key).alias("primary_customer_id"),
            count("*").alias("account_count"),
        )
        .filter(col("account_count") > 1)
    )
    return lookup_join(
        customers.select("email", "customer_id"), shared_emails, "email", "inner"
    ).distinct()
