"""Marketing reports: cohorts, tier changes, RFM scores and active buyers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_union_agg,
    lag,
    lit,
    posexplode,
    sequence,
    when,
)

from tillhouse.functions.dates import month_index, month_label, utc_day
from tillhouse.functions.money import TOTAL_TYPE, average, total
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.models.marketing import PROSPECT, buyer_tier
from tillhouse.operators.sequences import with_running_totals
from tillhouse.reports.sales import order_month
from tillhouse.sources.scratch import checkpoint_with_metric

RFM_MEASURES = {
    "recency_score": "unix_date(last_order_date)",
    "frequency_score": "order_count",
    "monetary_score": "net_spend",
}
RFM_LEVELS = 5


def filter_attributable_orders(orders: DataFrame) -> DataFrame:
    """Return the order rows that have both a customer id and a timestamp."""
    return orders.filter(
        col("customer_id").isNotNull() & col("order_timestamp").isNotNull()
    )


def cohort_curves(customers: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Return active buyers, net revenue and cumulative value per customer by cohort and months since signup.

    Customers are deduplicated by id, keeping the earliest signup. Orders before the signup month are excluded.
    """
    cohort_members = (
        customers.filter(col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(utc_day("signup_date")).alias("signup_day"))
        .withColumn("signup_cohort_month", month_label(col("signup_day")))
    )
    monthly_revenue = (
        filter_attributable_orders(order_facts)
        .groupBy("customer_id", month_index(col("order_date")).alias("month"))
        .agg(F.sum("net_order_revenue").alias("net"))
    )
    cohort_activity = (
        monthly_revenue.join(cohort_members, "customer_id")
        .withColumn("month_number", col("month") - month_index(col("signup_day")))
        .filter(col("month_number") >= 0)
        .groupBy("signup_cohort_month", "month_number")
        .agg(count("*").alias("active_buyers"), total("net").alias("net_revenue"))
    )
    cohort_sizes = cohort_members.groupBy("signup_cohort_month").agg(
        count("*").alias("cohort_customers")
    )
    monthly_window = Window.partitionBy("signup_cohort_month").orderBy("month_number")
    return (
        cohort_activity.join(cohort_sizes, "signup_cohort_month")
        .select(
            "signup_cohort_month",
            "month_number",
            "cohort_customers",
            "active_buyers",
            "net_revenue",
        )
        .withColumn("cumulative_revenue", F.sum("net_revenue").over(monthly_window))
        .withColumn(
            "value_per_customer",
            average(col("cumulative_revenue"), col("cohort_customers")),
        )
    )


def tier_changes(order_facts: DataFrame) -> DataFrame:
    """Return the months in which a customer's month-end tier differs from that of their previous order month."""
    monthly_window = Window.partitionBy("customer_id").orderBy("order_month")
    return (
        filter_attributable_orders(order_facts)
        .groupBy("customer_id", order_month())
        .agg(F.sum("net_order_revenue").alias("net"))
        .withColumn("net_spend_to_date", F.sum("net").over(monthly_window))
        .withColumn("to_tier", buyer_tier(col("net_spend_to_date")))
        .withColumn("from_tier", lag("to_tier", default=PROSPECT).over(monthly_window))
        .filter(col("from_tier") != col("to_tier"))
        .select(
            "customer_id", "order_month", "from_tier", "to_tier", "net_spend_to_date"
        )
    )


def rfm_scores(order_facts: DataFrame) -> DataFrame:
    """Score each buyer's last order date, order count and net spend from 1 to 5 by the share of buyers below them.

    Scores are exact, and ties get the same score. Cumulative counts over the distinct values
    give the lower bound of each score; buyers are then compared against those few thresholds.
    """
    buyers = (
        filter_attributable_orders(order_facts)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("order_count"),
            total("net_order_revenue").alias("net_spend"),
        )
    )
    buyers, buyer_count = checkpoint_with_metric(buyers, count("*"))
    measures = {
        name: expr(measure_sql).cast(TOTAL_TYPE)
        for name, measure_sql in RFM_MEASURES.items()
    }

    unpivoted = buyers.select(
        posexplode(array(*measures.values())).alias("measure", "value")
    )
    value_counts = unpivoted.groupBy("measure", "value").count()
    thresholds = (
        with_running_totals(
            value_counts, ["measure"], ["value"], {"at_most": col("count")}
        )
        .groupBy(
            "measure",
            expr(
                f"1 + {RFM_LEVELS} * (at_most - count) div {max(buyer_count, 1)}"
            ).alias("score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def assign_score(measure_index: int, value: Column) -> Column:
        scores = [
            when(value >= lit(row.lowest), row.score)
            for row in thresholds
            if row.measure == measure_index
        ]
        return array_max(array(lit(1), *scores))

    return buyers.withColumns(
        {
            name: assign_score(i, value)
            for i, (name, value) in enumerate(measures.items())
        }
    )


def active_buyers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each order date's order count and approximate distinct buyers, daily and over trailing ``window_days``.

    Orders are scanned once to build a sketch per day, and those sketches are merged for each trailing window.
    """
    daily_sketches = (
        filter_attributable_orders(orders)
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            distinct_sketch(col("customer_id")).alias("buyers"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("order_date", "days_later").alias("order_date"))
        .agg(
            total("order_count", where=is_same_day).alias("order_count"),
            F.max(when(is_same_day, distinct_estimate(col("buyers")))).alias(
                "buyers_1_day"
            ),
            distinct_estimate(hll_union_agg("buyers")).alias(
                f"buyers_{window_days}_days"
            ),
        )
        .filter(col("order_count") > 0)
    )
