"""Marketing marts: customer order history and tiers, and lifetime value per signup cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.dates import month_label, utc_day
from tillhouse.functions.money import average, zero_if_null, total
from tillhouse.operators.joins import lookup_join

# Customer tiers from highest to lowest, and the minimum net spend for the top two.
CUSTOMER_TIERS = VIP, REGULAR, OCCASIONAL, PROSPECT = (
    "VIP",
    "Regular",
    "Occasional",
    "Prospect",
)
VIP_SPEND = 500
REGULAR_SPEND = 150


def buyer_tier(
    net_spend: Column, vip_spend: int = VIP_SPEND, regular_spend: int = REGULAR_SPEND
) -> Column:
    """Return the spend tier for a customer with at least one order."""
    return (
        when(net_spend >= vip_spend, VIP)
        .when(net_spend >= regular_spend, REGULAR)
        .otherwise(OCCASIONAL)
    )


def dim_customers(
    customers: DataFrame,
    order_facts: DataFrame,
    *,
    vip_spend: int = VIP_SPEND,
    regular_spend: int = REGULAR_SPEND
) -> DataFrame:
    """Enrich every customer row with order history and a tier. Orders with no matching customer are excluded."""
    order_history = order_facts.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        count("order_id").alias("lifetime_orders_count"),
        F.sum("gross_order_amount").alias("lifetime_gross_spend"),
        F.sum("net_order_revenue").alias("lifetime_net_spend"),
    )
    lifetime_columns = (
        "lifetime_orders_count",
        "lifetime_gross_spend",
        "lifetime_net_spend",
    )
    tier = buyer_tier(col("lifetime_net_spend"), vip_spend, regular_spend)
    return (
        lookup_join(customers, order_history, "customer_id")
        .withColumns({name: zero_if_null(name) for name in lifetime_columns})
        .withColumn(
            "customer_tier",
            when(col("lifetime_orders_count") > 0, tier).otherwise(PROSPECT),
        )
    )


def fct_customer_lifetime_value(customer_dim: DataFrame) -> DataFrame:
    """Compute customer, buyer and VIP counts and total and average net spend by signup month and country."""
    cohort_month = month_label(utc_day("signup_date")).alias("signup_cohort_month")
    cohorts = customer_dim.groupBy(cohort_month, "country").agg(
        count("customer_id").alias("cohort_total_customers"),
        count_if(col("lifetime_orders_count") > 0).alias("cohort_active_buyers_count"),
        count_if(col("customer_tier") == VIP).alias("cohort_vip_count"),
        total("lifetime_net_spend").alias("cohort_cumulative_revenue"),
    )
    revenue = col("cohort_cumulative_revenue")
    return cohorts.select(
        "*",
        average(revenue, col("cohort_total_customers")).alias(
            "average_clv_per_registered_user"
        ),
        average(revenue, col("cohort_active_buyers_count")).alias(
            "average_clv_per_active_buyer"
        ),
    )
