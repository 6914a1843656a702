"""Repeat purchase and customer value models: predict whether each buyer orders again and how much they spend.

Both models train only on data from before the cutoff. Features come from buyer snapshots at the
start of each earlier period, and labels come from the buyers' activity during that period.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tillhouse.functions.money import zero_if_null, total
from tillhouse.learning import linear
from tillhouse.models.staging import is_realised
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.customers import filter_attributable_orders
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.tables import StoredTable

# Training weight of a period relative to the following period.
PERIOD_DECAY = 0.5
# Half-lives, in days, for the exponential decay of an order's weight.
HALF_LIVES = (45, 180)
# Smooth each buyer's spend per order with a prior of this many average-value orders.
PRIOR_ORDERS = 5
MEAN_ORDER_SPEND = "mean_order_spend"


@dataclass(frozen=True)
class Period:
    """A UTC date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def length(self) -> timedelta:
        return self.end - self.start


def compute_order_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that have a customer and timestamp, adding ``spend``: the gross amount if realised, else 0."""
    order_totals = items.groupBy("order_id").agg(F.sum("line_total").alias("spend"))
    orders_with_totals = lookup_join(
        filter_attributable_orders(orders), order_totals, "order_id"
    )
    return orders_with_totals.withColumn(
        "spend", zero_if_null(when(is_realised(), col("spend")))
    )


def build_buyer_snapshots(orders: DataFrame, period: Period) -> DataFrame:
    """Aggregate each buyer's history and next-period activity as of the period start and each earlier ``periods_back``."""
    period_days = period.length.days
    age_days = datediff(lit(period.start), "order_date") - period_days * col(
        "periods_back"
    )
    is_past = age_days > 0
    is_next_period = age_days.between(1 - period_days, 0)
    order_periods_back = ceil(
        datediff(lit(period.start), "order_date") / period_days
    ).cast("int")
    snapshots = (
        orders.withColumn(
            "periods_back",
            explode(sequence(lit(0), greatest(order_periods_back, lit(0)))),
        )
        .filter(is_past | is_next_period)
        .groupBy("periods_back", "customer_id")
        .agg(
            count_if(is_past).alias("past_orders"),
            total("spend", where=is_past).alias("past_spend"),
            F.max(when(is_past, col("order_date"))).alias("last_order_date"),
            F.min(when(is_past, age_days)).alias("days_silent"),
            F.max(when(is_past, age_days)).alias("days_known"),
            *(
                total(F.pow(0.5, age_days / half_life), where=is_past).alias(
                    f"recent_orders_{half_life}"
                )
                for half_life in HALF_LIVES
            ),
            count_if(is_next_period).alias("next_orders"),
            total("spend", where=is_next_period).alias("next_spend"),
        )
    )
    return checkpointed(snapshots.filter(col("past_orders") > 0))


def train_repeat_model(snapshots: DataFrame, model_table: StoredTable) -> None:
    """Train and save a logistic regression that predicts a repeat purchase in the next period."""
    training_data = snapshots.filter(col("periods_back") > 0)
    weights = linear.fit_logistic(
        training_data, _repeat_features(), col("next_orders") > 0, _period_weight()
    )
    linear.save_weights(model_table, weights)


def score_repeat_purchase(snapshots: DataFrame, model_table: StoredTable) -> DataFrame:
    """Return each buyer's probability of ordering in the period, along with the actual outcome."""
    return snapshots.filter(col("periods_back") == 0).select(
        "customer_id",
        "past_orders",
        "last_order_date",
        (col("next_orders") > 0).alias("ordered_again"),
        linear.probability(linear.load_weights(model_table), _repeat_features()).alias(
            "probability"
        ),
    )


def train_value_model(snapshots: DataFrame, model_table: StoredTable) -> None:
    """Train a linear regression for the next period's order count, and save it with the mean spend per order.

    Variance grows with the count, so frequent buyers are downweighted to keep them from dominating the fit.
    """
    training_data = snapshots.filter(col("periods_back") > 0)
    sample_weight = _period_weight() / (1 + col(f"recent_orders_{HALF_LIVES[-1]}"))
    weights = linear.fit_least_squares(
        training_data, _value_features(), col("next_orders"), sample_weight
    )
    total_spend, order_count = (
        snapshots.filter(col("periods_back") == 0)
        .agg(total("past_spend"), total("past_orders"))
        .first()
    )
    linear.save_weights(
        model_table,
        {**weights, MEAN_ORDER_SPEND: float(total_spend) / max(order_count, 1)},
    )


def score_customer_value(snapshots: DataFrame, model_table: StoredTable) -> DataFrame:
    """Return each buyer's actual and predicted spend (expected orders times smoothed order value) for the period."""
    weights = linear.load_weights(model_table)
    predicted_orders = linear.linear_score(weights, _value_features())
    smoothed_spend = (
        col("past_spend").cast("double") + PRIOR_ORDERS * weights[MEAN_ORDER_SPEND]
    )
    spend_per_order = smoothed_spend / (col("past_orders") + PRIOR_ORDERS)
    return snapshots.filter(col("periods_back") == 0).select(
        "customer_id",
        "past_spend",
        col("next_spend").alias("actual_spend"),
        (
            greatest(predicted_orders, lit(0.0)) * greatest(spend_per_order, lit(0.0))
        ).alias("predicted_spend"),
    )


def _period_weight() -> Column:
    return F.pow(PERIOD_DECAY, col("periods_back") - 1)


def _missed_orders() -> Column:
    """Estimate how many orders the buyer would have placed since their last order, at their historical rate."""
    return col("days_silent") * col("past_orders") / (col("days_known") + HALF_LIVES[0])


def _repeat_features() -> dict[str, Column]:
    return {
        "log_days_silent": log1p("days_silent"),
        "log_days_known": log1p("days_known"),
        "log_past_orders": log("past_orders"),
        "log_missed_orders": log1p(_missed_orders()),
        **{
            f"log_recent_orders_{half_life}": log1p(f"recent_orders_{half_life}")
            for half_life in HALF_LIVES
        },
    }


def _value_features() -> dict[str, Column]:
    """Return features that are bounded or linear in order count, so the model extrapolates to very large accounts."""
    return {
        **{
            f"recent_orders_{half_life}": col(f"recent_orders_{half_life}")
            for half_life in HALF_LIVES
        },
        **{
            f"last_order_{half_life}": F.pow(0.5, col("days_silent") / half_life)
            for half_life in HALF_LIVES
        },
        "past_orders": col("past_orders"),
    }
