"""Predict whether a new order will be returned, from historical product and customer return rates.

The saved model consists of three tables: product return rates, customer return rates, and the
logistic regression weights that combine them.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.dates import instant
from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.text import to_lower
from tillhouse.learning import linear
from tillhouse.models.staging import is_realised
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import checkpointed, written
from tillhouse.sources.warehouse import LEARNING, Warehouse

PRODUCT_RISKS = "product_return_risks"
CUSTOMER_RISKS = "customer_return_risks"
WEIGHTS = "order_return_model"

# Smoothing strengths: the number of pseudo-orders added at the parent group's return rate.
PRODUCT_PRIOR = 60
CUSTOMER_PRIOR = 12
GROUP_PRIOR = 100

# The weights are fitted on all past orders using out-of-fold target encoding. Otherwise an order's
# label would leak into its features, and the model would overweight rates based on few orders.
NUM_FOLDS = 4


def get_labeled_orders(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per realised or returned order with a timestamp. ``is_past`` flags those before the cutoff."""
    was_returned = col("order_status") == "returned"
    labeled_orders = (
        orders.filter(
            (is_realised() | was_returned) & col("order_timestamp").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            F.min("order_timestamp").alias("placed_at"),
            bool_or(was_returned).alias("was_returned"),
            F.min("customer_id").alias("customer_id"),
        )
    )
    return checkpointed(
        labeled_orders.withColumn("is_past", col("placed_at") < instant(cutoff))
    )


def get_order_products(labeled_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct products of each labeled order, materialized so that training and scoring share one scan."""
    flags = labeled_orders.select("order_id", "was_returned", "is_past")
    return written(
        lookup_join(
            items.select("order_id", "product_id").distinct(),
            flags,
            "order_id",
            "inner",
        )
    )


def train_return_model(
    warehouse: Warehouse,
    labeled_orders: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> None:
    """Train and save the model on the ``is_past`` rows from ``get_labeled_orders`` and ``get_order_products``."""
    train_orders = labeled_orders.filter("is_past")
    train_lines = order_lines.filter("is_past")
    return_count, order_count = train_orders.agg(
        count_if("was_returned"), count("*")
    ).first()
    base_rate = (return_count + 1) / (order_count + 2)

    categories = products.select("product_id", to_lower("category").alias("group"))
    countries = customers.select("customer_id", col("country").alias("group"))

    def save_risks(
        table_name: str, labels: DataFrame, groups: DataFrame, prior_weight: int
    ) -> DataFrame:
        return warehouse.table(LEARNING, table_name).replace(
            _compute_relative_risks(labels, groups, prior_weight, base_rate)
        )

    risks = run_in_parallel(
        warehouse.spark,
        [
            partial(save_risks, PRODUCT_RISKS, train_lines, categories, PRODUCT_PRIOR),
            partial(
                save_risks, CUSTOMER_RISKS, train_orders, countries, CUSTOMER_PRIOR
            ),
        ],
    )
    train_df = _with_risks(train_orders, train_lines, *risks, left_out=_fold_id())
    weights = linear.fit_logistic(train_df, _features(), col("was_returned"))
    linear.save_weights(warehouse.table(LEARNING, WEIGHTS), weights)


def score_returns(
    warehouse: Warehouse, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Add ``return_probability`` using the saved model. Expects one row per order, plus those orders' lines."""
    risks = (
        warehouse.read(LEARNING, table_name)
        for table_name in (PRODUCT_RISKS, CUSTOMER_RISKS)
    )
    probability = linear.probability(
        linear.load_weights(warehouse.table(LEARNING, WEIGHTS)), _features()
    )
    with_risks = _with_risks(orders, order_lines, *risks, left_out=lit(NUM_FOLDS))
    return with_risks.select(*orders.columns, probability.alias("return_probability"))


def _fold_id() -> Column:
    return pmod(xxhash64("order_id"), lit(NUM_FOLDS)).cast("int")


def _compute_relative_risks(
    labels: DataFrame, groups: DataFrame, prior_weight: int, base_rate: float
) -> DataFrame:
    """Compute each key's own and group return rate relative to the base rate: with each fold held out, then on all data."""
    key = groups.columns[0]
    count_exprs = {}
    for fold in range(NUM_FOLDS + 1):
        is_train = col("fold") != fold
        count_exprs |= {
            f"orders_{fold}": count_if(is_train),
            f"returns_{fold}": count_if(is_train & col("was_returned")),
        }
    key_counts = checkpointed(
        union_by_name(
            [labels.select(key, "was_returned", _fold_id().alias("fold")), groups]
        )
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min("group").alias("group"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    group_counts = key_counts.groupBy("group").agg(
        *(total(name).alias(f"{name}_group") for name in count_exprs)
    )

    def smooth_rate(suffix: str, weight: int, prior_rate: Column) -> Column:
        return (zero_if_null(f"returns_{suffix}") + weight * prior_rate) / (
            zero_if_null(f"orders_{suffix}") + weight
        )

    def compute_risk(fold: int) -> Column:
        group_rate = smooth_rate(f"{fold}_group", GROUP_PRIOR, lit(base_rate))
        key_rate = smooth_rate(str(fold), prior_weight, group_rate)
        return struct(
            (group_rate / base_rate).alias("group"), (key_rate / base_rate).alias("own")
        )

    return lookup_join(key_counts, group_counts, "group").select(
        key, array(*map(compute_risk, range(NUM_FOLDS + 1))).alias("risks")
    )


def _with_risks(
    orders: DataFrame,
    order_lines: DataFrame,
    product_risks: DataFrame,
    customer_risks: DataFrame,
    left_out: Column,
) -> DataFrame:
    risk = col("risks")[left_out]
    basket_risks = (
        lookup_join(order_lines, product_risks, "product_id", "inner")
        .groupBy("order_id")
        .agg(
            avg(risk.group).alias("category_risk"), avg(risk.own).alias("product_risk")
        )
    )
    enriched_orders = lookup_join(
        orders.join(basket_risks, "order_id", "left"), customer_risks, "customer_id"
    )
    return enriched_orders.withColumns(
        {"country_risk": risk.group, "customer_risk": risk.own}
    )


def _features() -> dict[str, Column]:
    """Return the log relative risk features. Unknown customers and orders with no known products get average risk."""
    return {
        name: zero_if_null(log(name))
        for name in ("category_risk", "product_risk", "country_risk", "customer_risk")
    }
