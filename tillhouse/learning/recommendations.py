"""Popularity-based product recommendations, weighted by each customer's category affinity.

The score is the probability that a product is the customer's next purchase: its share of its
category, times the category's share of the customer's purchases, smoothed towards the global share.
Products within a category therefore rank the same for all customers. The exact top-k can thus be
found from the top of a few popularity rankings (the ``shelf`` column), one overall and one per
purchased category, without scoring each customer against the whole catalog.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    lit,
    nvl2,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.dates import instant
from tillhouse.functions.money import total
from tillhouse.functions.text import to_lower
from tillhouse.operators.joins import lookup_join, semi_join, anti_join
from tillhouse.operators.rows import repeat_rows, union_by_name, top_n_per_key
from tillhouse.operators.sequences import with_running_totals
from tillhouse.operators.spread import tasks_for
from tillhouse.reports.sales import product_categories, realised_sales
from tillhouse.sources.scratch import checkpoint_with_metric, written
from tillhouse.sources.warehouse import LEARNING, Warehouse

SHELVES = "recommender_shelves"
TASTES = "recommender_tastes"

# Category names are lowercased, so this sentinel cannot collide with one.
OVERALL_CATEGORY = "ALL"
# Smoothing strength: the number of pseudo-purchases from the global distribution added per customer.
PRIOR_PURCHASES = 10
# Customers with at most this many purchases have their candidates ranked in a single array.
SHORT_HISTORY = 1000


def get_purchases_before(
    orders: DataFrame, items: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the distinct (customer, product) pairs from realised orders before the cutoff."""
    past_orders = orders.filter(
        col("customer_id").isNotNull() & (col("order_timestamp") < instant(cutoff))
    )
    return written(
        realised_sales(past_orders, items, "customer_id", "product_id").select(
            "customer_id", "product_id"
        )
    )


def train_recommender(
    warehouse: Warehouse, purchases: DataFrame, products: DataFrame
) -> None:
    """Compute and save the popularity rankings, and the purchase count and lift per customer and ranking."""
    categories = product_categories(
        products.withColumn("category", to_lower("category"))
    )
    overall = lit(OVERALL_CATEGORY)
    category = col("category")
    ranking_key = explode(
        nvl2(category, array(overall, category), array(overall))
    ).alias("shelf")
    is_overall = col("shelf") == OVERALL_CATEGORY

    popularity = (
        purchases.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(categories, "product_id", "left")
        .select(
            ranking_key, "product_id", "buyers", (-col("buyers")).alias("descending")
        )
    )
    popularity, purchase_count = checkpoint_with_metric(
        popularity, F.sum(when(is_overall, col("buyers")))
    )
    popularity = popularity.withColumn("share", col("buyers") / (purchase_count or 1))
    rankings = with_running_totals(
        popularity, ["shelf"], ["descending", "product_id"], {"position": lit(1)}
    )
    warehouse.table(LEARNING, SHELVES).replace(
        rankings.select("shelf", "position", "product_id", "share")
    )

    category_counts = written(
        lookup_join(purchases, categories, "product_id")
        .select("customer_id", ranking_key)
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("bought"))
    )
    customer_totals = category_counts.filter(is_overall).selectExpr(
        "customer_id", "bought AS all_bought"
    )
    category_shares = written(
        popularity.groupBy("shelf").agg(F.sum("share").alias("shelf_share"))
    )
    evidence = when(is_overall, 0).otherwise(col("bought") / col("shelf_share"))
    lift = (PRIOR_PURCHASES + evidence) / (PRIOR_PURCHASES + col("all_bought"))
    affinities = lookup_join(category_counts, category_shares, "shelf").join(
        customer_totals, "customer_id"
    )
    warehouse.table(LEARNING, TASTES).replace(
        affinities.select("customer_id", "shelf", "bought", lift.alias("lift"))
    )


def recommend(warehouse: Warehouse, purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` products from the saved model, excluding those already purchased."""
    rankings = warehouse.read(LEARNING, SHELVES)
    affinities = warehouse.read(LEARNING, TASTES).withColumn(
        "position", col("bought") + k
    )
    heavy_buyers = written(
        affinities.filter(col("bought") > SHORT_HISTORY)
        .select("customer_id")
        .distinct()
    )
    short_dfs = (
        anti_join(df, heavy_buyers, "customer_id") for df in (affinities, purchases)
    )
    long_dfs = (
        semi_join(df, heavy_buyers, "customer_id") for df in (affinities, purchases)
    )
    return union_by_name(
        [
            _top_k_for_short_histories(*short_dfs, rankings, k),
            _top_k_for_long_histories(*long_dfs, rankings, k),
        ]
    )


def _top_k_for_short_histories(
    affinities: DataFrame, purchases: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Rank each customer's candidates in one array, so that only the top ``k`` are exploded into rows."""
    top_products = written(
        rankings.filter(col("position") <= SHORT_HISTORY + k)
        .groupBy("shelf")
        .agg(
            sort_array(collect_list(struct("position", "product_id", "share"))).alias(
                "top"
            )
        )
    )
    (n_candidates,) = affinities.agg(total("position")).first()
    combined = union_by_name([affinities, purchases]).repartition(
        tasks_for(affinities.sparkSession, n_candidates), "customer_id"
    )
    candidates = transform(
        "top",
        lambda item: struct(
            (-item.share * col("lift")).alias("descending"),
            item.product_id.alias("product_id"),
        ),
    )
    ranked = (
        lookup_join(combined, top_products, "shelf")
        .withColumn("top", F.slice("top", 1, col("position").cast("int")))
        .groupBy("customer_id")
        .agg(
            sort_array(flatten(collect_list(candidates))).alias("ranked"),
            collect_list("product_id").alias("own"),
        )
        .select(
            "customer_id",
            "own",
            "ranked.descending",
            col("ranked.product_id").alias("offered"),
        )
    )
    # A product in two rankings is deduplicated to its first occurrence, which has the higher score.
    top_k = posexplode(F.slice(array_except("offered", "own"), 1, k)).alias(
        "place", "product_id"
    )
    score = -get(
        "descending", array_position("offered", col("product_id")).cast("int") - 1
    )
    rank = col("place") + 1
    return ranked.select("*", top_k).select(
        "customer_id", rank.alias("slot"), "product_id", score.alias("score")
    )


def _top_k_for_long_histories(
    affinities: DataFrame, purchases: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Rank candidates as separate rows to avoid task skew, even for a customer who bought the whole catalog."""
    candidates = lookup_join(
        repeat_rows(affinities, "position"), rankings, ["shelf", "position"], "inner"
    )
    scored = candidates.select(
        "customer_id", "product_id", (col("share") * col("lift")).alias("score")
    )
    unpurchased = (
        union_by_name([scored, purchases.withColumn("score", lit(float("inf")))])
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < float("inf"))
    )
    top_k = top_n_per_key(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], k, "slot"
    )
    return top_k.select("customer_id", "slot", "product_id", "score")
