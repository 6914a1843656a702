"""Exact co-occurrence counts for frequent item pairs, robust to skew from very large baskets.

Two techniques keep a large basket from causing quadratic work in a single task:

* Prefix filtering, as in set-similarity joins. Two items that share ``n`` baskets must share at least
  one outside both items' ``n - 1`` largest. Each item's largest baskets can therefore be excluded from
  candidate generation and used only to verify candidates found elsewhere.
* The remaining items of a basket are split into bounded blocks, and block pairs are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import top_n_per_key
from tillhouse.sources.scratch import checkpointed, written

BLOCK_SIZE = 64


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose count of shared ``baskets`` is at least ``min_baskets``.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows. It is scanned several times.
    """
    sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    basket_items = written(lookup_join(basket_items, sizes, "basket", "inner"))
    large_df = basket_items.filter(col("size") > block_size)
    skipped_df = written(
        top_n_per_key(
            large_df, ["item"], [desc("size"), "basket"], min_baskets - 1, "rank"
        )
    )

    small_df = basket_items.filter(col("size") <= block_size)
    prefix_df = small_df.unionByName(
        large_df.join(skipped_df, ["basket", "item"], "left_anti")
    )
    candidates = (
        _generate_pairs(prefix_df, block_size)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("baskets"))
    )

    skipped_by_item = skipped_df.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        candidates = lookup_join(
            candidates,
            skipped_by_item.toDF(f"item_{side}", f"skipped_{side}"),
            f"item_{side}",
        )
    skipped_by_either = array_union(
        coalesce("skipped_a", array()), coalesce("skipped_b", array())
    )
    candidates = checkpointed(
        candidates.withColumn("skipped", skipped_by_either)
        .drop("skipped_a", "skipped_b")
        .filter(col("baskets") + size("skipped") >= min_baskets)
    )

    verified_df = candidates.select(
        "item_a", "item_b", explode("skipped").alias("basket")
    )
    for item in ("item_a", "item_b"):
        verified_df = verified_df.join(
            large_df.selectExpr("basket", f"item AS {item}"),
            ["basket", item],
            "left_semi",
        )
    return (
        candidates.drop("skipped")
        .union(verified_df.selectExpr("item_a", "item_b", "1L"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _generate_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate one row per item pair in each basket, pairing items within and across blocks."""
    block_id = pmod(xxhash64("item"), ceil(col("size") / block_size))
    blocks = checkpointed(
        basket_items.groupBy("basket", "size", block_id.alias("block")).agg(
            collect_list("item").alias("items")
        )
    )
    last_block = ceil(col("size") / block_size) - 1
    tiles = blocks.filter(col("size") > block_size).withColumn(
        "other", explode(sequence(lit(0), last_block))
    )
    left = tiles.filter("block < other").selectExpr(
        "basket", "block AS low", "other AS high", "items AS left_items"
    )
    right = tiles.filter("block > other").selectExpr(
        "basket", "other AS low", "block AS high", "items AS right_items"
    )
    cross_block = left.join(right, ["basket", "low", "high"]).selectExpr(
        "explode(left_items)", "right_items"
    )
    indexed_items = blocks.selectExpr("posexplode(items) AS (position, item)", "items")
    within_block = indexed_items.selectExpr(
        "item", "slice(items, 1, position) AS partners"
    )
    pairs = within_block.union(cross_block).selectExpr(
        "item", "explode(partners) AS partner"
    )
    return pairs.selectExpr(
        "least(item, partner) AS item_a", "greatest(item, partner) AS item_b"
    )
