"""Co-locate linked documents in shards using balanced label propagation.

Documents are initially hash-partitioned. In each pass, every linked document proposes a move to the
shard that holds most of its neighbours, and quotas admit as many moves as shard capacity allows.
Finally, the documents with the fewest in-shard neighbours are moved to rebalance the shards. All
logic uses Spark SQL expressions, and only a few aggregates per shard are collected to the driver.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    hash_to_uniform,
    stored,
    materialize_with_row_ids,
    unwrap_rows,
    wrap_rows,
)
from tillhouse.operators.joins import lookup_join, semi_join, anti_join
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.sequences import with_running_totals
from tillhouse.sources.scratch import checkpoint_with_metric


def shard_documents(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    size: Column,
    max_passes: int = 10,
    min_gain: float = 0.001
) -> DataFrame:
    """Add a ``shard`` in ``[0, num_shards)``, and a ``slot`` that numbers each shard's rows from 0 in shuffled order.

    ``links`` holds id pairs as ``src`` and ``dst``, in either direction. Iteration stops once the admitted
    moves would co-locate at most a ``min_gain`` fraction of the links. Balance takes priority: a shard's
    total ``size`` is within one document of the mean, so a group too large for a shard is split.

    Links with a null or unknown id, self-loops and duplicates are ignored. Rows that share an id move
    together during the passes, and each gets its own slot, as do rows with a null id. A null size counts
    as 0. Ties are broken by hashing the id, so results are deterministic. Other columns pass through
    unless they have the same name as an output column. Empty input gives an empty result.
    """
    rows = materialize_with_row_ids(
        wrap_rows(
            docs,
            col("doc_id").alias("node"),
            coalesce(size, lit(0)).cast("long").alias("size"),
        ),
        "row",
    )
    capacity = (rows.agg(F.sum("size")).first()[0] or 0) / num_shards
    initial_shard = pmod(xxhash64("node"), lit(num_shards)).cast("int")

    symmetric_links = links.filter("src <> dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    )
    edges, edge_count = checkpoint_with_metric(
        symmetric_links.distinct(), F.count("*"), stored
    )
    nodes = (
        semi_join(rows, edges, "node").groupBy("node").agg(F.sum("size").alias("size"))
    )
    nodes, gain = _compute_move_gains(
        nodes.withColumn("shard", initial_shard), edges, 0
    )
    for pass_number in range(1, max_passes + 1):
        if not gain:
            break
        admitted, admitted_gain = checkpoint_with_metric(
            _select_moves_within_quota(nodes, capacity, pass_number),
            F.sum("gain"),
            stored,
        )
        if (admitted_gain or 0) <= min_gain * edge_count / 2:
            break
        moves = _resolve_move_conflicts(admitted, edges, pass_number).selectExpr(
            "node", "target AS moved_to"
        )
        updated_nodes = lookup_join(nodes, moves, "node").selectExpr(
            "node", "size", "coalesce(moved_to, shard) AS shard"
        )
        nodes, gain = _compute_move_gains(stored(updated_nodes), edges, pass_number)

    assignments = lookup_join(
        rows.drop("original"), nodes.select("node", "shard", "attached"), "node"
    ).select(
        "row",
        "size",
        coalesce("shard", initial_shard).alias("shard"),
        coalesce("attached", lit(0)).alias("attached"),
        xxhash64("node", "size").alias("lot"),
    )
    balanced = _rebalance_shards(assignments, num_shards, capacity)
    slots = with_running_totals(
        balanced, ["shard"], ["lot", "row"], {"slot": lit(1).cast("long")}
    )
    result = rows.select("row", "original").join(
        slots.withColumn("slot", col("slot") - 1), "row"
    )
    return unwrap_rows(result, "shard", "slot")


def links_within_groups(docs: DataFrame, group_col: Column | str) -> DataFrame:
    """Link each ``doc_id`` to the minimum id in its group, using at most one link per row. Null groups are ignored."""
    members = docs.select("doc_id", group_col).toDF("src", "group")
    hubs = (
        members.groupBy("group")
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .filter("dst < last")
    )
    return (
        lookup_join(members, hubs, "group", "inner")
        .filter("src <> dst")
        .select("src", "dst")
    )


def _compute_move_gains(
    nodes: DataFrame, edges: DataFrame, pass_number: int
) -> tuple[DataFrame, int | None]:
    """Add each node's in-shard neighbour count (``attached``), best ``target`` and ``gain``; also return total gain."""
    neighbour_shards = lookup_join(
        edges, nodes.selectExpr("node AS neighbour", "shard"), "neighbour", "inner"
    )
    votes = union_by_name(
        [
            neighbour_shards.selectExpr("node", "shard", "1 AS votes"),
            nodes.withColumn("votes", lit(0)),
        ]
    )
    shard_votes = votes.groupBy("node", "shard").agg(
        F.sum("votes").alias("votes"), F.max("size").alias("size")
    )
    is_current_shard = col("size").isNotNull()
    node_gains = shard_votes.groupBy("node").agg(
        F.max("size").alias("size"),
        F.max(when(is_current_shard, col("shard"))).alias("shard"),
        F.max(when(is_current_shard, col("votes"))).alias("attached"),
        max_by(
            "shard",
            col("votes") + hash_to_uniform("node", "shard", lit(pass_number)) / 2,
        ).alias("target"),
        (F.max("votes") - F.max(when(is_current_shard, col("votes")))).alias("gain"),
        F.sum("votes").alias("degree"),
    )
    return checkpoint_with_metric(
        node_gains.dropna(subset="size"), F.sum("gain"), stored
    )


def _select_moves_within_quota(
    nodes: DataFrame, capacity: float, pass_number: int
) -> DataFrame:
    """Select the nodes whose proposed move fits the quota from their shard to their target, highest gains first.

    Equal-sized flows in opposite directions always fit, and any surplus shares the target's free
    capacity. Unlinked documents don't count towards capacity, since rebalancing moves them later.
    The windows run over at most 64 rows per pair of shards.
    """
    proposals = nodes.filter("gain > 0").withColumn("priority", floor(log2("gain")))
    flows = proposals.groupBy("shard", "target", "priority").agg(
        F.sum("size").alias("asked")
    )
    free_capacity = (
        nodes.groupBy("shard")
        .agg(greatest(capacity - F.sum("size"), lit(0)))
        .toDF("target", "room")
    )

    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    target_window = Window.partitionBy("target")
    direction_window = Window.partitionBy("target", "shard")
    requested = col("asked")
    is_upward = col("shard") < col("target")
    upward, downward = (
        F.sum(when(condition, requested).otherwise(0)).over(pair_window)
        for condition in (is_upward, ~is_upward)
    )
    direction_total = when(is_upward, upward).otherwise(downward)
    flows = flows.withColumns(
        {"swapped": least(upward, downward), "total": direction_total}
    )
    surplus = col("total") - col("swapped")
    total_surplus = F.sum(surplus * try_divide(requested, "total")).over(target_window)
    flows = lookup_join(flows, free_capacity, "target").withColumn(
        "quota",
        col("swapped")
        + coalesce(col("room") * try_divide(surplus, total_surplus), lit(0)),
    )
    higher_priority_size = (
        F.sum(requested).over(direction_window.orderBy(desc("priority"))) - requested
    )
    move_probability = coalesce(
        try_divide(col("quota") - higher_priority_size, requested), lit(1)
    )
    probabilities = flows.select(
        "shard", "target", "priority", move_probability.alias("chance")
    )
    return lookup_join(
        proposals, probabilities, ["shard", "target", "priority"]
    ).filter(hash_to_uniform("node", lit(pass_number)) < col("chance"))


def _resolve_move_conflicts(
    admitted: DataFrame, edges: DataFrame, pass_number: int
) -> DataFrame:
    """When a node targets a shard that its neighbour is leaving, keep only the move with the higher gain per edge.

    This stops neighbours from swapping shards, and ensures each move achieves at least its expected gain.
    """
    move_score = struct(
        col("gain") / col("degree"), -col("degree"), xxhash64("node", lit(pass_number))
    )
    moves = admitted.select("node", struct("shard", "target", move_score.alias("pull")))
    pairs = lookup_join(edges, moves.toDF("node", "own"), "node", "inner")
    pairs = lookup_join(pairs, moves.toDF("neighbour", "other"), "neighbour", "inner")
    deferred = pairs.filter(
        "(own.target = other.shard OR other.target = own.shard) AND own.pull < other.pull"
    )
    return anti_join(admitted, deferred, "node")


def _rebalance_shards(
    assignments: DataFrame, num_shards: int, capacity: float
) -> DataFrame:
    """Move overflow to underfilled shards. Rows with the most in-shard neighbours, then the largest, are kept first."""
    ranked = assignments.withColumns({"loose": -col("attached"), "small": -col("size")})
    ranked = with_running_totals(
        ranked, ["shard"], ["loose", "small", "lot", "row"], {"so_far": col("size")}
    )
    ranked = stored(ranked.select("row", "lot", "shard", "size", "so_far"))
    is_retained = col("so_far") <= greatest(lit(capacity), "size")

    retained_sizes = [0] * num_shards
    overflow_sizes = [0] * num_shards
    loads = ranked.groupBy("shard").agg(
        F.sum(when(is_retained, col("size"))), F.sum("size")
    )
    for shard, retained, total in loads.collect():
        retained_sizes[shard], overflow_sizes[shard] = retained, total - retained
    target_load = min(
        (sum(overflow_sizes) + load) / count
        for count, load in enumerate(accumulate(sorted(retained_sizes)), 1)
    )
    shard_bounds = list(
        accumulate(max(target_load - load, 0.0) for load in retained_sizes)
    )
    offsets = [
        prior_overflow - load
        for prior_overflow, load in zip(
            accumulate(overflow_sizes, initial=0), retained_sizes
        )
    ]

    midpoint = lit(offsets)[col("shard")] + col("so_far") - col("size") / 2
    target_shard = least(
        F.size(F.filter(lit(shard_bounds), lambda bound: bound <= midpoint)),
        lit(num_shards - 1),
    )
    return ranked.select(
        "row",
        "lot",
        when(is_retained, col("shard")).otherwise(target_shard).alias("shard"),
    )
