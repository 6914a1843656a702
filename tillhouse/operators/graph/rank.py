"""PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.operators.graph.passes import IterationStore, endpoints
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import checkpoint_with_metric


def page_rank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the ``rank`` of each ``node``, given distinct edges from ``src`` to ``dst``. Ranks sum to 1.

    Ranks start uniform. In each iteration, a node distributes its damped rank over its outgoing
    edges, and the remaining mass teleports uniformly to all nodes.

    The update is linear, so it is enough to propagate one unit from every node and then weight each
    step by its teleport share. Edges that no walk of the current length reaches are dropped
    permanently, so the working set shrinks quickly in graphs with few cycles.
    """
    nodes, node_count = checkpoint_with_metric(endpoints(edges), count("*"))
    weights = edges.groupBy("src").agg((damping / count("*")).alias("weight"))
    flows = lookup_join(edges, weights, "src", "inner").withColumn(
        "flow", col("weight")
    )

    state_store = IterationStore()
    flows_by_step = []
    step_totals = []
    for _ in range(iterations):
        flows, step_total = state_store.store(flows, F.sum("flow"))
        if step_total is None:
            break
        flows_by_step.append(flows)
        step_totals.append(step_total)
        inflows = flows.groupBy(col("dst").alias("src")).agg(
            F.sum("flow").alias("arrived")
        )
        flows = lookup_join(flows, inflows, "src", "inner").selectExpr(
            "src", "dst", "weight", "weight * arrived AS flow"
        )

    # Newest first: teleport_shares[k] was added to every node k iterations before the end and has propagated k steps.
    teleport_shares: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            share * step_total
            for share, step_total in zip(teleport_shares, step_totals)
        )
        teleport_shares.insert(0, (1 - propagated_mass) / max(node_count, 1))

    contributions = [nodes.withColumn("rank", lit(teleport_shares[0]))]
    for step_flows, share in zip(flows_by_step, teleport_shares[1:]):
        contributions.append(
            step_flows.select(
                col("dst").alias("node"), (col("flow") * share).alias("rank")
            )
        )
    return union_by_name(contributions).groupBy("node").agg(F.sum("rank").alias("rank"))
