"""Shared helpers for iterative graph algorithms: checkpointing and compact node ids."""

import itertools
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, monotonically_increasing_id, xxhash64

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import checkpointed, checkpoint_with_metric, written


class IterationStore:
    """Materialises loop state after each iteration to truncate its lineage.

    Checkpoints are cheaper than table writes, but they retain the optimizer's size estimate, whose
    digit count multiplies with every self-join until planning stalls. Every fifth iteration is
    therefore written to a table, which resets the estimate to the actual size.
    """

    def __init__(self):
        self._cuts = itertools.cycle([checkpointed] * 4 + [written])

    def store(self, state: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialise ``state`` and return it with the value of the aggregate ``metric``."""
        return checkpoint_with_metric(state, metric, next(self._cuts))


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints of ``edges`` in a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def assign_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each node a numeric id (``number``), and return the node-to-id mapping and the id-encoded edges.

    Long node names make every iteration several times more expensive. The 64-bit hash of a 64-bit
    integer is one-to-one, so the ids are unique, and their order is independent of the graph's structure.
    """
    nodes = checkpointed(
        endpoints(edges).withColumn("number", xxhash64(monotonically_increasing_id()))
    )
    return nodes, with_endpoint_values(edges, nodes).selectExpr(
        "src_value AS src", "dst_value AS dst"
    )


def with_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Inner join both endpoints to a (node, value) table, adding ``src_value`` and ``dst_value``."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, node_values.toDF(endpoint, f"{endpoint}_value"), endpoint, "inner"
        )
    return edges
