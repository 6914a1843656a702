"""Shortest and longest paths, with cycles allowed and no limit on depth."""

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from tillhouse.operators.graph.passes import IterationStore
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import checkpointed

# Shortcut edges save iterations but can outgrow the graph. These limits cap, respectively, the shortcuts
# created through a node per incident edge, and the unresolved dependencies of a node that is bypassed.
SHORTCUTS_PER_EDGE = 4
BYPASSES_PER_EDGE = 16
# Long searches compact the results of this many iterations into one checkpoint to keep the query plan small.
PASSES_PER_TABLE = 16


def all_pairs_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``src`` to every reachable ``dst`` other than itself."""
    one_hop = _one_hop_paths(edges)
    distances = _propagate_distances(
        one_hop.selectExpr("src AS label", "dst AS node", "hops", "0 AS origin"),
        one_hop,
    )
    return distances.selectExpr("label AS src", "node AS dst", "hops").filter(
        "src <> dst"
    )


def nearest_origins(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels along the edges from ``seeds``, which are distinct (``label``, ``node``) pairs.

    Returns one row per label and reachable node, including the seeds. ``origin`` is the nearest seed
    with that label and ``hops`` is the distance from it. Ties are broken by the smallest seed.
    """
    start = checkpointed(
        seeds.selectExpr("label", "node", "0 AS hops", "node AS origin")
    )
    return _propagate_distances(start, _one_hop_paths(edges))


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the longest path ``length`` from a root to each ``node``, summing the nodes' ``weight``.

    Nodes on or downstream of a cycle have no longest path and are omitted.

    A node's length is the maximum of its terms, each either a constant or an offset from the ancestor
    ``via``. Each iteration substitutes the ancestors' own terms, halving the remaining depth, until
    only constants remain. If an iteration resolves no new nodes, only cycles and their descendants are left.
    """
    parents = edges.selectExpr("dst AS node", "src AS via")
    roots = nodes.join(parents.select("node").distinct(), "node", "left_anti")
    terms = lookup_join(parents, nodes, "node", "inner").unionByName(
        roots, allowMissingColumns=True
    )
    terms = terms.selectExpr("node", "via", "CAST(weight AS bigint) AS length")

    state_store = IterationStore()
    prev_resolved_count = 0
    while True:
        dependency_counts = terms.groupBy("node").agg(count("via").alias("waiting"))
        progress = struct(count_if(col("waiting") == 0), count("via"))
        terms, (resolved_count, pending_count) = state_store.store(
            lookup_join(terms, dependency_counts, "node"), progress
        )
        if pending_count == 0 or resolved_count == prev_resolved_count:
            return terms.filter("waiting = 0").select("node", "length")
        prev_resolved_count = resolved_count

        # Bypassing a node copies its terms to each child, so defer nodes with too many unresolved terms.
        ancestors = terms.filter(col("waiting") <= BYPASSES_PER_EDGE)
        ancestor_terms = ancestors.selectExpr(
            "node AS via", "struct(via, length) AS term"
        )
        # Lengths double indefinitely on a cycle; try_add returns null on overflow.
        terms = (
            lookup_join(terms, ancestor_terms, "via")
            .groupBy("node", expr("if(term IS NULL, via, term.via) AS via"))
            .agg(
                expr(
                    "max(if(term IS NULL, length, try_add(length, term.length))) AS length"
                )
            )
        )


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    return checkpointed(
        edges.filter("src <> dst").selectExpr("src", "dst", "1 AS hops").distinct()
    )


def _propagate_distances(start: DataFrame, one_hop: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and nearest ``origin`` for each ``label`` and ``node`` reachable from ``start``.

    Each iteration expands only the previous frontier and stores only new or improved paths. The longest
    shortcuts are doubled in parallel, so a chain takes a logarithmic number of iterations.
    """
    distances = [start]
    frontier = start
    shortcuts = [one_hop]
    longest_shortcuts = one_hop
    frontier_store = IterationStore()
    shortcut_store = IterationStore()
    for iteration in itertools.count(1):
        actions = [
            partial(
                frontier_store.store,
                _relax_frontier(
                    frontier, union_by_name(shortcuts), union_by_name(distances)
                ),
                count("*"),
            )
        ]
        if longest_shortcuts is not None:
            actions.append(
                partial(
                    shortcut_store.store,
                    _double_shortcuts(longest_shortcuts),
                    count("*"),
                )
            )
        (frontier, improved_count), *doubling_results = run_in_parallel(
            start.sparkSession, actions
        )
        if not improved_count:
            break
        distances.append(frontier)
        if iteration % PASSES_PER_TABLE == 0:
            distances[-PASSES_PER_TABLE:] = [
                checkpointed(union_by_name(distances[-PASSES_PER_TABLE:]))
            ]
        longest_shortcuts = next(
            (df for df, row_count in doubling_results if row_count), None
        )
        if longest_shortcuts is not None:
            shortcuts.append(longest_shortcuts)
    return _keep_min_hops(union_by_name(distances))


def _relax_frontier(
    frontier: DataFrame, shortcuts: DataFrame, distances: DataFrame
) -> DataFrame:
    expanded = lookup_join(
        frontier, shortcuts.toDF("node", "dst", "further"), "node", "inner"
    )
    candidates = _keep_min_hops(
        expanded.selectExpr("label", "dst AS node", "hops + further AS hops", "origin")
    ).alias("offer")
    is_dominated = expr("""offer.label <=> known.label AND offer.node = known.node
           AND (offer.hops, offer.origin) >= (known.hops, known.origin)""")
    return candidates.join(distances.alias("known"), is_dominated, "left_anti").toDF(
        *distances.columns
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Self-join shortcuts to double their length, except at hubs, which take an iteration to cross but delay no other path."""
    incidences = shortcuts.selectExpr(
        "stack(2, dst, 1D, 0D, src, 0D, 1D) AS (middle, arriving, leaving)"
    )
    in_degree = F.sum("arriving")
    out_degree = F.sum("leaving")
    is_hub = in_degree * out_degree > SHORTCUTS_PER_EDGE * (in_degree + out_degree)
    hubs = incidences.groupBy("middle").agg(is_hub.alias("is_hub")).filter("is_hub")
    prefixes = lookup_join(
        shortcuts.toDF("src", "middle", "hops"), hubs, "middle", "left_anti"
    )
    joined = lookup_join(
        prefixes, shortcuts.selectExpr("src AS middle", "dst"), "middle", "inner"
    )
    # Cap the hop count, which would otherwise double indefinitely on a cycle.
    return (
        joined.filter(f"src <> dst AND hops < {2**24}")
        .selectExpr("src", "dst", "2 * hops AS hops")
        .distinct()
    )


def _keep_min_hops(distances: DataFrame) -> DataFrame:
    nearest = distances.groupBy("label", "node").agg(
        F.min(struct("hops", "origin")).alias("nearest")
    )
    return nearest.select("label", "node", "nearest.*")
