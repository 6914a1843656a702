"""Derive a set's similarity links by reusing the comparisons of a highly similar set.

Similar sets are grouped into a family. Only the leader is stored in full; each member is stored as a
``delta``, its symmetric difference with the leader. If ``gap`` is the symmetric difference between
two leaders, any two of their members differ by ``delta ^ gap ^ delta``. One full-set comparison
therefore covers both families, and the remaining cost depends only on the delta lengths.

A member that is linked to its leader is *tight*, and is represented by the leader's ``node`` in the
returned links. Tight members are already connected, so they are never compared with each other.
Neither are *late* members, which the index has shown to be too dissimilar (e.g. pages that share a
template).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import explode_lists
from tillhouse.llm.frames import stored
from tillhouse.llm.shingles import Similarity, difference_lower_bound
from tillhouse.llm.tiles import find_component_roots, count_shared_values
from tillhouse.operators.joins import lookup_join

# Minimum similarity between a member and its leader. Affects performance, but never the result.
FAMILY_SIMILARITY = Similarity(2, 5)
# Target members per block. Every SHINGLES_PER_MEMBER delta shingles count as one additional member.
BLOCK_MEMBERS = 512
SHINGLES_PER_MEMBER = 512
# Member kinds, in block order.
KINDS = TIGHT, LOOSE, LATE = range(3)


def propose_leaders(entries: DataFrame) -> DataFrame:
    """Propose a ``leader`` for each ``set`` that shares a posting list: the most frequent head of its lists.

    The head of a posting list is the set with the earliest position for that token, and therefore the
    fewest unique shingles. A set chosen as a leader is always its own leader.
    """
    posting_lists = entries.groupBy("token").agg(
        F.min(struct("position", "set")).alias("head"), count("*").alias("sets")
    )
    heads = posting_lists.filter("sets > 1").selectExpr("token", "head.set AS leader")
    votes = (
        lookup_join(entries, heads, "token", "inner")
        .groupBy("set", "is_late", "leader")
        .count()
    )
    top_leader = max_by("leader", struct("count", "leader"))
    proposals = stored(votes.groupBy("set", "is_late").agg(top_leader.alias("leader")))
    leaders = proposals.selectExpr("leader AS set", "leader AS itself").distinct()
    return lookup_join(proposals, leaders, "set").selectExpr(
        "set", "is_late", "coalesce(itself, leader) AS leader"
    )


def form_families(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace each set's proposed ``leader`` and ``shingles`` with its ``family``, ``node``, ``size`` and ``delta``.

    A set that is too dissimilar to its proposed leader becomes the leader of its own family.
    """
    leaders = sets.filter("set = leader").selectExpr("leader", "shingles AS model")
    compared = lookup_join(
        sets.filter("set <> leader"), leaders, "leader", "inner"
    ).select(
        "set",
        "is_late",
        "leader",
        size("shingles").cast("long").alias("size"),
        size("model").alias("model_size"),
        _symmetric_difference("shingles", "model").alias("delta"),
    )
    distance = size("delta").cast("long"), col("size") + col("model_size")
    is_tight = similarity.allows(*distance)
    is_member = is_tight | FAMILY_SIMILARITY.allows(*distance)
    empty_delta = array().cast("array<long>")
    followers = compared.select(
        "set",
        "is_late",
        when(is_member, col("leader")).otherwise(col("set")).alias("family"),
        when(is_tight, col("leader")).otherwise(col("set")).alias("node"),
        "size",
        when(is_member, col("delta")).otherwise(empty_delta).alias("delta"),
    )
    return followers.union(
        leaders.select(
            "leader", lit(False), "leader", "leader", size("model"), empty_delta
        )
    )


class Families:
    """The members of all families, with one reusable leader comparison per candidate pair."""

    def __init__(
        self,
        members: DataFrame,
        sets: DataFrame,
        candidates: DataFrame,
        similarity: Similarity,
    ):
        self.members = members
        self.similarity = similarity
        self.layouts = stored(
            members.groupBy("family").agg(_block_layout(_member_kind()))
        )
        self.answers = stored(
            _compare_leaders(sets, self.layouts, candidates, similarity)
        )

    def spanning_links(self) -> DataFrame:
        """Return ``src``, ``dst`` links with the same connected components as all links within and between families."""
        family_pairs = self.answers.union(
            self._own_answers("layout.blocks > layout.tight_blocks")
        )
        tiles = _open_tiles(family_pairs, self._blocks(self.members, "node"))
        derived_links = _summarise_tiles(
            tiles, derive_links, self.similarity, "src", "dst"
        )
        return derived_links.union(
            self.answers.filter("is_linked").select("left", "right")
        )

    def link_counts(self, copies: DataFrame) -> DataFrame:
        """For each linked ``set``, return the total ``copies`` of its neighbours as ``links``.

        Counting must also compare tight members, so its cost is quadratic in the family size.
        """
        family_pairs = self.answers.union(
            self._own_answers("layout.radius > 0")
        ).withColumn("is_linked", lit(False))
        tiles = _open_tiles(
            family_pairs,
            self._blocks(self.members.join(copies, "set"), "set", "copies"),
        )
        counts = _summarise_tiles(tiles, derive_counts, self.similarity, "set", "links")
        return counts.groupBy("set").agg(F.sum("links").alias("links"))

    def _own_answers(self, condition: str) -> DataFrame:
        """Pair each family that matches ``condition`` with itself, using an empty gap."""
        matching = self.layouts.filter(condition)
        return matching.selectExpr(
            "family",
            "layout",
            "family",
            "layout",
            "CAST(array() AS array<long>)",
            "true",
        )

    def _blocks(self, members: DataFrame, *columns: str) -> DataFrame:
        kind = _member_kind()
        bounds = expr("array(0, layout.tight_blocks, layout.first_late, layout.blocks)")
        block = bounds[kind] + pmod(xxhash64("set"), bounds[kind + 1] - bounds[kind])
        blocks = lookup_join(members, self.layouts, "family", "inner").groupBy(
            "family", block.alias("block")
        )
        return stored(
            blocks.agg(collect_list(struct(*columns, "size", "delta")).alias("members"))
        )


def derive_links(
    left: pa.StructArray, right: pa.StructArray, is_similar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning links between the nodes of two blocks."""
    left_idx, right_idx = np.nonzero(is_similar)
    nodes, node_idx = np.unique(
        np.concatenate([block.field("node") for block in (left, right)]),
        return_inverse=True,
    )
    roots = nodes[
        find_component_roots(
            len(nodes), node_idx[left_idx], node_idx[len(left) + right_idx]
        )
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def derive_counts(
    left: pa.StructArray, right: pa.StructArray, is_similar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the linked sets of two blocks, and the number of copies each links to in the other block."""
    if left.field("set").equals(right.field("set")):
        is_similar = np.triu(is_similar, 1)
    left_copies, right_copies = (
        block.field("copies").to_numpy() for block in (left, right)
    )
    counts = np.concatenate([is_similar @ right_copies, left_copies @ is_similar])
    return (
        np.concatenate([left.field("set"), right.field("set")])[counts > 0],
        counts[counts > 0],
    )


def compute_similarity_mask(
    left: pa.StructArray, right: pa.StructArray, gap: pa.Array, similarity: Similarity
) -> np.ndarray:
    """Return a boolean matrix of similar member pairs, computed from their deltas and the gap between their leaders."""
    gap = gap.to_numpy()

    def compute_gap_adjustments(block: pa.StructArray) -> np.ndarray:
        # Each delta shingle adds 1 to the symmetric difference, or subtracts 1 if it is also in the gap.
        member_idx, shingles = explode_lists(block.field("delta"))
        return np.bincount(
            member_idx, np.where(np.isin(shingles, gap), -1, 1), len(block)
        ).astype(np.int64)

    signed_overlap = count_shared_values(
        left.field("delta"), right.field("delta"), negative=gap
    )
    diff_sizes = (
        len(gap)
        + np.add.outer(compute_gap_adjustments(left), compute_gap_adjustments(right))
        - 2 * signed_overlap
    )
    return similarity.allows(
        diff_sizes,
        np.add.outer(left.field("size").to_numpy(), right.field("size").to_numpy()),
    )


def _summarise_tiles(
    tiles: DataFrame, summarise: Callable, similarity: Similarity, *columns: str
) -> DataFrame:
    """Apply ``summarise`` to each tile's two blocks and their similarity mask, returning integer columns."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = ([cell.values for cell in row] for row in zip(*batch.columns))
            results = [
                summarise(
                    left, right, compute_similarity_mask(left, right, gap, similarity)
                )
                for left, right, gap in rows
            ]
            yield pa.record_batch(
                [np.concatenate(values) for values in zip(*results)], list(columns)
            )

    return tiles.mapInArrow(
        summarise_batches, ", ".join(f"{name} long" for name in columns)
    )


def _member_kind() -> Column:
    return (
        when(col("node") == col("family"), TIGHT)
        .when(col("is_late"), LATE)
        .otherwise(LOOSE)
    )


def _block_layout(kind: Column) -> Column:
    """Aggregate a family's block boundaries (tight, loose, then late), maximum delta length and maximum set size."""
    weight = (1 + size("delta") / SHINGLES_PER_MEMBER) / BLOCK_MEMBERS
    tight, loose, late = (
        ceil(F.sum(when(kind == block_kind, weight).otherwise(0)))
        for block_kind in KINDS
    )
    return struct(
        tight.alias("tight_blocks"),
        (tight + loose).alias("first_late"),
        (tight + loose + late).alias("blocks"),
        F.max(size("delta")).alias("radius"),
        F.max("size").alias("largest"),
    ).alias("layout")


def _compare_leaders(
    sets: DataFrame, families: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute each candidate pair's ``gap``, pruning pairs where the triangle inequality rules out any member link.

    Parity bitmaps prune most pairs that only share a passage, before the full shingle sets are joined.
    """

    def may_link(gap_size: Column) -> Column:
        min_diff_size = (
            gap_size - col("left_layout.radius") - col("right_layout.radius")
        )
        return similarity.allows(
            min_diff_size, expr("left_layout.largest + right_layout.largest")
        )

    summaries = families.join(sets.selectExpr("set AS family", "parity"), "family")
    pairs = _join_pair_details(candidates, summaries).filter(
        may_link(difference_lower_bound("left_parity", "right_parity"))
    )
    pairs = _join_pair_details(pairs, sets.select("set", "shingles"))
    # The explode stops Spark from inlining the set difference into the filter and computing it twice.
    pairs = pairs.withColumn(
        "gap", explode(array(_symmetric_difference("left_shingles", "right_shingles")))
    )
    gap_size = size("gap").cast("long")
    combined_size = size("left_shingles").cast("long") + size("right_shingles")
    return pairs.filter(may_link(gap_size)).select(
        "left",
        "left_layout",
        "right",
        "right_layout",
        "gap",
        similarity.allows(gap_size, combined_size).alias("is_linked"),
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs,
            details.toDF(side, *(f"{side}_{name}" for name in details.columns[1:])),
            side,
            "inner",
        )
    return pairs


def _open_tiles(answers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the block pairs to compare, skipping late-late pairs and the tight-tight pairs of linked leaders."""
    left_blocks = answers.withColumn(
        "left_block", expr("explode(sequence(0L, left_layout.blocks - 1))")
    ).selectExpr(
        "*",
        """greatest(if(is_linked AND left_block < left_layout.tight_blocks, right_layout.tight_blocks, 0),
                    if(left = right, left_block, 0)) AS first_partner""",
        "if(left_block < left_layout.first_late, right_layout.blocks, right_layout.first_late) - 1 AS last_partner",
    )
    left_blocks = left_blocks.filter("first_partner <= last_partner")
    left_blocks = lookup_join(
        left_blocks,
        blocks.toDF("left", "left_block", "left_members"),
        ["left", "left_block"],
        "inner",
    )
    tiles = left_blocks.withColumn(
        "right_block", expr("explode(sequence(first_partner, last_partner))")
    )
    tiles = lookup_join(
        tiles,
        blocks.toDF("right", "right_block", "right_members"),
        ["right", "right_block"],
        "inner",
    )
    return tiles.select("left_members", "right_members", "gap")


def _symmetric_difference(left_col: str, right_col: str) -> Column:
    return concat(array_except(left_col, right_col), array_except(right_col, left_col))
