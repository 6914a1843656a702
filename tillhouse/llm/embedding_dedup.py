"""Near-duplicate detection for embeddings using spherical-cap filters.

Each distinct vector is assigned to every filter whose direction is close to it. Only vectors that
share a filter are compared, in tiles of bounded size. A tile emits one row per vector, with a link
count and an edge to its component root, so clusters are never expanded into pairs.

A dense cluster of near duplicates would still have quadratic cost. However, all vectors within half
the threshold angle of a common centre are linked to each other. Such a *ball* is counted in
aggregate, and its members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.frames import (
    stored,
    materialize_and_clean_up,
    materialize_with_row_ids,
)
from tillhouse.llm.product_codes import CapFilters, normalize_rows
from tillhouse.llm.tiles import (
    split_buckets,
    find_component_roots,
    map_tiles,
    count_shared_values,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join, semi_join

_VECTOR_BATCH_SIZE = 1000
_SMALL_TILE_SIZE = 16
_ROUNDING_TOLERANCE = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    recall: float = 0.999,
    part_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``min_cosine``.

    Every link is verified in double precision. A pair exactly at the threshold is found with probability
    of about ``recall``, and more similar pairs with higher probability. Returns one row per input row:
    ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether the row has that id).

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked to each
    other and get the same ``kept`` value. Rows with a null id are linked normally but ignored when choosing
    the component id. Extra columns are ignored, and empty input produces an empty result.
    """
    return materialize_and_clean_up(
        lambda: _assign_components(embeddings, min_cosine, recall, part_size, seed)
    )


def _assign_components(
    embeddings: DataFrame, min_cosine: float, recall: float, part_size: int, seed: int
) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = struct(
        xxhash64("label", vector).alias("high"), xxhash64(vector, "label").alias("low")
    )

    # Only this table stores the vectors. Downstream tables reference them by ``node`` id.
    grouped = embeddings.filter(is_valid).groupBy("label", "embedding")
    distinct = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    distinct = materialize_with_row_ids(distinct.withColumn("digest", digest), "node")
    max_label_size = (
        distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    cap_filters = CapFilters.sized_for(max_label_size, min_cosine, recall, seed)
    entries = materialize_and_clean_up(
        lambda: _find_shared_filter_entries(distinct, cap_filters)
    )
    ball_members = stored(
        _find_ball_members(
            distinct, entries.filter(col("size") > part_size // 8), min_cosine
        )
    )
    links = stored(
        _find_links_between_balls(
            distinct, _with_ball(entries, ball_members), min_cosine, part_size
        )
    )

    components = connected_components(
        links.filter("ball <> root").selectExpr("ball AS src", "root AS dst").distinct()
    )
    nodes = _with_ball(
        distinct.select("node", "digest", "copies", "least_id"), ball_members
    )
    balls = nodes.groupBy("ball").agg(F.sum("copies").alias("members"))
    balls = stored(
        balls.join(components.selectExpr("node AS ball", "group_id"), "ball", "left")
    )
    nodes = lookup_join(
        nodes, links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    node_exprs = (
        "coalesce(group_id, ball) AS root",
        "members - 1 + coalesce(links, 0) AS links",
    )
    nodes = stored(
        lookup_join(nodes, balls, "ball").selectExpr("digest", "least_id", *node_exprs)
    )
    component_ids = nodes.groupBy("root").agg(F.min("least_id").alias("name"))

    rows = embeddings.select("vec_id", when(is_valid, digest).alias("digest"))
    clustered = lookup_join(
        rows, lookup_join(nodes, component_ids, "root"), "digest"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "bigint(coalesce(name, vec_id)) AS component_id",
    )
    return clustered.withColumn("kept", expr("vec_id <=> component_id"))


def _find_shared_filter_entries(nodes: DataFrame, cap_filters: CapFilters) -> DataFrame:
    """Return one row per ``node`` and shared ``filter``, with the filter's ``size`` and ``first`` node.

    Most filters contain a single vector and are dropped here, while the rows are still narrow. Shared
    filters are materialized before the join so that Spark knows their size when choosing a join strategy.
    """
    assigned = stored(
        nodes.select(
            "node", "label", _assign_filters("embedding", cap_filters).alias("caps")
        )
    )
    entries = assigned.withColumn("cap", explode("caps")).select(
        "node", xxhash64("label", "cap").alias("filter")
    )
    filters = entries.groupBy("filter").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    return lookup_join(entries, stored(filters.filter("size > 1")), "filter", "inner")


def _find_ball_members(
    nodes: DataFrame, dense_entries: DataFrame, min_cosine: float
) -> DataFrame:
    """Map each ``node`` to the first node of its largest filter (``ball``), if within half the threshold angle."""
    candidates = stored(
        dense_entries.groupBy("node").agg(
            max_by("first", struct("size", "first")).alias("ball")
        )
    )
    centres = semi_join(
        nodes.selectExpr("node AS ball", "embedding AS centre"), candidates, "ball"
    )
    pairs = lookup_join(
        candidates.join(nodes.select("node", "embedding"), "node"),
        centres,
        "ball",
        "inner",
    )

    @arrow_udf("double")
    def cosine_similarity(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        normalized = (
            normalize_rows(np.array([left.values, right.values]))
            for left, right in zip(lefts, rights)
        )
        return pa.array([left @ right for left, right in normalized], pa.float64())

    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    return pairs.filter(
        cosine_similarity("embedding", "centre") >= half_angle_cosine
    ).select("node", "ball")


def _with_ball(rows: DataFrame, ball_members: DataFrame) -> DataFrame:
    """Add the ``ball`` column, defaulting to the node's own id if it belongs to no ball."""
    return rows.join(ball_members, "node", "left").withColumn(
        "ball", coalesce("ball", "node")
    )


def _find_links_between_balls(
    nodes: DataFrame, entries: DataFrame, min_cosine: float, part_size: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its link count (``links``), ``ball`` and root's ball (``root``).

    Each vector carries only the filters it shares with another ball, since no other filter can be a
    pair's first shared filter.
    """
    assignments = split_buckets(
        entries.select("node", "filter", "ball"), "filter", "ball", part_size
    )
    assignments = assignments.groupBy("node").agg(
        collect_list(struct(*assignments.drop("node").columns)).alias("seats")
    )
    members = (
        nodes.select("node", "copies", "embedding")
        .join(stored(assignments), "node")
        .select("*", inline("seats"))
    )
    members = members.withColumn(
        "earlier", F.filter("seats.filter", lambda cap: cap < col("filter"))
    ).drop("seats")

    def verify_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if results := list(_verify_tiles(batch, min_cosine)):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))),
                ["node", "links", "ball", "root"],
            )

    return map_tiles(
        members, "filter", verify_batch, "node long, links long, ball long, root long"
    )


def _assign_filters(embedding_col: str, cap_filters: CapFilters) -> Column:
    @arrow_udf("array<long>")
    def decode(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        rows = []
        filters = []
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            for chunk in np.array_split(
                indices, -(-len(indices) // _VECTOR_BATCH_SIZE)
            ):
                row, filter_ids = cap_filters.decode(
                    normalize_rows(
                        vectors.take(chunk).flatten().to_numpy().reshape(-1, dim)
                    )
                )
                rows.append(chunk[row])
                filters.append(filter_ids)
        rows = np.concatenate(rows)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)),
            np.concatenate(filters)[np.argsort(rows)],
        )

    return decode(embedding_col)


def _verify_tiles(
    batch: pa.RecordBatch, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's linked nodes, link counts, balls and roots. A pair counts only in its first shared filter."""
    columns = "tile", "node", "ball", "copies", "is_pair", "is_right"
    tile, node, ball, copies, is_pair, is_right = (
        batch[name].to_numpy(zero_copy_only=False) for name in columns
    )
    values = batch["embedding"].flatten().to_numpy()
    offsets = lengths_to_offsets(batch["embedding"].value_lengths().to_numpy())
    for start, stop in _find_candidate_tiles(tile, values, offsets, min_cosine):
        count, balls = stop - start, ball[start:stop]
        normalized = normalize_rows(
            values[offsets[start] : offsets[stop]].reshape(count, -1)
        )
        left_count = count - int(np.count_nonzero(is_right[start:stop]))
        lefts = slice(0, left_count)
        rights = slice(left_count if is_pair[start] else 0, count)
        is_similar = (normalized[lefts] @ normalized[rights].T >= min_cosine) & (
            balls[lefts, None] != balls[rights]
        )
        if not is_similar.any():
            continue
        earlier_filters = batch["earlier"][start:stop]
        is_first_filter = (
            count_shared_values(earlier_filters[lefts], earlier_filters[rights]) == 0
        )
        left, right = np.nonzero(
            np.triu(is_similar & is_first_filter, 1 - rights.start)
        )
        right = right + rights.start
        links = np.bincount(left, copies[start + right], count) + np.bincount(
            right, copies[start + left], count
        )
        linked = np.flatnonzero(links)
        roots = find_component_roots(count, left, right)
        yield node[start + linked], links[linked].astype(np.int64), balls[
            linked
        ], balls[roots[linked]]


def _find_candidate_tiles(
    tile: np.ndarray, values: np.ndarray, offsets: np.ndarray, min_cosine: float
) -> list[list[int]]:
    """Return each tile's start and stop indices, pruning small tiles that have no similar pair.

    Most tiles contain a few unrelated vectors, so tiles of the same shape are checked with a single
    batched matrix multiplication.
    """
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(tile)) + 1, [len(tile)]])
    starts, counts = bounds[:-1], np.diff(bounds)
    dims = np.diff(offsets)[starts]
    is_candidate = counts > _SMALL_TILE_SIZE
    for count, dim in set(
        zip(counts[~is_candidate].tolist(), dims[~is_candidate].tolist())
    ):
        indices = np.flatnonzero((counts == count) & (dims == dim))
        vectors = values[offsets[starts[indices], None] + np.arange(count * dim)]
        normalized = normalize_rows(vectors.reshape(-1, dim)).reshape(-1, count, dim)
        cosines = np.triu(normalized @ normalized.transpose(0, 2, 1), 1)
        is_candidate[indices] = (
            cosines.max(axis=(1, 2)) >= min_cosine - _ROUNDING_TOLERANCE
        )
    return np.column_stack([starts, bounds[1:]])[is_candidate].tolist()
