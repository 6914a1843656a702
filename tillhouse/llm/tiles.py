"""Compare bucket members pairwise in tiles of bounded size, without materializing the pairs as rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import explode_lists, sorted_distinct
from tillhouse.operators.joins import lookup_join

_VALUES_PER_CHUNK = 4096


def split_buckets(
    entries: DataFrame, bucket_col: str, group_col: str, part_size: int
) -> DataFrame:
    """Hash-partition each bucket's entries into ``parts`` of about ``part_size`` rows.

    Entries in the same group don't need to be compared, so single-group buckets are dropped. If a bucket's
    largest group fills at least an eighth of a part, the first ``settled_parts`` parts are reserved for it.
    """
    largest = F.max(struct("count", group_col))
    settled_count = when(8 * largest["count"] >= part_size, largest["count"]).otherwise(
        0
    )
    settled_parts = ceil(settled_count / part_size)
    group_counts = entries.groupBy(bucket_col, group_col).count()
    layout = group_counts.groupBy(bucket_col).agg(
        count("*").alias("groups"),
        when(settled_count > 0, largest[group_col]).alias("settled_group"),
        settled_parts.alias("settled_parts"),
        (settled_parts + ceil((F.sum("count") - settled_count) / part_size)).alias(
            "parts"
        ),
    )
    row_hash = xxhash64(*entries.columns)
    first_mixed_part = col("settled_parts")
    mixed_part = first_mixed_part + pmod(row_hash, col("parts") - first_mixed_part)
    part = when(
        col(group_col) == col("settled_group"), pmod(row_hash, first_mixed_part)
    ).otherwise(mixed_part)
    multi_group_entries = lookup_join(
        entries, layout.filter("groups > 1"), bucket_col, "inner"
    )
    return multi_group_entries.withColumn("part", part).drop("groups", "settled_group")


def map_tiles(
    entries: DataFrame,
    bucket_col: str,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Pair each bucket's parts into tiles, repartition by tile and apply ``compare``.

    Each part is paired with itself and every other part, unless both are among the ``settled_parts``.
    ``compare`` receives batches of complete tiles, sorted by the ``tile`` column. ``is_pair`` marks
    tiles with two distinct parts, and ``is_right`` marks the entries of the second part.
    """
    partner_parts = expr(
        "sequence(if(part < settled_parts, settled_parts, 0), parts - 1)"
    )
    replicated = entries.withColumn("other", explode(partner_parts)).drop(
        "settled_parts", "parts"
    )
    part, other_part = col("part"), col("other")
    tile_id = xxhash64(bucket_col, least(part, other_part), greatest(part, other_part))
    tiles = replicated.withColumns(
        {"tile": tile_id, "is_pair": part != other_part, "is_right": part > other_part}
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(batch)

    partitioned = (
        tiles.drop("part", "other")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_right")
    )
    return partitioned.mapInArrow(compare_batches, schema)


def count_shared_values(
    left: pa.Array, right: pa.Array, negative: np.ndarray | tuple = ()
) -> np.ndarray:
    """Count the values shared by each pair of left and right lists. Values in ``negative`` count as -1."""
    sides = [explode_lists(lists) for lists in (left, right)]
    common = np.intersect1d(
        *(sorted_distinct(values) for _, values in sides), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _VALUES_PER_CHUNK):
        values = common[start : start + _VALUES_PER_CHUNK]
        left_matrix, right_matrix = (
            _incidence_matrix(*side, size, values)
            for side, size in zip(sides, counts.shape)
        )
        left_matrix[:, np.isin(values, negative)] *= -1
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's connected component, given links from ``left`` to ``right``.

    Linking each node to its root gives the same components as the full set of links.
    """
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _incidence_matrix(
    row_idx: np.ndarray, entries: np.ndarray, row_count: int, values: np.ndarray
) -> np.ndarray:
    col_idx = np.minimum(np.searchsorted(values, entries), len(values) - 1)
    is_match = values[col_idx] == entries
    matrix = np.zeros((row_count, len(values)), np.float32)
    matrix[row_idx[is_match], col_idx[is_match]] = 1
    return matrix


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles by buffering each batch's last tile, which may continue in the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        buffered = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from buffered
