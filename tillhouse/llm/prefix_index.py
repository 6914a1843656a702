"""Candidate pair generation from an inverted index over set prefixes, with positional filtering.

Each token's posting list is split into blocks of equal set size, and each block is sorted by the
token's position in its sets. A later position means a smaller maximum overlap. Once one entry fails
the position filter for a probing set, the rest of the block does too and is skipped by binary search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode

from tillhouse.llm.arrays import expand_ranges
from tillhouse.llm.shingles import FIRST_COMMON_TOKEN, Similarity
from tillhouse.llm.tiles import split_buckets, map_tiles

LIST_PART_SIZE = 128


def build_prefix_index(profiles: DataFrame) -> DataFrame:
    """Build index entries (``token``, ``set``, ``size``, ``position``), dropping rare tokens found in only one set.

    The window is safe from skew because the frequency counters show that rare tokens have short posting
    lists. Posting lists of common tokens are unbounded, so they bypass the window.
    """
    entries = profiles.select(
        "set", "size", posexplode("prefix").alias("position", "token")
    )
    is_rare = col("token") < FIRST_COMMON_TOKEN
    rare_entries = entries.filter(is_rare).withColumn(
        "sets", count("*").over(Window.partitionBy("token"))
    )
    return (
        rare_entries.filter("sets > 1")
        .drop("sets")
        .unionByName(entries.filter(~is_rare))
    )


def filter_candidate_sets(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep entries of sets with enough shared tokens for a link, since most long texts share a phrase by chance.

    ``is_late`` flags sets whose shared tokens fail the position filter against any set of equal or greater
    size. Two flagged sets can therefore never be linked.
    """
    min_shared = similarity.least_shared_tokens(col("size"))
    set_window = Window.partitionBy("set")
    is_early = similarity.allows(col("position") - min_shared + 1, col("size"))
    counted = entries.withColumns(
        {
            "tokens": count("*").over(set_window),
            "early": count_if(is_early).over(set_window),
        }
    )
    candidates = counted.filter(col("tokens") >= min_shared)
    return candidates.withColumn("is_late", col("early") < min_shared).drop(
        "tokens", "early"
    )


def candidate_pairs(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``family`` pairs (``left`` < ``right``) whose entries pass the size and position filters.

    Only a family's earliest entry per token and size is needed, so posting lists stay short even with
    many near duplicates.
    """
    earliest_entries = entries.groupBy("token", "family", "size").agg(
        F.min("position").alias("position")
    )

    def probe_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("tile", "size", "position")]
        )
        tile, family, size, position = (
            batch[name].to_numpy() for name in ("tile", "family", "size", "position")
        )
        left, right = (
            family[indices]
            for indices in probe_posting_lists(tile, size, position, similarity)
        )
        pairs = pa.table(
            {"left": np.minimum(left, right), "right": np.maximum(left, right)}
        ).filter(left != right)
        yield from pairs.group_by(["left", "right"], use_threads=False).aggregate(
            []
        ).to_batches()

    posting_lists = split_buckets(earliest_entries, "token", "family", LIST_PART_SIZE)
    return map_tiles(
        posting_lists, "token", probe_batch, "left long, right long"
    ).distinct()


def probe_posting_lists(
    list_ids: np.ndarray, size: np.ndarray, position: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of entries in the same posting list that pass the size and position filters.

    Entries must be sorted by list id, size and position.
    """
    list_index = np.cumsum(np.diff(list_ids, prepend=list_ids[0]) != 0)
    block_keys, block_starts, entry_block = np.unique(
        list_index << 32 | size, return_index=True, return_inverse=True
    )

    first_block = np.searchsorted(
        block_keys, list_index << 32 | similarity.least_size(size)
    )
    probe, block = expand_ranges(first_block, entry_block + 1)
    block_set_size = size[block_starts[block]]
    min_overlap = similarity.least_overlap(size[probe] + block_set_size)
    skip_from = np.searchsorted(
        entry_block << 32 | position,
        (block << 32) + block_set_size - min_overlap,
        "right",
    )
    # Within its own block, an entry is paired only with preceding entries.
    stop = np.where(
        size[probe] - position[probe] >= min_overlap, np.minimum(skip_from, probe), 0
    )
    range_index, candidate = expand_ranges(block_starts[block], stop)
    return probe[range_index], candidate
