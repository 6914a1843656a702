"""Word shingle sets and prefix filtering for set similarity search.

Shingles are 64-bit hashes. If all sets are sorted in one global order, two similar sets must share a
shingle near the start of both. Any order gives exact results; sorting common shingles last keeps
boilerplate out of the prefixes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, bit_count, floor, lit, zip_with

from tillhouse.llm.arrays import (
    HashedWords,
    to_list_array,
    sorted_distinct,
    iter_text_slices,
    hash_shingles,
)

# A prefix token packs a shingle's frequency level above 59 bits of its hash, so rare tokens sort first.
LEVEL_SHIFT = 59
FIRST_COMMON_TOKEN = 1 << LEVEL_SHIFT
# Shingles per extra prefix token. Each extra token raises the minimum prefix overlap of similar sets by one.
SHINGLES_PER_SPARE = 32
PARITY_BITS = 4096

_COUNTERS_PER_ROW = 1 << 12


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``shared / total``, with bounds computed in exact integer arithmetic."""

    shared: int
    total: int

    @classmethod
    def of(cls, threshold: float) -> "Similarity":
        """Create a ``Similarity`` from a decimal threshold, such as 0.8."""
        if not 0 < threshold <= 1:
            raise ValueError("A similarity must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def least_size(self, size):
        """Return the minimum size of a set that can be similar to one of ``size``."""
        return -(-size * self.shared // self.total)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: the most elements a similar set can lack, plus one, plus the extra tokens."""
        return size - self.least_size(size) + 1 + size // SHINGLES_PER_SPARE

    def least_shared_tokens(self, size: Column) -> Column:
        """Return the minimum number of prefix tokens a set shares with any similar set."""
        return 1 + floor(size * self.shared / (self.total * SHINGLES_PER_SPARE))

    def least_overlap(self, combined_size):
        """Return the minimum intersection size of two similar sets whose sizes sum to ``combined_size``."""
        return -(-combined_size * self.shared // (self.total + self.shared))

    def allows(self, diff_size, combined_size):
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return diff_size * (self.total + self.shared) <= combined_size * (
            self.total - self.shared
        )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing."""
    for text_slice in iter_text_slices(texts):
        words = HashedWords(pc.ascii_lower(texts[text_slice]))
        for word_slice in words.per_text:
            yield sorted_distinct(hash_shingles(words.hashes[word_slice], width))


def with_shingle_sets(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its ``shingles`` and a ``parity`` bitmap marking the hash bins with an odd count."""

    def compute_parity(hashes: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.bincount(_counter_index(hashes, PARITY_BITS), minlength=PARITY_BITS) % 2
        ).view(np.int64)

    @arrow_udf("shingles array<long>, parity array<long>")
    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = [hashes.view(np.int64) for hashes in shingle_sets(texts, width)]
        fields = {
            "shingles": to_list_array(sets),
            "parity": to_list_array(list(map(compute_parity, sets))),
        }
        return pa.record_batch(fields).to_struct_array()

    return df.withColumn("built", build_shingle_sets("text")).select(
        *df.drop("text").columns, "built.*"
    )


def difference_lower_bound(left_col: str, right_col: str) -> Column:
    """Return the Hamming distance of two parity bitmaps.

    Each shingle flips one bit, so this is a lower bound on the size of the sets' symmetric difference.
    """
    bit_counts = zip_with(
        left_col, right_col, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return aggregate(bit_counts, lit(0).cast("long"), lambda total, bits: total + bits)


def set_profiles(
    df: DataFrame, width: int, similarity: Similarity, num_counters: int
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, 128-bit ``fingerprint`` and token ``prefix``."""
    levels = df.sparkSession.sparkContext.broadcast(
        frequency_levels(df, width, num_counters)
    )

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes, digests, prefixes = [], [], []
            for hashes in shingle_sets(batch["text"], width):
                level = levels.value[_counter_index(hashes, num_counters)].astype(
                    np.uint64
                )
                tokens = np.sort(level << LEVEL_SHIFT | hashes >> (64 - LEVEL_SHIFT))
                sizes.append(len(hashes))
                digests.append(
                    hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                )
                prefixes.append(
                    tokens[: similarity.prefix_length(len(hashes))].astype(np.int64)
                )
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(
                {
                    **passthrough,
                    "size": sizes,
                    "fingerprint": digests,
                    "prefix": to_list_array(prefixes),
                }
            )

    passthrough_ddl = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        build_profiles,
        f"{passthrough_ddl}, size long, fingerprint binary, prefix array<long>",
    )


def frequency_levels(df: DataFrame, width: int, num_counters: int) -> np.ndarray:
    """Estimate shingle document frequencies with hashed counters, and return a log-scale level per counter.

    ``num_counters`` must be a power of two. Level 0 is within the noise caused by hash collisions
    between rare shingles, and each higher level represents twice as many texts.
    """
    if num_counters < _COUNTERS_PER_ROW or num_counters & (num_counters - 1):
        raise ValueError(
            f"The number of counters must be a power of two, and at least {_COUNTERS_PER_ROW}"
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for batch in batches:
            for hashes in shingle_sets(batch["text"], width):
                counts[_counter_index(hashes, num_counters)] += 1
        table = counts.reshape(-1, _COUNTERS_PER_ROW)
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        packed_counts = [
            table[row].astype(np.min_scalar_type(table[row].max())).tobytes()
            for row in nonzero_rows
        ]
        yield pa.record_batch(
            {"row": nonzero_rows, "counts": pa.array(packed_counts, pa.binary())}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS_PER_ROW)
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                total += np.frombuffer(counts, f"u{len(counts) // _COUNTERS_PER_ROW}")
        yield pa.record_batch(
            {"row": batch["row"][:1], "counts": [total.astype(np.float32).tobytes()]}
        )

    schema = "row long, counts binary"
    partial_counts = df.select("text").mapInArrow(count_shingles, schema)
    totals = np.zeros(
        (num_counters // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.float32
    )
    for row, counts in (
        partial_counts.groupBy("row").applyInArrow(merge_counts, schema).collect()
    ):
        totals[row] = np.frombuffer(counts, np.float32)
    excess = totals.ravel() - np.median(totals)
    noise = max(6 * np.median(np.abs(excess)), 8)
    return np.log2(np.clip(2 * excess / noise, 1, 2**15)).astype(np.uint8)


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_counters - 1)
