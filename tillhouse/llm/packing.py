"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing.

The packing plan is computed from the histogram of piece lengths, which has at most one entry per
possible length regardless of corpus size. The plan is a list of patterns with counts, and each piece
is assigned a slot based on its rank among pieces of the same length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import lengths_to_offsets, expand_ranges, iter_text_slices
from tillhouse.llm.frames import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    materialize_with_row_ids,
    unwrap_rows,
    wrap_rows,
)
from tillhouse.llm.tokens import BatchTokenizer, read_tokenizer_definition
from tillhouse.operators.sequences import with_running_totals
from tillhouse.sources.inputs import create_local_dataframe

SEQUENCE_LENGTH = 2048

_PIECES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``count`` sequences. ``runs`` holds its (piece length, repeat count) pairs."""

    runs: tuple[tuple[int, int], ...]
    count: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (offset within the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32 token ids). The tokenizer file is read on the
    driver and broadcast.

    A null or empty text yields one piece containing only ``end_id``. Long texts are never truncated.
    Duplicate rows and rows with null ids are treated as ordinary documents. Extra columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(definition.value)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], BATCH_BYTES):
                token_ids, offsets = tokenizer.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
                yield from _build_piece_batches(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and are filled contiguously from
    offset 0. Pieces of equal length are ranked by a hash of id and start, so results are deterministic.
    Duplicate rows and rows with null ids each get their own slot. Raises ``ValueError`` if a length is
    null or outside 1 to ``capacity``. Other columns pass through unless they share a name with an output
    column. Empty input produces an empty result.
    """
    rows = materialize_with_row_ids(
        wrap_rows(pieces, "length", xxhash64("doc_id", "start").alias("lot")), "piece"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length between 1 and {capacity}"
        )

    schema = "length long, first_rank long, stop_rank long, first_sequence long, sequences long, first_offset long"
    # At most three patterns per length, each with fewer than sqrt(2 * capacity) runs.
    runs = create_local_dataframe(
        pieces.sparkSession,
        _iter_pattern_runs(shortest_pack_first(histogram, capacity)),
        schema,
    )
    ranked = with_running_totals(
        rows.drop("original"),
        ["length"],
        ["lot", "piece"],
        {"rank": lit(1).cast("long")},
    )
    assignments = (
        ranked.join(broadcast(runs), "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) % sequences AS sequence_id",
            "first_offset + ((rank - first_rank) DIV sequences) * length AS offset",
        )
    )
    return unwrap_rows(
        rows.select("piece", "original").join(assignments, "piece"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, unpadded ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the packs with the most free space, opening new packs for the remainder.

    Identical packs are tracked as one pattern, which is split if there are too few pieces to extend them all.
    """
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]

    def extend_pattern(
        runs: tuple, free_space: int, length: int, repeats: int, count: int
    ) -> None:
        if repeats and count:
            extended_runs = dict(runs)
            extended_runs[length] = extended_runs.get(length, 0) + repeats
            by_free_space[free_space - repeats * length].append(
                PackingPattern(tuple(extended_runs.items()), count)
            )

    for length, num_pending in sorted(histogram.items(), reverse=True):
        for free_space in range(capacity - 1, length - 1, -1):
            while num_pending and by_free_space[free_space]:
                pattern = by_free_space[free_space].pop()
                num_packed = min(num_pending, pattern.count)
                extend_pattern(pattern.runs, free_space, length, 1, num_packed)
                if num_packed < pattern.count:
                    by_free_space[free_space].append(
                        PackingPattern(pattern.runs, pattern.count - num_packed)
                    )
                num_pending -= num_packed
        full_packs, remainder = divmod(num_pending, capacity // length)
        extend_pattern((), capacity, length, capacity // length, full_packs)
        extend_pattern((), capacity, length, remainder, 1)
    return [pattern for patterns in by_free_space for pattern in patterns]


def _iter_pattern_runs(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield each run of each pattern, with the 1-based rank range of the pieces assigned to it."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + repeats * pattern.count
            yield {
                "length": length,
                "first_rank": first_rank,
                "stop_rank": next_rank[length],
                "first_sequence": sequence_id,
                "sequences": pattern.count,
                "first_offset": offset,
            }
            offset += repeats * length
        sequence_id += pattern.count


def _build_piece_batches(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> list[pa.RecordBatch]:
    doc_index, piece_index = expand_ranges(
        np.zeros_like(doc_tokens), -(-doc_tokens // capacity)
    )
    start = piece_index * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)
    data = token_ids.astype("<u4", copy=False)
    byte_offsets = (4 * lengths_to_offsets(length)).astype(np.int32)
    blobs = pa.Array.from_buffers(
        pa.binary(), len(length), [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    )
    columns = {
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_index],
        "ids": blobs,
    }
    return pa.table({"doc_id": doc_ids.take(doc_index), **columns}).to_batches(
        _PIECES_PER_BATCH
    )
