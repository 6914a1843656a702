"""Test batch tokenization against the reference tokenizer, and verify that sequence packing is lossless."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    rows_for,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from tillhouse.llm.tokens import BatchTokenizer, read_tokenizer_definition

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\ufffc",
    "  ",
    "'s",
    "'",
    "ll",
    *"éàя語😀1x!",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_batch_tokenizer_matches_reference_tokenizer(tokenizer_file, ids_of):
    rng = random.Random(1)
    tokenizer = BatchTokenizer(read_tokenizer_definition(tokenizer_file))
    random_texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=rng.randrange(12)))
        for _ in range(5000)
    ]
    unicode_texts = [
        f"a{c}b {c}1 {c}{c} !{c} "
        for c in map(chr, [*range(0x600), *range(0x2000, 0x2030)])
    ]
    for texts in (
        [
            *random_texts,
            *unicode_texts,
            " " * 100_000 + "x",
            Path(__file__).read_text(),
        ],
        [None, ""],
    ):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(ids_of, texts)
        )


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(
            str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
        )


@settings(deadline=None, database=None)
@given(strategies.dictionaries(strategies.integers(1, 24), strategies.integers(1, 20)))
def test_histogram_packing_matches_sequential_packing(histogram):
    expected_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        expected_lengths.sort()
        expected_lengths.append(
            length
            + (
                expected_lengths.pop(0)
                if expected_lengths and expected_lengths[0] + length <= 24
                else 0
            )
        )

    packed_counts, actual_lengths = Counter(), []
    for pattern in shortest_pack_first(histogram, 24):
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
        actual_lengths += [
            sum(length * repeats for length, repeats in pattern.runs)
        ] * pattern.count
    assert packed_counts == histogram and sorted(actual_lengths) == sorted(
        expected_lengths
    )


def test_packing_plan_size_is_bounded_for_large_counts():
    assert (
        len(
            shortest_pack_first(
                {length: 10**12 // length for length in range(1, 257)}, 256
            )
        )
        <= 3 * 256
    )


def test_sequences_contain_every_token_exactly_once(
    spark, tokenizer_file, ids_of, spread_out
):
    rows = EDGE_CASE_ROWS + rows_for(prose(n, n) for n in range(150))
    pieces_df = tokenize_and_split(
        documents(spark, rows), tokenizer_file, end_id=1, capacity=128
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, 128)).collect()

    expected, actual = Counter(), Counter()
    for doc_id, text, *_ in rows:
        ids = [*ids_of(text), 1]
        expected.update(
            (doc_id, *ids[start : start + 128]) for start in range(0, len(ids), 128)
        )
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 128
        actual.update(
            (doc_id, *ids[start:end])
            for doc_id, (start, end) in zip(
                sequence.doc_ids, pairwise([*sequence.offsets, 128])
            )
        )
    assert actual == expected
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(128 - sequence.length for sequence in sequences) < 5 * 128


def test_job_reports_checksums_and_packs_efficiently(spark, sample_dir, ids_of):
    texts = dict(
        queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    )
    token_ids = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts.items()
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids[piece.doc_id]),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(map(len, token_ids.values()))
        == sum(sequence_lengths.values())
        > 0.97 * 2048 * len(sequence_lengths)
    )


def test_packing_handles_empty_input_and_enforces_capacity(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), tokenizer_file, end_id=1)
        ).collect()
        == []
    )
    single_piece_df = (
        with_conflicting_columns(make_df(spark, "doc_id long, n long", [(1, 9)]))
        .drop("length")
        .withColumnRenamed("n", "length")
    )
    assert collect_sorted_rows(
        pack_pieces(single_piece_df, 9).select("lot", "sequence_id", "offset")
    ) == [("extra", 0, 0)]
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(single_piece_df, 8)
