"""Batch tokenization using a byte-level BPE tokenizer file."""

import json
import re
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm.arrays import is_space, lengths_to_offsets, concat_utf8_bytes

# The pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in byte-level vocabularies. The rest map to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Latin, Greek, Cyrillic and common punctuation, whose classes don't depend on a library's Unicode version.
STABLE_CHARACTERS = r"\x00-\x{052F}\x{2010}-\x{2027}"
MAX_PLAIN_BYTES = 256

_SEPARATOR = "\N{OBJECT REPLACEMENT CHARACTER}"
_ID_LISTS = pa.list_(pa.uint32())


class BatchTokenizer:
    """Produces the same ids as ``tokenizers`` with ``add_special_tokens=False``, several times faster.

    No token spans the boundary between a word and the whitespace after it, so texts are split there and
    each distinct chunk is encoded once. Plain chunks use ``tiktoken`` with the file's vocabulary. Long
    chunks, and those containing other scripts or the text of a special token, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._general = Tokenizer.from_str(definition)
        special_tokens = [
            token.content for token in self._general.get_added_tokens_decoder().values()
        ]
        self._needs_general = "|".join(
            [f"[^{STABLE_CHARACTERS}]", *map(re.escape, special_tokens)]
        )

        remapped_codepoints = count(0x100)
        codepoint_to_byte = {
            byte if byte in PRINTABLE_BYTES else next(remapped_codepoints): byte
            for byte in range(256)
        }
        vocab = self._general.get_vocab()
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
            for token in vocab.keys() - special_tokens
        }
        self._separator_id = max(vocab.values()) + 1
        self._plain = tiktoken.Encoding(
            "plain",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self._separator_id},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offset of each text. Nulls are treated as empty."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        needs_fallback = pc.match_substring_regex(
            chunks.dictionary, self._needs_general
        ).to_numpy(zero_copy_only=False)
        needs_fallback |= (
            pc.binary_length(chunks.dictionary).to_numpy() > MAX_PLAIN_BYTES
        )
        plain, fallback = (
            chunks.dictionary.filter(mask).to_numpy(zero_copy_only=False)
            for mask in (~needs_fallback, needs_fallback)
        )
        encoded = pa.concat_arrays(
            [self._encode_plain(plain), self._encode_rare(fallback)]
        )
        encoded_idx = (
            np.where(
                needs_fallback,
                len(plain) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        ids = encoded.take(encoded_idx).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[chunk_offsets],
        )

    def _encode_plain(self, chunks: np.ndarray) -> pa.Array:
        ids = self._plain.encode_to_numpy(
            _SEPARATOR.join(["", *chunks, ""]), allowed_special="all"
        )
        separators = np.flatnonzero(ids == self._separator_id)
        return pa.ListArray.from_arrays(
            separators - np.arange(len(separators)),
            np.delete(ids, separators),
            _ID_LISTS,
        )

    def _encode_rare(self, chunks: np.ndarray) -> pa.Array:
        return pa.array(
            [
                self._general.encode(chunk, add_special_tokens=False).ids
                for chunk in chunks
            ],
            _ID_LISTS,
        )


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file, raising ``ValueError`` if ``BatchTokenizer`` would not match ``tokenizers`` on it."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    merged_tokens = ("".join(pair).replace(" ", "") for pair in model.get("merges", ()))
    ids = [model["vocab"].get(token, -1) for token in merged_tokens]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or model.get("end_of_word_suffix")
    )
    if not ids or ids != sorted(ids) or not uses_byte_level_regex or alters_text:
        raise ValueError(
            "Expected a byte-level BPE tokenizer that leaves text as it is and numbers merges in order"
        )
    return definition


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each ASCII space known to follow non-whitespace; return the chunks and per-text offsets."""
    data, offsets = concat_utf8_bytes(texts)
    spaces = np.flatnonzero(is_space(data[2:])) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    # Neither visible ASCII nor the two-byte characters from U+00C0 up include any whitespace.
    is_boundary[spaces] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)
