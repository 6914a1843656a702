"""Language-agnostic text features: character class ratios, word statistics and repetition."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.arrays import (
    HashedWords,
    sorted_distinct,
    iter_text_slices,
    concat_utf8_bytes,
    hash_shingles,
)

# The ASCII characters in each class. All other bytes fall into a separate class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n\r",
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes": "\"'()-",
    "symbols": "#$%&*+=@^_~`",
    "markup": "|<>[]{}/\\",
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "other_bytes",
    "short_words",
    "long_words",
    "distinct_words",
    "stutters",
    "repeated_triples",
    "word_count",
    "word_length",
)


def text_features(text: Column | str) -> Column:
    """Compute a feature vector over the full text, in ``FEATURE_NAMES`` order. Null or empty text gives all zeros.

    Ratios are square-root transformed and magnitudes are log transformed, to suit a linear model.
    """
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_id, characters in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = []
        for text_slice in iter_text_slices(texts):
            words, (data, offsets) = HashedWords(texts[text_slice]), concat_utf8_bytes(
                texts[text_slice]
            )
            for (start, end), word_slice in zip(pairwise(offsets), words.per_text):
                class_ratios = np.bincount(
                    byte_to_class, np.bincount(data[start:end], minlength=256)
                ) / max(end - start, 1)
                rows.append(
                    np.append(
                        np.sqrt(class_ratios),
                        _word_features(
                            words.hashes[word_slice], words.lengths[word_slice]
                        ),
                    )
                )
        return pa.array([row.tolist() for row in rows], pa.list_(pa.float32()))

    return extract_features(text)


def _word_features(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    word_count = max(len(hashes), 1)
    trigrams = hash_shingles(hashes, 3)
    counts = [
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths >= 16),
        len(sorted_distinct(hashes)),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        len(trigrams) - len(sorted_distinct(trigrams)),
    ]
    return np.append(
        np.sqrt(np.divide(counts, word_count)),
        np.log1p([len(hashes), lengths.sum() / word_count]),
    )
