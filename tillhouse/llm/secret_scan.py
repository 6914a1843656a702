"""Detect credentials in text using known patterns and a token randomness score.

Two character-level Markov chains are trained on labelled tokens, one on random strings and one on
ordinary identifiers. A long token is reported if it is much more likely under the random-string chain.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    floor,
    get,
    initcap,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.frames import hash_to_uniform, limit_arrow_batch_size

TOKEN_ALPHABET = ascii_letters + digits + "+/_-"

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
# A finding spans the whole match.
KNOWN_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"

# Common key alphabets: hex, base32, base36, base62, standard and URL-safe base64, and lowercase letters.
KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
    ascii_lowercase,
)
# Common source code words that the model would not learn from a prose corpus.
CODE_WORDS = """
    abstract access account adapter add address application array async attribute base buffer builder cache
    callback channel check class client column command component config connection content context controller
    count create current data database default delete description directory document element enabled engine
    entry environment error event exception execute factory field file filter find format function get group
    handler header helper http image index information input instance interface item java json key label layout
    length level library link list listener load location manager mapping maximum message method model module
    name network node number object option output package page parameter parser path policy process property
    provider public query queue read record reference remove request resource response result schema search
    security server service session set size source state status storage stream string support system table
    target task template test thread timeout transaction type update user utils validate value version view
    widget window worker write
""".split()

# "^" is the start state, before a token's first character.
_MARKOV_STATES = "^" + TOKEN_ALPHABET
_TO_STATE = bytes.maketrans(_MARKOV_STATES.encode(), bytes(range(len(_MARKOV_STATES))))
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "bits": pa.float64()}
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, in bits, of each character transition in random versus ordinary tokens."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> "RandomnessModel":
        """Train both chains on ``token`` and ``is_random`` rows, skipping nulls and out-of-alphabet characters.

        Transitions are counted in Spark; only the two 67x67 count matrices are collected to the driver.
        """
        bigrams = regexp_extract_all(
            concat(lit("^"), "token"), lit(f"(?=([\\{_MARKOV_STATES}]{{2}}))")
        )
        transitions_df = samples.dropna(subset="is_random").select(
            "is_random", explode(bigrams).alias("step")
        )
        counts = np.full((2, len(_MARKOV_STATES), len(_MARKOV_STATES)), smoothing)
        for is_random, (prev_char, next_char), count in (
            transitions_df.groupBy("is_random", "step").count().collect()
        ):
            counts[
                int(is_random),
                _MARKOV_STATES.index(prev_char),
                _MARKOV_STATES.index(next_char),
            ] += count
        ordinary_log_probs, random_log_probs = np.log2(
            counts / counts.sum(axis=2, keepdims=True)
        )
        return cls(random_log_probs - ordinary_log_probs)

    def bits(self, token: str) -> float:
        """Return the token's log-likelihood ratio in bits; positive values suggest a random string."""
        states = np.frombuffer(f"^{token}".encode().translate(_TO_STATE), np.uint8)
        return float(self.log_ratios[states[:-1], states[1:]].sum())


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_bits: float = 16,
) -> DataFrame:
    """Add ``secrets``: the kind, start, end and bits of every finding in ``text``, sorted by start, then kind.

    Offsets are in code points, and the end is exclusive. Known patterns produce the kinds ``assign``
    (from the keyword to the end of its value), ``access`` and ``hex``, which may overlap and have null
    bits. Any other token is reported as ``random`` if it contains a letter, has at least ``min_length``
    characters and scores at least ``min_bits``.

    Rows are processed independently, so duplicate rows get identical results and empty input gives
    empty output. Texts are never truncated; null and empty texts have no findings. All other columns
    pass through, including nulls, except that an existing ``secrets`` column is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    patterns = {
        kind: (re.compile(pattern), *rule)
        for kind, (pattern, *rule) in KNOWN_PATTERNS.items()
    }
    token_pattern = re.compile(f"[{TOKEN_ALPHABET}]{{{min_length},}}")

    def scan_text(text: str) -> Iterator[tuple]:
        reported_mask = bytearray(len(text))
        for kind, (pattern, group, min_secret_length) in patterns.items():
            for match in pattern.finditer(text):
                if len(match[group]) >= min_secret_length:
                    start, end = match.span()
                    reported_mask[start:end] = b"\1" * (end - start)
                    yield kind, start, end, None
        for match in token_pattern.finditer(text):
            bits, (start, end) = model.bits(match[0]), match.span()
            if (
                bits >= min_bits
                and re.search("[A-Za-z]", match[0])
                and not all(reported_mask[start:end])
            ):
                yield RANDOM, start, end, bits

    @arrow_udf("array<struct<kind: string, start: int, end: int, bits: double>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [
            sorted(scan_text(text.as_py() or ""), key=lambda finding: finding[1])
            for text in texts
        ]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    return docs.withColumn("secrets", scan_batch("text"))


def generate_training_samples(
    docs: DataFrame, *, num_docs: int = 1000, generated: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training data for ``RandomnessModel.fit`` when no hand-labelled tokens are available.

    Negative examples are identifiers in common naming styles, built from the words of about ``num_docs``
    documents, plus ``generated`` more built from ``CODE_WORDS``. Positive examples are ``generated`` random keys.
    """
    salt = lit(seed)
    sample_df = docs.filter(
        hash_to_uniform(salt, "doc_id", "text") < num_docs / max(docs.count(), 1)
    )
    trigram_pattern = (
        r"(?<![\w+/=-])(?:[A-Za-z]{1,24}[^\w+/=-]+){2}[A-Za-z]{1,24}(?![\w+/=-])"
    )
    phrases_df = sample_df.select(
        explode(regexp_extract_all("text", lit(trigram_pattern), 0)).alias("phrase")
    )
    corpus_words_df = phrases_df.select(split("phrase", "[^A-Za-z]+").alias("words"))

    def sample_with_replacement(options: Column, count: Column) -> Column:
        return transform(
            sequence(lit(1), count),
            lambda i: _choose_by_hash(options, salt, col("id"), i),
        )

    ids_df = docs.sparkSession.range(generated)
    code_words_df = ids_df.select(
        sample_with_replacement(lit(CODE_WORDS), 2 + col("id") % 3).alias("words")
    )
    alphabet = _choose_by_hash(
        array(*(split(lit(chars), "") for chars in KEY_ALPHABETS)), salt, col("id")
    )
    keys_df = ids_df.select(
        array_join(sample_with_replacement(alphabet, 16 + col("id") % 33), ""),
        lit(True),
    )
    identifier = _generate_identifier(col("words"), salt).alias("token")
    return (
        corpus_words_df.union(code_words_df)
        .select(identifier, lit(False).alias("is_random"))
        .union(keys_df)
    )


def _generate_identifier(words: Column, salt: Column) -> Column:
    """Join the words in a common naming style, such as snake_case or camelCase, occasionally inserting a number."""
    number = floor(
        F.pow(lit(10), 6 * hash_to_uniform(words, salt, lit("number")) ** 2)
    ).cast("string")
    position = 2 + pmod(F.hash(words, salt), size(words))
    words = when(
        hash_to_uniform(words, salt) < 0.15, array_insert(words, position, number)
    ).otherwise(words)
    capitalised = transform(words, lambda word: initcap(word))
    styles = array(
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(
            translate(array_join(words, separator), ascii_lowercase, ascii_uppercase)
            for separator in ("", "_")
        ),
        *(array_join(capitalised, separator) for separator in ("", "_")),
        concat(words[0], array_join(F.slice(capitalised, 2, size(words)), "")),
    )
    return _choose_by_hash(styles, salt, words)


def _choose_by_hash(options: Column, *hash_inputs: Column) -> Column:
    return get(options, pmod(xxhash64(*hash_inputs), size(options)).cast("int"))
