"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = {
    "en": "the of and to in is that it for".split(),
    "de": "der die und den von zu das mit sich".split(),
}
SYLLABLES = "ba ren to mi sul ke dar on vi pla ter gu nor es".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    original row key lot size words features score kept set copies rate target change document start length offset
    shard slot node host path rule verdict template shape filters digest component_id secrets _other_source _slice
""".split()


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with the language's stop words."""
    rng, sentences = random.Random(seed), []
    sampled_words = [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(words)
    ]
    for start in range(0, words, 12):
        sentences.append(" ".join(sampled_words[start : start + 12]).capitalize() + ".")
    return " ".join(sentences)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: all caps, a navigation menu, symbol noise or repeated words, depending on the seed."""
    clean_words = prose(seed, words).split()
    variants = (
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word} |" for word in clean_words if len(word) > 4],
        [f"{word}###" for word in clean_words],
        [clean_words[i - i % 20] for i in range(words)],
    )
    return " ".join(variants[seed % len(variants)])


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_for(
    texts: Iterable[str | None], first_id: int = 0, lang: str = "en"
) -> list[tuple]:
    """Build document rows with consecutive ids, assigned round-robin to three sources."""
    return [
        (doc_id, text, lang, f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


# Covers nulls in every column; empty, blank, very long and non-ASCII texts; duplicate rows; and a duplicate id.
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, prose(900, 70), "en", "s0", None),
    (901, prose(901, 70), None, None, 1),
    *rows_for(
        [None, "", " \t\r\n\x0b\x0c", "one", "a\u00a0b \U0001f600 ÉCOLE\x1cx\n\n \n"],
        902,
    ),
    *rows_for([prose(907, 60_000), "x" * 300_000], 907),
    *rows_for([prose(909, 80)], 909) * 3,
    *rows_for([prose(910, 80)], 909),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> Mapping[int, set[int]]:
    """Map each node in ``range(num_nodes)`` to the set of nodes in its connected component."""
    components = {node: {node} for node in range(num_nodes)}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def least(ids: Iterable[int | None]) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)
