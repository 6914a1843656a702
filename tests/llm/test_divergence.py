"""Test the quality rules against a pure Python reference implementation and texts of known quality."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    rows_for,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm.divergence import (
    STATISTIC_COLUMNS,
    fit_references,
    jensen_shannon_distance,
    evaluate_divergence,
)

CLEAN_ROWS = rows_for(prose(n, 60 + 9 * n) for n in range(30)) + rows_for(
    (prose(n, 300, "de") for n in range(9)), 30, "de"
)
JUNK_ROWS = rows_for((junk(n, 300) for n in range(8)), 100)
EDGE_CASE_TEXTS = [
    "a a a",
    "a a a a",
    "a b c x a b c",
    "ab c d a bc d",
    "x\n \n \nx\nx\r\n#<y>|\nx",
    prose(1, 49),
    prose(1, 50),
]
# Exactly half of the words repeat in the first text, and just over half in the second.
HALF_REPEATED_TEXTS = [
    " ".join(f"w{n}" for n in [*range(15), *range(num_repeated), *range(100, 130)])
    for num_repeated in (15, 14)
]


def evaluate_base_rules(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_computes_statistics_and_filter_decisions(spark):
    rows = (
        CLEAN_ROWS
        + JUNK_ROWS
        + EDGE_CASE_ROWS
        + rows_for(EDGE_CASE_TEXTS + HALF_REPEATED_TEXTS, 200)
        + rows_for([junk(0, 300)], 300, "rare")
    )
    result_df = evaluate_divergence(documents(spark, rows))
    expected = sort_rows(
        (doc_id, *evaluate_base_rules(text)) for doc_id, text, *_ in rows
    )
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", *STATISTIC_COLUMNS, "base_failed")
        )
        == expected
    )

    by_id = {row.doc_id: row for row in result_df.collect()}
    assert all(
        by_id[doc_id].kept and by_id[doc_id].nearest_lang == lang
        for doc_id, _, lang, *_ in CLEAN_ROWS
    )
    assert not any(by_id[doc_id].kept for doc_id, *_ in JUNK_ROWS)
    assert not any(row.kept and row.base_failed for row in by_id.values())
    assert by_id[300].kept and by_id[901].kept and by_id[907].kept
    assert by_id[902].class_distance is None and by_id[903].word_distance is None


def test_prefitted_references_reject_divergent_text_only_above_min_length(spark):
    def make_text_without_stop_words(num_words: int) -> str:
        return " ".join(
            word[::-1] if word.islower() and word.isalpha() else word
            for word in prose(5, num_words).split()
        )

    references = fit_references(documents(spark, CLEAN_ROWS))
    texts = [
        prose(77, 400),
        make_text_without_stop_words(400),
        make_text_without_stop_words(79),
    ]
    result_df = evaluate_divergence(
        documents(spark, rows_for(texts)), references=references
    )
    assert collect_sorted_rows(result_df.select("doc_id", "kept")) == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.2, 0.8], [0.2, 0.8]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert list(distances_df.first()) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_divergence(documents(spark, [])).collect() == []
