"""Test source targets against a pure Python reference, and sampling rates against their optimality conditions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.mixing import cyclic_weights, mix_sources, build_mixed_corpus

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, lang string, tokens long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict) -> dict:
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped: dict = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: capped.get(source, scale * weights[source]) for source in sizes
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in sizes
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def test_mix_approximates_capped_targets_and_is_deterministic(
    spark, tmp_path, spread_out
):
    rng = random.Random(2)
    doc_counts = {
        "Z": 3,
        "a": 40,
        "hot": 900,
        "é": 150,
        "\uffff": 20,
        "😀": 60,
        None: 30,
    }
    sources = enumerate(Counter(doc_counts).elements(), 1000)
    rows = [
        (n, "w " * rng.randint(1, 600), rng.choice(["en", "de", None]), source, 0)
        for n, source in sources
    ]
    rows += [*EDGE_CASE_ROWS, (1, "", "en", "only empty", 0)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    mix_df = queries.source_mix(spark, str(tmp_path))

    docs = documents(spark, rows[::-1]).repartition(3)
    rerun_df = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)))
    assert collect_sorted_rows(mix_df.select("doc_id", "taken")) == collect_sorted_rows(
        rerun_df.selectExpr("doc_id", "size * copies")
    )

    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in rerun_df.collect():
        assert (
            row.size == len(split_words(row.text))
            and abs(row.copies - row.rate) < 1
            and 0 <= row.copies <= 3
        )
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows_by_source[source]
        )
        sampled_size = sum(row.size * row.copies for row in rows_by_source[source])
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in rows_by_source[source]) / 2
        )


def test_sampling_rates_preserve_language_proportions(spark):
    doc_counts = {("a", "en"): 700, ("a", "de"): 100, ("b", "en"): 80, ("b", "de"): 120}
    docs = make_df(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [(n, *stratum, 10) for n, stratum in enumerate(Counter(doc_counts).elements())],
    )
    mix_df = mix_sources(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [("a", 2), ("b", 1)]),
        size=col("tokens"),
        share=0.9,
    )
    rates = {
        (source, lang): rate
        for source, lang, rate in mix_df.select("source", "lang", "rate")
        .distinct()
        .collect()
    }

    assert 80 * rates["b", "en"] + 120 * rates["b", "de"] == pytest.approx(300)
    assert 100 * rates["a", "de"] + 120 * rates["b", "de"] == pytest.approx(
        0.9 * 220, rel=0.01
    )
    assert rates["a", "en"] / rates["a", "de"] == pytest.approx(
        rates["b", "en"] / rates["b", "de"]
    )


def test_source_weights_take_precedence_over_language_proportions(spark):
    doc_counts = {
        ("a", "en"): 400,
        ("a", "de"): 1,
        ("b", "de"): 99,
        ("unweighted", "fr"): 100,
    }
    docs = make_df(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [(n, *stratum, 1) for n, stratum in enumerate(Counter(doc_counts).elements())],
    )
    mix_df = mix_sources(
        docs,
        make_df(spark, WEIGHTS_SCHEMA, [("a", 3), ("b", 2), ("absent", 9)]),
        size=col("tokens"),
    )
    assert collect_sorted_rows(mix_df.groupBy("source").sum("copies")) == [
        ("a", 360),
        ("b", 240),
        ("unweighted", 0),
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_unreachable_budget_upsamples_non_blank_documents_to_max_copies(spark, rows):
    docs = documents(spark, rows)
    mixed_df = build_mixed_corpus(
        docs, cyclic_weights(docs, [1]), share=5, max_copies=2
    )
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        documents(spark, [row for row in rows if split_words(row[1])] * 2)
    )
