"""Tests for secret pattern edge cases and Markov model scoring of unseen tokens."""

import hashlib
import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, rows_for
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import (
    KEY_ALPHABETS,
    RandomnessModel,
    find_secrets,
    generate_training_samples,
)

# All credentials in this module are synthetic test data.
HEX = "0123456789abcdef" * 2
EXPECTED_SPANS = {
    f'😀 Token = "{HEX}"': "assign:2:43,hex:11:43",
    "passwd:1234567 API_KEY='12345678'": "assign:15:32",
    "secret=token=abcdefgh": "assign:0:21",
    "to\u212aen=abcdefgh": "",
    "AKIAAAAAAAAAAAA AKIAAAAAAAAAAAAA": "access:16:32",
    f"{'1' * 31} {'1' * 32}": "hex:32:64",
    "use xK9fQ2mZ7pLw3vTb8RjH with password=hunter22": "random:4:24,assign:30:47",
}
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagName MAXIMUM_RETRY_ATTEMPTS internationalization
    calculate_monthly_interest src/main/resources/templates background-attachment IllegalArgumentException
    onBeforeUnloadListener2 sha256_checksum_of_archive NoSuchElementException usr/local/share/applications
""".split()


def test_secret_findings_handles_pattern_boundaries_and_edge_case_rows(spark, tmp_path):
    rows = rows_for([*EXPECTED_SPANS, "word " * 100_000 + HEX])
    documents(spark, rows + EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = queries.secret_findings(spark, str(tmp_path)).collect()
    assert len(findings) == len(rows + EDGE_CASE_ROWS)

    expected = {
        **dict(enumerate([*EXPECTED_SPANS.values(), "hex:500000:500032"])),
        908: "random:0:300000",
    }
    for row in findings:
        spans = expected.get(row.doc_id, "")
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
        assert row[1:] == (
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            spans,
        )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    # These credentials are synthetic test data.
    text = 'password = \'1234567\' db_Secret" : "12345678"'
    model = RandomnessModel.fit(make_df(spark, "token string, is_random boolean", []))
    (row,) = find_secrets(documents(spark, rows_for([text])), model).collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.secrets] == [
        ("assign", 'Secret" : "12345678')
    ]


def test_model_distinguishes_unseen_keys_from_identifiers(spark):
    model = RandomnessModel.fit(
        generate_training_samples(
            documents(spark, rows_for(prose(n, 300) for n in range(20)))
        )
    )
    rng = random.Random(3)
    for alphabet in KEY_ALPHABETS:
        assert (
            sum(
                model.bits("".join(rng.choices(alphabet, k=32))) >= 16
                for _ in range(200)
            )
            >= 190
        )
    assert [name for name in IDENTIFIERS if model.bits(name) >= 16] == []


def test_likelihood_ratio_is_learned_from_labelled_samples(spark):
    samples = [("ab", True), ("aa", False), ("é", True), (None, True), ("ab", None)]
    model = RandomnessModel.fit(
        make_df(spark, "token string, is_random boolean", samples), smoothing=1.0
    )
    assert (model.bits("ab"), model.bits("aa"), model.bits("zz")) == pytest.approx(
        (1, -1, 0)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            find_secrets(
                docs_df,
                RandomnessModel.fit(generate_training_samples(docs_df, generated=10)),
            )
        )
        == []
    )
