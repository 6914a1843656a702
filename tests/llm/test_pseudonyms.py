"""Test that pseudonymisation is format-preserving, consistent across occurrences, and reversible with the key."""

import re
from datetime import datetime

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, rows_for
from tests.support import collect_sorted_rows, with_settings
from tillhouse.llm import queries
from tillhouse.llm.feistel import FeistelCipher
from tillhouse.llm.pseudonyms import pseudonymise, replace_values

# The key and all PII in this module are dummy test values.
KEY = b"a key for tests"
PII_TYPE_BY_VALUE = {
    "Ann.Lee42@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "219-09-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+12025550143": "phone",
    "+1 (136) 555-0143": "phone",
    "(202) 123-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "1987-03-05": "date",
    "03/05/1987": "date",
    "05.03.1987": "date",
}
PII_NEAR_MISSES = "4111111111111112 000-12-3456 256.1.1.1 1.2.3.4.5 2023-02-30 DE88370400440532013000 123-456-7890 v4.0 @x"


def replaced(text: str, key: bytes = KEY) -> str:
    return replace_values(text, FeistelCipher(key))[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_feistel_cipher_permutes_any_domain_without_fixed_points(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert size == 1 or all(
        ciphertext != value for value, ciphertext in enumerate(ciphertexts)
    )
    assert [
        FeistelCipher(KEY, backwards=True).permute(ciphertext, size, "t")
        for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), PII_TYPE_BY_VALUE.items())
def test_pseudonym_is_valid_format_preserving_and_reversible(value, kind):
    def get_format_mask(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))

    text = f"é😀 {value}, or so"
    pseudonymised, spans = replace_values(text, FeistelCipher(KEY))
    assert spans == [(kind, 3, 3 + len(value))]
    assert (
        value not in pseudonymised
        and get_format_mask(pseudonymised) == get_format_mask(text)
        and pseudonymised != replaced(text, b"another key")
    )
    assert replace_values(pseudonymised, FeistelCipher(KEY, backwards=True)) == (
        text,
        spans,
    )


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text: str) -> str:
        return re.sub(r"\D", "", replaced(text))

    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert (
        get_pseudonym_digits("+1 (202) 555-0143")
        == get_pseudonym_digits("+12025550143")
        == "1" + get_pseudonym_digits("202-555-0143")
    )
    assert replaced("ANN@Example.com").lower() == replaced("ann@example.com")
    date_formats = (
        "%Y-%m-%d",
        "%Y-%m-%dT10:30",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %B %Y",
    )
    (pseudonymised_date,) = {
        datetime.strptime(replaced(datetime(1987, 3, 25).strftime(fmt)), fmt)
        for fmt in date_formats
    }
    assert (
        pseudonymised_date != datetime(1987, 3, 25)
        and 1980 <= pseudonymised_date.year <= 1989
    )


def test_detects_adjacent_pii_and_ignores_near_misses():
    assert [
        kind
        for kind, *_ in replace_values(" ".join(PII_TYPE_BY_VALUE), FeistelCipher(KEY))[
            1
        ]
    ] == list(PII_TYPE_BY_VALUE.values())
    assert replaced(" ".join(PII_TYPE_BY_VALUE)) == " ".join(
        map(replaced, PII_TYPE_BY_VALUE)
    )
    assert replaced("202-555-0143x12") == replaced("202-555-0143") + "x12"
    assert replace_values(PII_NEAR_MISSES, FeistelCipher(KEY)) == (PII_NEAR_MISSES, [])


def test_pseudonymise_round_trips_and_leaves_documents_without_pii_unchanged(spark):
    texts = [
        " ".join(PII_TYPE_BY_VALUE),
        "word " * 100_000 + "192.0.2.17",
        "born May 1, 1987",
    ]
    docs = documents(spark, EDGE_CASE_ROWS + rows_for(texts) * 2)
    pseudonymised_df = pseudonymise(docs, KEY)
    assert collect_sorted_rows(
        pseudonymised_df.filter("size(pseudonyms) = 0").drop("pseudonyms")
    ) == collect_sorted_rows(documents(spark, EDGE_CASE_ROWS))
    changed_df = pseudonymised_df.filter("size(pseudonyms) > 0").select(
        "doc_id", "text", "n_chars"
    )
    assert collect_sorted_rows(changed_df) == sorted(
        [
            (n, new_text, len(new_text))
            for n, new_text in enumerate(map(replaced, texts))
        ]
        * 2
    )
    assert collect_sorted_rows(
        pseudonymise(pseudonymised_df, KEY, restore=True).drop("pseudonyms")
    ) == collect_sorted_rows(docs)
    assert pseudonymise(documents(spark, []), KEY).collect() == []


def test_job_reads_key_from_spark_conf_and_warns_if_missing(spark, sample_dir):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        queries.get_pseudonym_key(spark)
    with with_settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        pseudonymised_df = queries.pseudonymised_documents(spark, sample_dir)
    original_rows = collect_sorted_rows(
        queries.read_corpus(spark, sample_dir).select("doc_id", "text")
    )
    assert (
        collect_sorted_rows(pseudonymised_df.select("doc_id", "text"))
        == [(doc_id, replaced(text)) for doc_id, text in original_rows]
        != original_rows
    )
