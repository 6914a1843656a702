"""Test that each pipeline stage's output feeds the next, and that stages handle edge cases and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    junk,
    prose,
    rows_for,
)
from tests.support import make_df, sort_rows, collect_sorted_rows, with_settings
from tillhouse.llm.frames import stored
from tillhouse.llm.queries import PSEUDONYM_KEY_SETTING

# The card number and the key are dummy test values.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(autouse=True)
def secret_key(spark):
    with with_settings(spark, {PSEUDONYM_KEY_SETTING: "a key for tests"}):
        yield


def write_labels(spark, data_dir, labels) -> str:
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, monkeypatch):
    clean_texts = [f"{prose(n, 150)} {CARD_NUMBER if n % 2 else ''}" for n in range(90)]
    duplicates = [
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 1),
        clean_texts[2].replace(" the ", " The ", 1),
    ]
    documents(
        spark, rows_for([*clean_texts, *(junk(n, 150) for n in range(20)), *duplicates])
    ).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = write_labels(spark, tmp_path, [(n, int(n < 90)) for n in range(110)])
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_outputs.append(stored(df)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)

    filtered, deduplicated, pseudonymised, mixed = (
        df.collect() for df in stage_outputs[:-1]
    )
    assert all(df.columns == documents(spark, []).columns for df in stage_outputs[:-1])
    assert sorted(row.doc_id for row in filtered) == [*range(90), 110, 111, 112]
    assert sorted(row.doc_id for row in deduplicated) == list(range(90))
    assert all(
        CARD_NUMBER not in row.text
        and (row.text == clean_texts[row.doc_id]) == (row.doc_id % 2 == 0)
        for row in pseudonymised
    )
    assert len(pseudonymised) == 90 and set(mixed) <= set(pseudonymised)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"s0": 56, "s1": 22, "s2": 11}, abs=1
    )
    assert Counter(
        row.doc_id for row in packed_df.filter("start = 0").collect()
    ) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs = documents(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs, write_labels(spark, tmp_path, []))
    if name == "packing":
        assert collect_sorted_rows(
            result_df.filter("start = 0").select("doc_id")
        ) == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    elif name == "mixing":
        assert (
            set()
            < set(collect_sorted_rows(result_df))
            <= set(collect_sorted_rows(docs.filter("text <> ''")))
        )
    else:
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            docs.distinct() if name == "near_duplicates" else docs
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_labels(spark, tmp_path, [])).collect() == []
