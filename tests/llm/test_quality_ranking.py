"""Test the Bradley-Terry classifier's held-out accuracy and its recovery of known model weights."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, junk, prose, rows_for
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import quality_ranking as ranking
from tillhouse.llm import queries
from tillhouse.llm.text_features import FEATURE_NAMES

LABELS_SCHEMA = "doc_id long, quality int"
# Every fifth document is low quality.
ROWS = rows_for((prose if n % 5 else junk)(n, 60 + n) for n in range(200))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    docs, labels_df = (
        queries.read_corpus(spark, larger_sample_dir, name)
        for name in ("documents", "labels")
    )
    scores_df = queries.quality_scores(spark, larger_sample_dir)
    labeled_df = scores_df.join(labels_df, "doc_id")
    pass_rates = dict(
        labeled_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1

    flipped_labels_df = labeled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_fit_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    true_weights = rng.normal(0, 0.4, len(FEATURE_NAMES))
    left, right = rng.normal(size=(2, 20_000, len(true_weights)))
    left_wins = rng.random(len(left)) < 1 / (1 + np.exp((right - left) @ true_weights))
    pairs = [
        (a, b) if won else (b, a)
        for a, b, won in zip(left.tolist(), right.tolist(), left_wins)
    ]
    fitted_weights = ranking.fit_weights(
        make_df(spark, "better array<float>, worse array<float>", pairs),
        max_pairs=15_000,
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.07)


def test_preference_model_ranks_unseen_documents_and_filters_by_quantile(spark):
    docs = documents(spark, ROWS)
    pairs = [
        (loser + offset, loser) for loser in range(0, 100, 5) for offset in (1, 2, 33)
    ] + [(None, 1), (1, 999)]
    preferences_df = make_df(spark, "winner long, loser long", pairs)
    model = ranking.train_on_preferences(
        ranking.extract_features(docs), preferences_df, reject_share=0.2
    )
    assert collect_sorted_rows(
        ranking.filter_by_quality(docs, model)
    ) == collect_sorted_rows(docs.filter("doc_id % 5 > 0"))


def test_handles_edge_case_rows_and_labels(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(100)] * 2 + [
        (None, 0),
        (150, None),
        (151, 0),
        (151, 1),
        (7000, 0),
    ]
    features_df = ranking.extract_features(documents(spark, ROWS + EDGE_CASE_ROWS))
    scores_df = ranking.score_quality(
        features_df,
        ranking.train_on_labels(features_df, make_df(spark, LABELS_SCHEMA, labels)),
    )
    scored_rows = scores_df.collect()
    assert len(scored_rows) == len(ROWS + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert [by_id[n].predicted for n in range(200)] == [n % 5 > 0 for n in range(200)]
    assert by_id[902].score == by_id[903].score
    assert len({row.score for row in scored_rows if row.doc_id == 909}) == 2


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["empty", "one kind of label"]
)
def test_all_documents_pass_without_training_pairs(spark, rows):
    features_df = ranking.extract_features(documents(spark, rows))
    model = ranking.train_on_labels(
        features_df, make_df(spark, LABELS_SCHEMA, [(901, 0)])
    )
    assert ranking.score_quality(features_df, model).filter(
        col("predicted") == 1
    ).count() == len(rows)
