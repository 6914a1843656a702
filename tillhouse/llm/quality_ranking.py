"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's raw score (its Bradley-Terry strength) is linear in its text features. The probability that
one document is preferred to another is the logistic function of their raw score difference. Preferences
only determine a ranking, so the decision threshold is a quantile of the corpus's raw scores.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from tillhouse.llm.frames import (
    hash_to_uniform,
    limit_arrow_batch_size,
    stored,
    unwrap_rows,
    wrap_rows,
)
from tillhouse.llm.text_features import FEATURE_NAMES, text_features
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import checkpoint_with_metric

PASS_SCORE = 0.3
# Histogram bins per unit of raw score, and the magnitude at which scores are clipped to bound the bin count.
STEPS_PER_UNIT = 64
MAX_RAW_SCORE = 256


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per text feature and the minimum raw score needed to pass."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def strength(self, features: Column | str) -> Column:
        """Return the raw score: the log-odds of being preferred to an empty text."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def score(self, features: Column | str) -> Column:
        """Map the raw score to the range 0 to 1, with the threshold at ``PASS_SCORE``."""
        return 1 / (
            1 + (1 / PASS_SCORE - 1) * exp(self.threshold - self.strength(features))
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and text ``features`` so that training and scoring share one scan of the texts."""
    limit_arrow_batch_size(docs.sparkSession)
    return stored(docs.select("doc_id", text_features("text").alias("features")))


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``PASS_SCORE``).

    The score depends only on the full text, so identical texts and duplicate rows score the same, null
    text is treated as empty, and rows with a null id are still scored. Other document columns are
    ignored, regardless of name. Empty input gives empty output.
    """
    scored_df = features_df.select("doc_id", model.score("features").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the passing rows unchanged. Recomputing features is cheaper than shuffling the texts."""
    limit_arrow_batch_size(docs.sparkSession)
    wrapped_df = wrap_rows(docs, text_features("text").alias("features"))
    return unwrap_rows(wrapped_df.filter(model.score("features") >= PASS_SCORE))


def train_on_labels(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_pairs: int = 50_000,
) -> QualityModel:
    """Train on rows of ``doc_id`` and ``quality`` (0 or 1) by pairing positive and negative examples.

    Weights are fitted on at most ``max_pairs`` pairs. The threshold is the ``reject_share`` quantile of
    all raw scores. If omitted, the threshold minimises misclassification cost on the labels, weighted so
    that a document is worth keeping when its probability of being positive is at least ``PASS_SCORE``.

    Null labels, labels for unknown documents and ids with conflicting labels are ignored. If no
    pairs remain, all documents get the same score and pass.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    joined_df = stored(
        lookup_join(
            features_df,
            label_ranges.filter("quality = highest").drop("highest"),
            "doc_id",
        )
    )
    model = QualityModel(
        fit_weights(_pairs_by_label(joined_df.dropna(subset="quality")), max_pairs)
    )
    return QualityModel(
        model.weights, _compute_threshold(joined_df, model, reject_share)
    )


def train_on_preferences(
    features_df: DataFrame,
    preferences: DataFrame,
    *,
    reject_share: float,
    max_pairs: int = 50_000,
) -> QualityModel:
    """Train on ``winner`` and ``loser`` id pairs, rejecting the lowest-scoring ``reject_share`` of all documents.

    Weights are fitted on at most ``max_pairs`` pairs. Pairs with a null or unknown id are ignored, and
    documents are deduplicated deterministically by id. Documents that tie with the quantile pass.
    """
    deduplicated_df = features_df.groupBy("doc_id").agg(F.min("features"))
    pairs = preferences.select("winner", "loser")
    for join_key, features_col in (("winner", "better"), ("loser", "worse")):
        pairs = lookup_join(
            pairs, deduplicated_df.toDF(join_key, features_col), join_key, "inner"
        )
    model = QualityModel(fit_weights(pairs, max_pairs))
    return QualityModel(
        model.weights,
        _compute_threshold(
            features_df.withColumn("quality", lit(1)), model, reject_share
        ),
    )


def fit_weights(
    pairs: DataFrame, max_pairs: int, ridge: float = 1e-4
) -> tuple[float, ...]:
    """Minimise the logistic loss on the feature differences ``better`` - ``worse`` using Newton's method."""
    difference = zip_with("better", "worse", lambda better, worse: better - worse)
    differences_df, count = checkpoint_with_metric(
        pairs.select(difference.alias("difference")), F.count("*"), stored
    )
    sample_df = differences_df.filter(
        hash_to_uniform("difference") < max_pairs / max(count, 1)
    )
    sample = (
        sample_df.orderBy(hash_to_uniform("difference"))
        .limit(max_pairs)
        .toArrow()["difference"]
        .combine_chunks()
    )
    diffs = sample.flatten().to_numpy().astype(float).reshape(-1, len(FEATURE_NAMES))

    weights = np.zeros(len(FEATURE_NAMES))
    penalty = ridge * math.sqrt(len(diffs) + 1)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -diffs @ candidate).sum()
            + penalty * candidate @ candidate / 2
        )

    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        hessian = (
            diffs.T * (error_prob * (1 - error_prob))
        ) @ diffs + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, error_prob @ diffs - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.round(6).tolist())


def _pairs_by_label(
    labelled_df: DataFrame, neighbours: int = 6, bucket_size: int = 100
) -> DataFrame:
    """Hash rows into small buckets and pair each with the differently labelled rows among its next ``neighbours``."""
    distinct_df = labelled_df.select("features", "quality").distinct()
    bucket = pmod(F.hash("features"), lit(labelled_df.count() // bucket_size + 1))
    window = Window.partitionBy(bucket).orderBy(xxhash64("features", "quality"))
    current = struct("quality", "features")
    candidates = array(
        *(lead(current, offset).over(window) for offset in range(1, neighbours + 1))
    )
    pairs = distinct_df.select(
        current.alias("own"), candidates.alias("rivals")
    ).selectExpr("own", "explode(rivals) AS rival")
    return pairs.filter("own.quality <> rival.quality").selectExpr(
        "greatest(own, rival).features AS better", "least(own, rival).features AS worse"
    )


def _compute_threshold(
    df: DataFrame, model: QualityModel, reject_share: float | None
) -> float:
    """Compute the decision threshold from an exact histogram of the raw scores of all rows."""
    clipped = least(
        greatest(model.strength("features"), lit(-MAX_RAW_SCORE)), lit(MAX_RAW_SCORE)
    )
    histogram_df = df.groupBy(floor(clipped * STEPS_PER_UNIT)).agg(
        F.count("*"), count_if(col("quality") > 0), count_if(col("quality") <= 0)
    )
    bins, doc_counts, positives, negatives = np.array(
        sorted(histogram_df.collect()) or [(0, 0, 0, 0)]
    ).T
    gaps = np.diff(bins, prepend=bins[0] - STEPS_PER_UNIT) - 1
    if reject_share is None:
        costs = np.concatenate(
            [[0], np.cumsum((1 - PASS_SCORE) * positives - PASS_SCORE * negatives)[:-1]]
        )
        # Break cost ties by choosing the threshold with the widest margin.
        cutoff_index = np.argmax(np.where(costs == costs.min(), gaps, -1))
    else:
        cutoff_index = np.searchsorted(
            np.cumsum(doc_counts)[:-1], reject_share * doc_counts.sum(), "right"
        )
    return float(bins[cutoff_index] - gaps[cutoff_index] / 2) / STEPS_PER_UNIT
