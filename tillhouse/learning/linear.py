"""Linear models, fitted with MLlib and stored as a small table of named weights."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, exp, lit

from tillhouse.sources.inputs import create_local_dataframe
from tillhouse.sources.scratch import checkpoint_with_metric
from tillhouse.sources.tables import StoredTable

INTERCEPT = "intercept"
REGULARIZATION = 0.001

Weights = Mapping[str, float]


def fit_logistic(
    training_data: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    sample_weight: Column | float = 1.0,
) -> Weights:
    """Fit a logistic regression on a boolean label. With no training rows, the model always predicts 0.5."""
    return _fit(
        LogisticRegression(regParam=REGULARIZATION),
        training_data,
        features,
        label,
        lit(sample_weight),
    )


def fit_least_squares(
    training_data: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    sample_weight: Column,
) -> Weights:
    """Fit a linear regression by weighted least squares. With no training rows, the model always predicts 0."""
    return _fit(
        LinearRegression(regParam=REGULARIZATION),
        training_data,
        features,
        label,
        sample_weight,
    )


def linear_score(weights: Weights, features: Mapping[str, Column]) -> Column:
    """Return the intercept plus the weighted sum of the features."""
    return sum(
        (weights[name] * feature for name, feature in features.items()),
        lit(weights[INTERCEPT]),
    )


def probability(weights: Weights, features: Mapping[str, Column]) -> Column:
    """Return the probability predicted by a logistic regression model."""
    return 1 / (1 + exp(-linear_score(weights, features)))


def save_weights(table: StoredTable, weights: Weights) -> None:
    """Overwrite the model table with the given weights."""
    rows = ({"name": name, "weight": weight} for name, weight in weights.items())
    table.replace(
        create_local_dataframe(table.spark, rows, "name string, weight double")
    )


def load_weights(table: StoredTable) -> Weights:
    """Load weights from a model table, which has one row per feature."""
    return dict(table.read().collect())


def _fit(
    estimator: LinearRegression | LogisticRegression,
    training_data: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    sample_weight: Column,
) -> Weights:
    columns = {**features, "label": label, "weight": sample_weight}
    prepared_data = training_data.select(
        *(column.cast("double").alias(name) for name, column in columns.items())
    )
    prepared_data, row_count = checkpoint_with_metric(prepared_data, count("*"))
    if row_count == 0:
        return dict.fromkeys([INTERCEPT, *features], 0.0)
    assembled_data = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(prepared_data)
    model = estimator.setWeightCol("weight").fit(assembled_data)
    return {
        INTERCEPT: float(model.intercept),
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }
