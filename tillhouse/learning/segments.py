"""Customer segmentation by clustering on recency, frequency and spend (RFM), as an alternative to fixed tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from tillhouse.functions.money import total
from tillhouse.sources.inputs import create_local_dataframe
from tillhouse.sources.scratch import checkpoint_with_metric
from tillhouse.sources.tables import StoredTable

RFM_FEATURES = ("recency_days", "order_count", "spend")
MODEL_SCHEMA = "measure string, mean double, deviation double, centres array<double>"


def build_buyer_profiles(orders: DataFrame) -> DataFrame:
    """Aggregate ``compute_order_spend`` output into RFM features per customer, with recency relative to the latest order overall."""
    profiles = orders.groupBy("customer_id").agg(
        F.max(unix_date("order_date")).alias("last_day"),
        count("*").alias("order_count"),
        total("spend").alias("spend"),
    )
    profiles, latest_day = checkpoint_with_metric(profiles, F.max("last_day"))
    return profiles.select(
        "customer_id",
        (lit(latest_day) - col("last_day")).alias("recency_days"),
        *RFM_FEATURES[1:]
    )


def train_segments(
    profiles: DataFrame, model_table: StoredTable, n_segments: int = 4, seed: int = 42
) -> None:
    """Fit k-means on the profiles and save one row per feature, with its scaling statistics and centroid coordinates.

    Segments are numbered by ascending spend, so that segment IDs keep their meaning across training runs.
    """
    stat_exprs = (
        struct(
            lit(name).alias("measure"),
            avg(value).alias("mean"),
            stddev_pop(value).alias("deviation"),
        )
        for name, value in zip(RFM_FEATURES, map(_log_transform, RFM_FEATURES))
    )
    feature_stats = profiles.agg(*stat_exprs).first()
    centroids = [[0.0] * len(RFM_FEATURES)]
    if any(row.deviation for row in feature_stats):
        features_df = profiles.select(
            array_to_vector(array(*map(_standardize_feature, feature_stats))).alias(
                "features"
            )
        )
        model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=lambda centroid: centroid[::-1],
        )
    rows = (
        {**row.asDict(), "centres": coordinates}
        for row, coordinates in zip(feature_stats, zip(*centroids))
    )
    model_table.replace(create_local_dataframe(model_table.spark, rows, MODEL_SCHEMA))


def assign_segments(profiles: DataFrame, model_table: StoredTable) -> DataFrame:
    """Add a ``segment`` column with the index of each customer's nearest saved centroid."""
    features = model_table.read().collect()

    def squared_distance(segment: int) -> Column:
        return sum(
            F.pow(_standardize_feature(feature) - feature.centres[segment], 2)
            for feature in features
        )

    distances = array(*map(squared_distance, range(len(features[0].centres))))
    return profiles.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _log_transform(measure: str) -> Column:
    return log1p(greatest(col(measure).cast("double"), lit(0.0)))


def _standardize_feature(axis: Row) -> Column:
    return (
        (_log_transform(axis.measure) - axis.mean) / axis.deviation
        if axis.deviation
        else lit(0.0)
    )
