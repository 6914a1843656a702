"""Aggregations over high-cardinality keys, with task size independent of table size.

When keys are nearly unique, partial aggregation barely reduces the data but holds a whole input split in
memory. AQE then coalesces shuffle partitions by compressed size, far less than hash tables and sorts need.
This module repartitions before aggregating, deriving the partition count from the row count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import checkpoint_with_metric, written

ROWS_PER_TASK = 500_000
# Rows sampled per task to detect hot keys. Misclassifying a key affects only performance.
SAMPLED_PER_TASK = 200


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a task count that limits each task to about ``ROWS_PER_TASK`` rows and uses every core."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class KeySpread:
    """Co-partitioning plan for tables that share a key, so their aggregates can be joined without a shuffle."""

    key: str
    tasks: int
    hot_keys: DataFrame | None

    @classmethod
    def of(cls, key: str, *dfs: DataFrame) -> "KeySpread":
        """Build a plan from the total row count, sampling for hot keys that exceed half of ``ROWS_PER_TASK``."""
        keys_df = union_by_name(df.select(key) for df in dfs)
        sample_df = keys_df.sample(fraction=SAMPLED_PER_TASK / ROWS_PER_TASK, seed=0)
        hot_df = (
            sample_df.groupBy(key)
            .agg(count("*").alias("_seen"))
            .filter(col("_seen") > SAMPLED_PER_TASK / 2)
        )
        hot_keys, hot_key_count = checkpoint_with_metric(
            hot_df.select(key), count("*"), written
        )
        return cls(
            key,
            tasks_for(keys_df.sparkSession, keys_df.count()),
            hot_keys if hot_key_count else None,
        )

    def sums(
        self, df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
    ) -> DataFrame:
        """Sum each measure, grouped by the key and ``by``. Only hot keys are pre-aggregated before the shuffle."""
        values_df = df.select(
            self.key, *by, *(measure.alias(name) for name, measure in measures.items())
        )
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        if self.hot_keys is not None:
            hot_df = (
                semi_join(values_df, self.hot_keys, self.key, match_null=True)
                .groupBy(self.key, *by)
                .agg(*sum_exprs)
            )
            values_df = union_by_name(
                [hot_df, anti_join(values_df, self.hot_keys, self.key, match_null=True)]
            )
        return (
            values_df.repartition(self.tasks, self.key)
            .groupBy(self.key, *by)
            .agg(*sum_exprs)
        )
