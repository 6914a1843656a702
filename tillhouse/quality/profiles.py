"""Table profiles, each computed in a single scan with a fixed-size result."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from tillhouse.functions.money import MONEY_TYPE, total
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.functions.text import trim_white_space

# A frequent-items sketch of this size has a count error of at most 0.043% of the rows.
TRACKED_KEYS = 6_000
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 1024


def value_profile(rows: DataFrame) -> DataFrame:
    """Profile each column: null count; blanks, padding and length for strings; range for numbers and timestamps."""
    metric_types = {
        "empty_count": "bigint",
        "padded_count": "bigint",
        "max_length": "int",
        "min_number": MONEY_TYPE,
        "max_number": MONEY_TYPE,
        "min_time": "timestamp",
        "max_time": "timestamp",
    }

    def build_metrics(field: StructField) -> list[Column]:
        value, metrics = col(field.name), {}
        if isinstance(field.dataType, StringType):
            metrics = {
                "empty_count": count_if(trim_white_space(value) == ""),
                "padded_count": count_if(trim_white_space(value) != value),
                "max_length": F.max(length(value)),
            }
        elif isinstance(field.dataType, NumericType):
            metrics = {"min_number": F.min(value), "max_number": F.max(value)}
        elif isinstance(field.dataType, TimestampType):
            metrics = {"min_time": F.min(value), "max_time": F.max(value)}
        return [
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            *(
                metrics.get(name, lit(None)).cast(data_type).alias(name)
                for name, data_type in metric_types.items()
            ),
        ]

    return _aggregate_per_column(rows, build_metrics)


def cardinality_profile(rows: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""

    def build_sketch(name: str) -> Column:
        return struct(
            count(name).alias("filled"), distinct_sketch(col(name)).alias("sketch")
        ).alias(name)

    def build_metrics(field: StructField) -> list[Column]:
        non_null_count = total(col(field.name).filled)
        estimate = distinct_estimate(hll_union_agg(col(field.name).sketch))
        return [
            non_null_count.alias("non_null_rows"),
            least(estimate, non_null_count).alias("distinct_estimate"),
        ]

    return _aggregate_per_column(
        _merge_groups(rows).agg(*map(build_sketch, rows.columns)).select(rows.columns),
        build_metrics,
    )


def hot_keys(rows: DataFrame, column: str, min_share: float = 0.005) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-null rows, with estimated counts.

    Tasks exchange fixed-size sketches, so the keys themselves are never shuffled. To avoid false negatives,
    the threshold is 25% below ``min_share``, so values slightly under that share may also be reported.
    """
    threshold = 0.75 * min_share
    partial_sketches = _merge_groups(rows.filter(col(column).isNotNull())).agg(
        expr(f"approx_top_k_accumulate(`{column}`, {TRACKED_KEYS})").alias("sketch"),
        count("*").alias("filled"),
    )
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_KEYS})"
    # Grouping by a constant yields no rows for an empty column, which has no sketch to merge.
    top_k = partial_sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate({combine_sql}, {math.ceil(1 / threshold) + 1})"
        ).alias("frequent"),
        F.sum("filled").alias("non_null_rows"),
    )
    frequent_keys = top_k.select(
        inline("frequent").alias("key_value", "estimated_rows"), "non_null_rows"
    )
    return frequent_keys.filter(
        col("estimated_rows") >= threshold * col("non_null_rows")
    )


def _merge_groups(rows: DataFrame) -> GroupedData:
    return rows.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_merge_group"
    )


def _aggregate_per_column(
    rows: DataFrame, build_metrics: Callable[[StructField], Sequence[Column]]
) -> DataFrame:
    column_stats = [
        struct(lit(field.name).alias("column_name"), *build_metrics(field))
        for field in rows.schema
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))
