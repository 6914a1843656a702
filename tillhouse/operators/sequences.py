"""Skew-resistant running totals and lag for groups of any size.

A standard window sorts each group in a single task. These operators range-partition the rows into
slices of roughly equal size, so a skewed group spans many slices. The window runs within each slice,
and values from earlier slices are carried over through a summary with one row per slice boundary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import checkpoint_with_metric

_SLICE = "_slice"


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, or null for the first row.

    The ``order_by`` columns are sorted ascending and must have no ties within a group.
    """
    sliced_df, partitioned = _slice(df, keys, order_by)
    values = struct(*columns)
    last_values = _group_boundary_rows(sliced_df, keys).agg(
        max_by(values, struct(*order_by)).alias("_last")
    )
    carryover = last_values.withColumn(
        "_carried", lag("_last").over(Window.partitionBy(*keys).orderBy(_SLICE))
    )
    lagged = partitioned.withColumn(
        "previous",
        lag(values).over(Window.partitionBy(_SLICE, *keys).orderBy(*order_by)),
    )
    return (
        _join_carryover(lagged, carryover, keys)
        .withColumn("previous", coalesce("previous", "_carried"))
        .drop("_carried")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each named expression in ``totals``.

    The ``order_by`` columns are sorted ascending and must have no ties within a group. Values must be
    non-null integers or monetary decimals. If ``keys`` is empty, all rows form one group.
    """
    sliced_df, partitioned = _slice(df.withColumns(dict(totals)), keys, order_by)
    slice_sums = _group_boundary_rows(sliced_df, keys).agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    carryover = slice_sums.withColumn(
        "_carried", when(count("*").over(preceding_window) > 0, offsets)
    )

    running_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = partitioned.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
    )
    dtypes = dict(partial_df.dtypes)

    def add_offset(name: str) -> Column:
        # Reserve one digit of precision so Spark doesn't reduce the decimal scale to fit the carry.
        operand_type = dtypes[name].replace("decimal(38,", "decimal(37,")
        offset = coalesce(col("_carried")[name], lit(0))
        return (col(name).cast(operand_type) + offset.cast(operand_type)).cast(
            dtypes[name]
        )

    return (
        _join_carryover(partial_df, carryover, keys)
        .withColumns({name: add_offset(name) for name in totals})
        .drop("_carried")
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign slice IDs by range; return the checkpoint and a version with one slice per partition for windowing.

    Range boundaries are sampled, so a checkpoint is required for all consumers to see the same slices.
    """
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    sliced_df, max_slice_id = checkpoint_with_metric(ranged_df, F.max(_SLICE))
    return sliced_df, sliced_df.repartitionById((max_slice_id or 0) + 1, _SLICE)


def _group_boundary_rows(sliced_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group the rows of each slice's first and last key, the only keys that can span slices."""
    if keys:
        group_key = struct(*keys)
        bounds = sliced_df.groupBy(_SLICE).agg(
            F.min(group_key).alias("_lowest"), F.max(group_key).alias("_highest")
        )
        is_boundary = (group_key == col("_lowest")) | (group_key == col("_highest"))
        sliced_df = sliced_df.join(broadcast(bounds), _SLICE).filter(is_boundary)
    return sliced_df.groupBy(_SLICE, *keys)


def _join_carryover(
    df: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join in the ``_carried`` column. At most one group crosses each slice boundary, so the broadcast stays small."""
    lookup_df = carryover.filter(col("_carried").isNotNull()).select(
        _SLICE, *keys, "_carried"
    )
    return lookup_join(df, broadcast(lookup_df), [_SLICE, *keys], match_null=True).drop(
        _SLICE
    )
