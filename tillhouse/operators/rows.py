"""Helpers to union, deduplicate, rank and repeat rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, max_by, sequence, struct

COPIES_PER_CHUNK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each row's source after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_by``. Also supports streaming DataFrames.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    )
    return latest_df.select(
        *(column if column in keys else f"_newest.{column}" for column in df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so a
    large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based copy index.

    Copies are generated in chunks that are repartitioned first, so a large count is distributed across tasks.
    """
    count = col(count_col).cast("long")
    step = lit(chunk_size).cast("long")
    chunks = df.filter(count > 0).withColumn(
        "_first", explode(sequence(lit(1).cast("long"), count, step))
    )
    copy_indices = sequence("_first", least(col("_first") + step - 1, count))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(count_col, explode(copy_indices))
        .drop("_first")
    )
