"""Equi-joins that let Spark split skewed partitions.

Adaptive Query Execution (AQE) splits a skewed join partition only if both inputs come directly from
a shuffle. A side that was just aggregated on the join key reuses the aggregate's partitioning
instead, so all rows for a hot key on the other side go to one task. These joins use null-safe
equality (``<=>``), which makes Spark reshuffle both sides. The cost is one extra shuffle of the
small, aggregated side, or none if that side is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit


def lookup_join(
    df: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    match_null: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``other``, which has few rows per key.

    Join key columns appear once in the result. Null keys never match unless ``match_null`` is set.
    """
    key_aliases = {column: f"_other_{column}" for column in _key_columns(key)}
    if not match_null:
        key_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key_aliases)
        other = other.filter(key_not_null)
        if how in ("inner", "left_semi"):
            df = df.filter(key_not_null)
    condition = expr(
        " AND ".join(
            f"`{column}` <=> `{alias}`" for column, alias in key_aliases.items()
        )
    )
    return df.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    *,
    match_null: bool = False,
) -> DataFrame:
    """Return the rows of ``df`` whose join key has a match in ``other``."""
    return lookup_join(
        df,
        other.select(*_key_columns(key)).distinct(),
        key,
        "left_semi",
        match_null=match_null,
    )


def semi_join_with_pushdown(
    df: DataFrame,
    batch: DataFrame,
    key: str | Sequence[str],
    *,
    match_null: bool = False,
) -> DataFrame:
    """Apply ``semi_join`` to a large table and a small, materialised batch, with predicate pushdown.

    The batch's min and max of the leading key column are pushed down to the table scan. If keys
    increase over time, as ids and dates usually do, Spark can skip older files.
    """
    leading_key = _key_columns(key)[0]
    # Only literals can be pushed down to the scan. Collecting via Arrow preserves timestamp time zones.
    (bounds,) = batch.agg(F.min(leading_key), F.max(leading_key)).toArrow().to_pylist()
    in_range = col(leading_key).between(*map(lit, bounds.values())) | (
        col(leading_key).isNull() & match_null
    )
    return semi_join(df.filter(in_range), batch, key, match_null=match_null)


def anti_join(
    df: DataFrame,
    other: DataFrame,
    key: str | Sequence[str],
    *,
    match_null: bool = False,
) -> DataFrame:
    """Return the rows of ``df`` whose join key has no match in ``other``."""
    return lookup_join(
        df,
        other.select(*_key_columns(key)).distinct(),
        key,
        "left_anti",
        match_null=match_null,
    )


def _key_columns(key: str | Sequence[str]) -> Sequence[str]:
    return [key] if isinstance(key, str) else key
