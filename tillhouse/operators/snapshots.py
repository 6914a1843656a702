"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when


def compare_snapshots(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning each key with its ``action`` and its rows as ``old`` and ``new`` structs.

    Keys must be unique within each snapshot. The action is 'inserted', 'deleted', 'updated' if any of
    ``compare_cols`` differs (using null-safe equality), or 'unchanged'.
    """

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            key,
            struct(*(column for column in df.columns if column != key)).alias(alias),
        )

    is_unchanged = expr(
        " AND ".join(f"old.`{column}` <=> new.`{column}`" for column in compare_cols)
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        to_struct(old, "old")
        .join(to_struct(new, "new"), key, "full")
        .select(key, action.alias("action"), "old", "new")
    )


def sync_snapshot(
    target_df: DataFrame, source_df: DataFrame, key: str, prune: bool = True
) -> DataFrame:
    """Plan the merge of a source snapshot into a target table, returning the key, ``action`` and table columns.

    Source values take precedence. A row missing from the source retains its target values and is marked
    'deleted', or 'kept' if ``prune`` is false. Columns that exist only in ``target_df`` are preserved.
    """
    compare_cols = [column for column in source_df.columns if column != key]
    target_only_cols = [
        column for column in target_df.columns if column not in source_df.columns
    ]
    is_missing = col("new").isNull()
    return compare_snapshots(target_df, source_df, key, compare_cols).select(
        key,
        (
            col("action")
            if prune
            else when(is_missing, "kept").otherwise(col("action"))
        ).alias("action"),
        *(
            when(is_missing, col("old")[name]).otherwise(col("new")[name]).alias(name)
            for name in compare_cols
        ),
        *(col("old")[name].alias(name) for name in target_only_cols),
    )
