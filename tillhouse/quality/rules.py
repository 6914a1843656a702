"""Declarative data tests that find rule violations and report one result per rule."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    lit,
    when,
)

from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import written

KINDS = UNIQUE, NOT_NULL, ACCEPTED_VALUES = ("unique", "not_null", "accepted_values")


@dataclass(frozen=True)
class Rule:
    """A test on one column. ``accepted`` lists the values that an accepted-values rule allows."""

    column: str
    kind: str
    accepted: tuple[str, ...] = ()

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown kind of test {self.kind!r}; choose from {', '.join(KINDS)}"
            )


def key_rules(column: str) -> tuple[Rule, ...]:
    """Return the unique and not-null rules for a primary key column."""
    return Rule(column, UNIQUE), Rule(column, NOT_NULL)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once in a column."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(col("count") > 1)
        .select(column)
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate non-null value with its row count and distinct row count (1 means exact duplicates).

    Duplicates are first identified from ``column`` alone, so that only their rows are compared on all columns.
    """
    duplicates = lookup_join(
        df, written(find_duplicate_values(df, column)), column, "left_semi"
    )
    return (
        duplicates.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(col(column).alias("key_value"))
        .agg(F.sum("_copies").alias("n_records"), count("*").alias("distinct_versions"))
    )


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows with a null in any of ``columns``, listing the affected columns in ``null_columns``."""
    null_columns = concat_ws(
        ",", *(when(col(column).isNull(), column) for column in columns)
    )
    return df.filter(
        " OR ".join(f"`{column}` IS NULL" for column in columns)
    ).withColumn("null_columns", null_columns)


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return each non-null value that is not in ``values``, with its row count."""
    violations = df.filter(~col(column).isin(*values))
    return violations.groupBy(col(column).alias("found_value")).agg(
        count("*").alias("n_records")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return each non-null foreign key value that has no matching parent row, with its row count.

    Uses a union and one aggregation because Spark may push an anti-join below the count, which
    would shuffle all rows of a hot key to a single task and sort them there.
    """
    keys = union_by_name(
        [
            child_df.select(column, lit(True).alias("_is_child")),
            parent_df.select(column),
        ]
    )
    return (
        keys.filter(col(column).isNotNull())
        .groupBy(col(column).alias("missing_value"))
        .agg(
            count("*").alias("n_records"),
            bool_or(col("_is_child").isNull()).alias("_has_parent"),
        )
        .filter(~col("_has_parent"))
        .drop("_has_parent")
    )


def check_report(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Return one row per rule with its failure count, status ('pass' or 'fail') and number of rows tested.

    Failures are duplicate values for a unique rule, rows for a not-null rule, and distinct values
    for an accepted-values rule. Each tested column is scanned once, however many rules it has.
    """
    return union_by_name(
        _check_column(
            table, df, [rule for rule in rules[table] if rule.column == column]
        )
        for table, df in tables.items()
        for column in dict.fromkeys(rule.column for rule in rules[table])
    )


def _check_column(table: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    column = rules[0].column
    needs_values = any(rule.kind != NOT_NULL for rule in rules)
    value = col(column) if needs_values else when(col(column).isNotNull(), True)
    value_counts = df.groupBy(value.alias("value")).agg(count("*").alias("n_records"))
    failures_by_kind = create_map(
        *(expr for rule in rules for expr in (lit(rule.kind), _count_failures(rule)))
    )
    return (
        value_counts.agg(
            failures_by_kind.alias("by_kind"), total("n_records").alias("row_count")
        )
        .select(explode("by_kind").alias("test_kind", "failures"), "row_count")
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            "test_kind",
            "failures",
            when(col("failures") == 0, "pass").otherwise("fail").alias("status"),
            "row_count",
        )
    )


def _count_failures(rule: Rule) -> Column:
    value = col("value")
    if rule.kind == UNIQUE:
        return count_if(value.isNotNull() & (col("n_records") > 1))
    if rule.kind == NOT_NULL:
        return total("n_records", where=value.isNull())
    return count_if(~value.isin(*rule.accepted))
