"""Freshness checks based on each table's latest timestamp."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

from tillhouse.functions.dates import (
    MICROSECONDS_PER_DAY,
    instant,
    microseconds_between,
)
from tillhouse.operators.rows import union_by_name


@dataclass(frozen=True)
class FreshnessRule:
    """A table's timestamp column and the age thresholds for freshness warnings and errors."""

    column: str
    warn_after_days: int | None
    error_after_days: int | None


def freshness_status(
    age_microseconds: Column, warn_after_days: Column, error_after_days: Column
) -> Column:
    """Classify an age as 'error', 'warn' or 'pass'.

    A threshold must be strictly exceeded, and null thresholds are ignored. A null age is an error.
    """

    def exceeds(threshold_days: Column) -> Column:
        return (
            age_microseconds
            > threshold_days.cast("decimal(10,0)") * MICROSECONDS_PER_DAY
        )

    return (
        when(age_microseconds.isNull() | exceeds(error_after_days), "error")
        .when(exceeds(warn_after_days), "warn")
        .otherwise("pass")
    )


def freshness(
    df: DataFrame, rule: FreshnessRule, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the latest timestamp, age and status at each of ``as_of_times``, scanning one column once."""
    age = microseconds_between("max_loaded_at", "as_of")
    status = freshness_status(
        age, lit(rule.warn_after_days), lit(rule.error_after_days)
    )
    return (
        df.agg(F.max(rule.column).alias("max_loaded_at"))
        .select(
            explode(array(*map(instant, as_of_times))).alias("as_of"), "max_loaded_at"
        )
        .withColumns({"age_microseconds": age, "status": status})
    )


def freshness_report(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, FreshnessRule],
    as_of_times: Sequence[datetime],
) -> DataFrame:
    """Return the ``freshness`` results for every table that has a rule."""
    return union_by_name(
        freshness(tables[name], rule, as_of_times).select(
            lit(name).alias("table_name"), "*"
        )
        for name, rule in rules.items()
    )
