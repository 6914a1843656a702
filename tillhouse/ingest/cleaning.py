"""Quarantine raw rows that would fail the key tests, so that models can be built from the valid rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, to_json

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.rows import labelled, repeat_rows, union_by_name
from tillhouse.plans.raw_layer import store_raw_tables
from tillhouse.quality.rules import find_duplicate_values
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import written
from tillhouse.sources.tables import JSON_OPTIONS
from tillhouse.sources.warehouse import QUARANTINE, Warehouse


def split_clean(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid and rejected rows. Every input row appears in exactly one of the two.

    Checks apply in order: a row is 'incomplete' if it contains a null, 'repeated' if it is an extra
    copy of an identical row, and 'conflicting' if a different row has the same key. Each rejected row
    has a ``reason``, a ``key_value`` and the original row serialized as JSON in ``record``.
    """
    columns = rows.columns
    is_complete = expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
    complete = rows.filter(is_complete)
    # Compare full rows only for the few duplicate keys.
    dup_keys = written(find_duplicate_values(complete, key))
    deduped = written(
        lookup_join(complete, dup_keys, key, "left_semi")
        .groupBy(*columns)
        .agg(count("*").alias("copies"))
    )
    conflicts = find_duplicate_values(deduped, key)

    valid = union_by_name(
        [
            lookup_join(complete, dup_keys, key, "left_anti"),
            lookup_join(deduped, conflicts, key, "left_anti"),
        ]
    )
    rejected = union_by_name(
        [
            labelled(rows.filter(~is_complete), reason="incomplete"),
            labelled(
                repeat_rows(deduped.withColumn("copies", col("copies") - 1), "copies"),
                reason="repeated",
            ),
            labelled(
                lookup_join(deduped, conflicts, key, "left_semi"), reason="conflicting"
            ),
        ]
    )
    record_json = to_json(struct(*columns), JSON_OPTIONS)
    return valid.select(*columns), rejected.select(
        "reason", col(key).alias("key_value"), record_json.alias("record")
    )


def quarantine(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write valid rows to the raw tables and rejected rows to the quarantine table, and return the quarantined rows."""
    splits = run_in_parallel(
        warehouse.spark,
        (partial(split_clean, df, df.columns[0]) for df in tables.values()),
    )
    rejected = union_by_name(
        labelled(df, table_name=name) for name, (_, df) in zip(tables, splits)
    )
    quarantined = warehouse.table(QUARANTINE, "raw_rows").replace(rejected)
    store_raw_tables(
        warehouse, {name: valid for name, (valid, _) in zip(tables, splits)}
    )
    return quarantined
