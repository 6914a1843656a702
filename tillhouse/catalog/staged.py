"""Import the staged JSON-lines export into the catalog, including each table's columns, tests and links.

Outgoing links are nested in their entry, so the import is a single write to one table
and readers never see new entries with stale links.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from tillhouse.catalog.imports import get_catalog_table
from tillhouse.functions.dates import instant
from tillhouse.functions.lists import elements
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.snapshots import sync_snapshot
from tillhouse.sources.scratch import written
from tillhouse.sources.warehouse import EXPORT, Warehouse


class ImportValidationError(ValueError):
    """Raised when the staged files fail validation. ``faults`` maps each error type to its count."""

    def __init__(self, faults: dict[str, int]):
        super().__init__(
            "Nothing was imported: "
            + ", ".join(f"{count} {kind}" for kind, count in faults.items())
        )
        self.faults = faults


def import_staged_files(
    warehouse: Warehouse, imported_at: datetime, *, prune: bool = True
) -> DataFrame:
    """Import the staged entries and links into the catalog and return the ``action`` for each ``entry_id``.

    The staged files are validated first, and any error raises ``ImportValidationError``. If ``prune`` is
    false, entries missing from the export are retained with their links. The first import adds columns
    to the catalog, which requires a full rewrite; later imports write only the changed entries.
    """
    entries, links = (
        warehouse.read(EXPORT, name) for name in ("entries", "entry_links")
    )
    if error_counts := count_staging_errors(entries, links):
        raise ImportValidationError(error_counts)

    catalog = get_catalog_table(warehouse)
    staged = _with_links(entries, links)
    existing = (
        catalog.read()
        if catalog.exists()
        else staged.limit(0).withColumn("imported_at", instant(imported_at))
    )
    new_columns = {
        field.name: _default_value(field)
        for field in staged.schema
        if field.name not in existing.columns
    }
    is_upsert = col("action").isin("inserted", "updated")
    is_deleted = col("action") == "deleted"
    plan = sync_snapshot(existing.withColumns(new_columns), staged, "entry_id", prune)
    plan = written(
        plan.withColumn(
            "imported_at",
            when(is_upsert, instant(imported_at)).otherwise(col("imported_at")),
        )
    )
    if new_columns:
        catalog.replace(plan.filter(~is_deleted).drop("action"))
    else:
        catalog.merge(
            plan.filter(is_upsert).drop("action"),
            ["entry_id"],
            removed=plan.filter(is_deleted),
        )
    return plan.select("entry_id", "action")


def count_staging_errors(entries: DataFrame, links: DataFrame) -> dict[str, int]:
    """Count the unreadable lines, the ids that several entries have, and the ids that only links name."""
    references = union_by_name(
        [
            entries.selectExpr(
                "entry_id",
                "true AS is_entry",
                "entry_id IS NULL OR entry_type IS NULL AS is_broken",
            ),
            links.selectExpr(
                "from_entry AS entry_id",
                "concat(from_entry, link_type, to_entry) IS NULL AS is_broken",
            ),
            links.filter("link_type <> 'physical'").selectExpr("to_entry AS entry_id"),
        ]
    )
    aggregations = F.count("is_entry").alias("entries"), count_if("is_broken").alias(
        "broken"
    )
    counts_by_id = references.groupBy("entry_id").agg(*aggregations)
    error_counts = counts_by_id.selectExpr(
        "sum(broken) AS `unreadable lines`",
        "count_if(entry_id IS NOT NULL AND entries > 1) AS `repeated entries`",
        "count_if(entry_id IS NOT NULL AND entries = 0) AS `missing entries`",
    )
    return {
        kind: count for kind, count in error_counts.first().asDict().items() if count
    }


def get_entry_details(catalog: DataFrame) -> DataFrame:
    """Return the details of each imported entry. ``table_columns`` is empty for entries without a physical table."""
    physical_columns = F.filter("columns", lambda _: col("column_count").isNotNull())
    return catalog.select(
        "entry_id",
        "entry_type",
        "description",
        "sql_text",
        "row_count",
        "last_status",
        "max_loaded_at",
        "freshness_status",
        _select_struct_fields("tests", "test_id", "status", "failures").alias("tests"),
        _select_struct_fields(
            physical_columns, "ordinal", "name", "data_type", "description", "is_key"
        ).alias("table_columns"),
        _select_struct_fields("links", "link_type", "to_entry").alias("links"),
    )


def _with_links(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Add each entry's outgoing links as an array. They come from a single manifest row, so they fit in one row."""
    outgoing = sort_array(
        collect_set(F.struct("link_type", "to_entry", "cross_project"))
    )
    links_by_entry = links.groupBy(col("from_entry").alias("entry_id")).agg(
        outgoing.alias("links")
    )
    return entries.join(links_by_entry, "entry_id", "left").withColumn(
        "links", elements("links")
    )


def _default_value(field: StructField) -> Column:
    return (array() if isinstance(field.dataType, ArrayType) else lit(None)).cast(
        field.dataType
    )


def _select_struct_fields(structs: Column | str, *fields: str) -> Column:
    return transform(
        structs, lambda struct: F.struct(*(struct[name].alias(name) for name in fields))
    )
