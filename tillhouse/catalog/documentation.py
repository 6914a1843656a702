"""Reports on schema drift, documentation coverage and test coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillhouse.catalog.nodes import (
    explode_dependencies,
    filter_nodes_by_type,
    get_table_nodes,
)
from tillhouse.functions.lists import elements
from tillhouse.functions.money import average, total
from tillhouse.functions.text import has_text, to_lower
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.rules import NOT_NULL, UNIQUE


def find_column_drift(manifest: DataFrame, tables: DataFrame) -> DataFrame:
    """Return columns found in a node's documentation or its physical table but not both, ignoring case."""

    def normalize_columns(array_column: str, is_physical: bool) -> Column:
        return transform(
            elements(array_column),
            lambda column: struct(
                to_lower(column["name"]).alias("column_name"),
                lit(is_physical).alias("is_physical"),
                (
                    column["data_type"] if is_physical else lit(None).cast("string")
                ).alias("data_type"),
            ),
        )

    matched_nodes = lookup_join(
        get_table_nodes(manifest),
        tables.select("relation_name", "physical_columns"),
        "relation_name",
        "inner",
    )
    all_columns = concat(
        normalize_columns("doc_columns", False),
        normalize_columns("physical_columns", True),
    )
    drift_type = when(bool_and("is_physical"), "undocumented").when(
        ~bool_or("is_physical"), "missing_in_warehouse"
    )
    return (
        matched_nodes.select("node_id", "relation_name", inline(all_columns))
        .filter(col("column_name").isNotNull())
        .groupBy("node_id", "column_name", "relation_name")
        .agg(drift_type.alias("drift"), F.min("data_type").alias("data_type"))
        .filter(col("drift").isNotNull())
    )


def compute_coverage_by_project(manifest: DataFrame) -> DataFrame:
    """Compute each project's documentation coverage (tables and columns) and test coverage (tables).

    A table is key-tested if one of its columns has both a unique and a not-null test.
    """
    test_kind = col("test_kind")
    is_key = (
        col("test_column").isNotNull()
        & bool_or(test_kind == UNIQUE)
        & bool_or(test_kind == NOT_NULL)
    )
    tested_nodes = (
        explode_dependencies(
            filter_nodes_by_type(manifest, "test"), "test_kind", "test_column"
        )
        .groupBy("parent_id", "test_column")
        .agg(is_key.alias("is_key"))
        .groupBy(col("parent_id").alias("node_id"))
        .agg((count_if("is_key") > 0).alias("has_key"))
    )
    doc_columns = elements("doc_columns")
    project_coverage = (
        get_table_nodes(manifest)
        .select(
            "node_id",
            "project",
            has_text(col("description")).alias("is_described"),
            size(doc_columns).alias("listed"),
            size(
                F.filter(doc_columns, lambda column: has_text(column["description"]))
            ).alias("described"),
        )
        .join(tested_nodes, "node_id", "left")
        .groupBy("project")
        .agg(
            count("*").alias("table_count"),
            count_if("is_described").alias("described_tables"),
            count("has_key").alias("tested_tables"),
            count_if("has_key").alias("key_tested_tables"),
            total("listed").alias("listed_columns"),
            total("described").alias("described_columns"),
        )
    )
    return project_coverage.withColumn(
        "tested_percentage", average(100 * col("tested_tables"), col("table_count"))
    )
