"""Table profiling for the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_in_parallel
from tillhouse.sources.annotations import DESCRIPTION, IS_SYNTHETIC
from tillhouse.sources.inputs import create_local_dataframe

PROFILE_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, description string,"
    " is_synthetic boolean, row_count bigint, size_bytes bigint"
)


def describe_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    table_sizes: Mapping[str, int],
    known_row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per table column with its ordinal, type and annotations, plus the table's row count and size.

    Rows are counted only for tables missing from ``known_row_counts``. Tables missing from
    ``table_sizes``, such as views, have a null ``size_bytes``.
    """
    row_counts = dict(known_row_counts or {})
    tables_to_count = [name for name in tables if name not in row_counts]
    row_counts.update(
        zip(
            tables_to_count,
            run_in_parallel(spark, (tables[name].count for name in tables_to_count)),
        )
    )
    column_profiles = (
        {
            "table_name": name,
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
            "description": field.metadata.get(DESCRIPTION),
            "is_synthetic": field.metadata.get(IS_SYNTHETIC, False),
            "row_count": row_counts[name],
            "size_bytes": table_sizes.get(name),
        }
        for name, df in tables.items()
        for ordinal, field in enumerate(df.schema, start=1)
    )
    return create_local_dataframe(spark, column_profiles, PROFILE_SCHEMA)
