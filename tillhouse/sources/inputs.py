"""Readers for input tables, each stored in a data directory as a file or subdirectory named ``<table>.parquet``."""

import warnings
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder
from tillhouse.sources.schemas import COLUMNS, RAW_TABLES, get_schema


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(get_schema(table)).parquet(input_path(data_dir, table))


def read_optional_input(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Read an optional input table. Warn and return None if it is missing."""
    if not Folder(spark, data_dir).has(f"{table}.parquet"):
        warnings.warn(
            f"{input_path(data_dir, table)} is missing; going on without it",
            stacklevel=2,
        )
        return None
    return read_input(spark, data_dir, table)


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five raw tables into a dict keyed by table name."""
    return {table: read_input(spark, data_dir, table) for table in RAW_TABLES}


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream. ``files_per_batch`` spreads a backlog over micro-batches."""
    # The file source requires a plain path to be a directory. A glob also matches single-file tables.
    pattern = input_path(data_dir, "{" + table + "}")
    return (
        spark.readStream.schema(get_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as definitions or results. Missing fields are null.

    Converting through Arrow produces a local relation, which is read without Python workers and
    written as a single file.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def empty_input(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the schema of an input table."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in COLUMNS[table].items())
    )
