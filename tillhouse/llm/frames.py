"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tillhouse.session import apply_defaults
from tillhouse.sources.files import ScratchFolder
from tillhouse.sources.scratch import get_checkpoint_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_working_tables: ContextVar[list[ScratchFolder]] = ContextVar("working_tables")


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return size(split_words(text)).cast("long")


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def wrap_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in an ``original`` struct alongside ``columns``, to avoid column name collisions."""
    return rows.select(struct("*").alias("original"), *columns)


def unwrap_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo ``wrap_rows`` and append ``extra_cols``, replacing any original columns of the same name."""
    original_cols = [
        name
        for name in rows.schema["original"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("original")[name].alias(name) for name in original_cols), *extra_cols
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits narrow rows. A batch of text is held in several copies in off-heap memory.
    """
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet in the checkpoint directory, and let Spark clean up their shuffle files.

    The shuffle files are never read again and would otherwise fill disks until the next garbage collection.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    applied_keys = apply_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        rows.write.parquet(folder.path)
    finally:
        for conf_key in applied_keys:
            spark.conf.unset(conf_key)
    folder.remove_on_exit()
    _working_tables.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it wrote."""
    scratch_folders: list[ScratchFolder] = []
    context_token = _working_tables.set(scratch_folders)
    try:
        rows = compute()
    finally:
        _working_tables.reset(context_token)
    result = stored(rows)
    for folder in scratch_folders:
        folder.remove()
    return result


def materialize_with_row_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Materialize the rows with a unique id in ``id_col``, even for duplicates. Ids are stable once written."""
    return stored(rows.withColumn(id_col, monotonically_increasing_id()))
