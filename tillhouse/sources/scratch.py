"""Materialisation of intermediate results in shared storage, so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.files import ScratchFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as temporary Parquet files to truncate its lineage.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    rows.write.parquet(folder.path)
    folder.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)


def checkpoint_with_metric(
    rows: DataFrame,
    metric: Column,
    materialise: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[DataFrame, Any]:
    """Truncate the DataFrame's lineage and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialised = materialise(rows.observe(observation, metric.alias("value")))
    return materialised, observation.get["value"]


@contextmanager
def written_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise like ``written``, but read back through ``spark`` and delete the files when the context exits."""
    folder = ScratchFolder(spark, get_checkpoint_dir(spark))
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
