"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import small_shop, untidy_shop
from tests.support import (
    FORCE_SHUFFLE_CONF,
    collect_sorted_rows,
    with_settings,
    write_tables,
)
from tillhouse import Warehouse, build_session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data, such as {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.memory": "6g",
            # Short jobs on small datasets do not benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def spread_out(spark) -> Iterator[None]:
    with with_settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_shop_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small_shop"), small_shop.TABLES)


@pytest.fixture(scope="session")
def untidy_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("untidy"), untidy_shop.make_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run_on(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a helper that runs a job on the named tables (all others empty) and collects the sorted rows."""
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path / "data", tables))
    )
