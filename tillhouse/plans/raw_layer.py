"""Populate a warehouse's raw layer, either by attaching external files or by storing the data."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans.project import TABLES, with_upstream
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import input_path, read_input
from tillhouse.sources.schemas import RAW_TABLES, get_schema
from tillhouse.sources.warehouse import RAW, Warehouse


def attach_raw_tables(
    warehouse: Warehouse,
    data_dir: str,
    targets: Iterable[str] = tuple(TABLES),
    *,
    replace: bool = False
) -> Warehouse:
    """Attach the files in ``data_dir`` as the raw tables upstream of ``targets``, without copying them.

    A raw table that was loaded or merged into keeps its rows, unless ``replace`` is set.
    """

    def attach_table(name: str) -> None:
        table = warehouse.table(RAW, name)
        if replace or not table.holds_own_rows():
            table.attach(
                input_path(data_dir, name), get_schema(name), TABLES[name].notes
            )

    source_names = (
        table.name for table in with_upstream(targets) if table.layer == RAW
    )
    run_in_parallel(
        warehouse.spark, (partial(attach_table, name) for name in source_names)
    )
    return warehouse


def store_raw_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the given raw tables, applying their declared annotations, and return the stored tables."""
    write_tasks = [
        partial(warehouse.table(RAW, name).replace, df, TABLES[name].notes)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(warehouse.spark, write_tasks)))


def store_missing_raw_tables(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Load from ``data_dir`` any raw tables whose data is not yet stored in the warehouse."""
    missing_names = (
        name for name in RAW_TABLES if not warehouse.table(RAW, name).holds_own_rows()
    )
    store_raw_tables(
        warehouse,
        {name: read_input(warehouse.spark, data_dir, name) for name in missing_names},
    )
    return warehouse
