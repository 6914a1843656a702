"""Load full exports. A load is all records sharing a load ID and target table; it is accepted or rejected as a whole."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, when

from tillhouse.functions.money import zero_if_null
from tillhouse.ingest.records import (
    bad_records,
    select_valid_rows,
    parse_records,
    read_json_lines,
)
from tillhouse.plans.raw_layer import store_raw_tables
from tillhouse.sources.inputs import empty_input
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.warehouse import META, QUARANTINE, RAW, Warehouse


class RejectedLoad(ValueError):
    """Raised when an export contains an invalid record. The target table is left unchanged."""


def validate_loads(records: DataFrame) -> DataFrame:
    """Return each load's total and invalid record counts, its outcome, and the table's row count after it.

    A load with any invalid record is 'rejected'. Among a target table's accepted loads, the one with
    the highest load ID is 'current' and the rest are 'replaced'.
    """
    load_counts = (
        parse_records(records)
        .groupBy("load_id", "target_table")
        .agg(count("*").alias("records"), count("reason").alias("bad_records"))
    )
    is_accepted = col("bad_records") == 0
    table_window = Window.partitionBy("target_table")
    outcome = (
        when(~is_accepted, "rejected")
        .when(
            col("load_id")
            == F.max(when(is_accepted, col("load_id"))).over(table_window),
            "current",
        )
        .otherwise("replaced")
    )
    table_row_count = last(when(is_accepted, col("records")), ignorenulls=True).over(
        table_window.orderBy("load_id")
    )
    return load_counts.withColumns(
        {"outcome": outcome, "table_rows": zero_if_null(table_row_count)}
    )


def load_exports(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite each raw table with its current load, and return the result of ``validate_loads``.

    All records are validated before any raw table is written. A table with no accepted load
    is left unchanged, or created empty if it doesn't exist.
    """
    load_results = warehouse.table(META, "load_results").replace(
        validate_loads(records)
    )
    current_loads = (
        load_results.filter(col("outcome") == "current")
        .select("target_table", "load_id")
        .collect()
    )
    tables = {
        table: select_valid_rows(records.filter(col("load_id") == load_id), table)
        for table, load_id in current_loads
    }
    for table in RAW_TABLES:
        if table not in tables and not warehouse.table(RAW, table).exists():
            tables[table] = empty_input(warehouse.spark, table)
    store_raw_tables(warehouse, tables)
    return load_results


def load_json_lines(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    """Overwrite a raw table with a JSON Lines export and return it. Raise ``RejectedLoad`` on invalid lines."""
    records = read_json_lines(warehouse.spark, path, table)
    rejected_records = quarantine_bad_records(warehouse, records)
    if not rejected_records.isEmpty():
        quarantine_table = warehouse.relation_name(QUARANTINE, "load_records")
        raise RejectedLoad(
            f"{path} has {rejected_records.count()} bad lines for {table}; see {quarantine_table}"
        )
    return store_raw_tables(warehouse, {table: select_valid_rows(records, table)})[
        table
    ]


def quarantine_bad_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write invalid records to quarantine with their rejection reason and original payload, and return them."""
    return warehouse.table(QUARANTINE, "load_records").replace(
        bad_records(parse_records(records))
    )
