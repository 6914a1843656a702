"""Maintain a persistent warehouse and its catalog: a full build, then a partial refresh per batch of order updates.

Both record failed tests and stale sources in the catalog instead of aborting. Both are safe to
rerun after an interruption.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat_ws,
    sort_array,
    struct,
    substring_index,
    transform,
)

from tillhouse.catalog.imports import get_catalog_table
from tillhouse.changes.orders import APPLIED_UPDATES_TABLE, merge_updates
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import artifacts
from tillhouse.plans.build import build
from tillhouse.plans.export import import_run
from tillhouse.plans.project import FINANCE, MART_TABLES, TABLES, get_domain_marts
from tillhouse.plans.run import net_totals
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import HISTORY, MARTS, RAW, Warehouse

REFRESHED_TABLES = ("raw_orders", "stg_orders", *get_domain_marts(FINANCE))


def build_and_publish_all(warehouse: Warehouse, as_of: datetime) -> None:
    """Build, test and catalog every model from the stored raw tables, preserving other projects' entries."""
    _publish(warehouse, list(TABLES), as_of)


def refresh_finance(warehouse: Warehouse, updates: DataFrame, as_of: datetime) -> None:
    """Merge order updates into the stored orders, rebuild and retest the finance marts, and update the catalog.

    The data, test results and catalog entries of all other tables are unchanged.
    """
    merge_updates(
        warehouse.table(RAW, "raw_orders"),
        warehouse.table(HISTORY, APPLIED_UPDATES_TABLE),
        updates,
    )
    _publish(warehouse, REFRESHED_TABLES, as_of)


def shop_overview(warehouse: Warehouse) -> DataFrame:
    """Return the row count, key, test results, freshness, parents and SQL of each shop table in the catalog.

    Everything is read from the catalog except ``net_total``, which is summed from the stored marts.
    """

    def to_test_result(test: Column) -> Column:
        test_id = concat_ws("_", test["test_kind"], "name", test["test_column"])
        return struct(
            test_id.alias("test_id"),
            test["status"].alias("status"),
            test["failures"].alias("failures"),
        )

    is_shop_table = col("entry_id").isin(
        [artifacts.node_id(warehouse, table) for table in TABLES.values()]
    )
    entries = (
        get_catalog_table(warehouse)
        .read()
        .filter(is_shop_table)
        .withColumn("table_name", col("name"))
    )
    totals = union_by_name(
        net_totals(
            warehouse,
            (
                mart
                for mart in MART_TABLES
                if warehouse.table(MARTS, mart.name).exists()
            ),
        )
    )
    dependencies = F.filter("links", lambda link: link["link_type"] == "depends_on")
    return entries.join(totals, "table_name", "left").select(
        "table_name",
        "row_count",
        "net_total",
        array_min(F.filter("columns", lambda column: column["is_key"])["name"]).alias(
            "key_column"
        ),
        sort_array(transform("tests", to_test_result)).alias("tests"),
        "max_loaded_at",
        "freshness_status",
        sort_array(
            transform(
                dependencies, lambda link: substring_index(link["to_entry"], ".", -1)
            )
        ).alias("parents"),
        col("sql_text").alias("logic"),
    )


def _publish(warehouse: Warehouse, table_names: Sequence[str], as_of: datetime) -> None:
    artifacts.check_freshness(warehouse, [as_of])
    all_outcomes = build(
        warehouse, table_names, tested=table_names, stop_at_failures=False
    )
    outcomes = [
        outcome for outcome in all_outcomes if outcome.table.name in table_names
    ]
    artifact_tasks = (
        partial(artifacts.record_build, warehouse, outcomes),
        partial(artifacts.store_profile, warehouse, table_names, outcomes),
    )
    run_in_parallel(warehouse.spark, artifact_tasks)
    import_run(warehouse, as_of, prune=False)
