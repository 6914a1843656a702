"""Run artifacts, stored in the warehouse's meta layer and used to populate the catalog."""

import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.catalog.profile import describe_tables
from tillhouse.plans.build import SKIPPED, BuildResult, read_table, view_query
from tillhouse.plans.project import FRESHNESS_RULES, TABLES, Table
from tillhouse.quality.freshness import freshness_report
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import create_local_dataframe
from tillhouse.sources.schemas import get_schema
from tillhouse.sources.warehouse import MARTS, META, RAW, STAGING, Warehouse

logger = logging.getLogger(__name__)

MODEL_GRAPH = "model_graph"
MODEL_RESULTS = "model_results"
TEST_RESULTS = "test_results"
FRESHNESS_RESULTS = "freshness_results"
TABLE_PROFILE = "table_profile"

_TEST_RESULTS_SCHEMA = "table_name string, column_name string, test_kind string, failures bigint, status string"
_MODEL_RESULTS_SCHEMA = (
    "table_name string, layer string, build_status string, row_count bigint, tests_run bigint,"
    " tests_failed bigint, failures bigint, blocked_by string, started_at timestamp, duration_ms bigint"
)


@dataclass(frozen=True)
class FreshnessCheck:
    """The stored freshness results, and whether any source is too stale to build from."""

    results: DataFrame
    has_error: bool


def check_freshness(
    warehouse: Warehouse, moments: Sequence[datetime]
) -> FreshnessCheck:
    """Evaluate every source freshness rule as of each timestamp in ``moments`` and store the results."""
    report = freshness_report(
        {name: read_table(warehouse, name) for name in FRESHNESS_RULES},
        FRESHNESS_RULES,
        moments,
    )
    results_df = warehouse.table(META, FRESHNESS_RESULTS).replace(report)
    stale = sorted(
        {
            row.table_name
            for row in results_df.filter("status = 'error'")
            .select("table_name")
            .collect()
        }
    )
    if stale:
        logger.warning("Sources beyond their freshness limit: %s", ", ".join(stale))
    return FreshnessCheck(results_df, has_error=bool(stale))


def store_test_results(
    warehouse: Warehouse, outcomes: Sequence[BuildResult]
) -> DataFrame:
    """Store one row per executed test. Tables that were neither tested nor skipped keep their previous results."""
    rows = (test.asDict() for outcome in outcomes for test in outcome.tests)
    table_names = [
        outcome.table.name
        for outcome in outcomes
        if outcome.tests or outcome.status == SKIPPED
    ]
    return _upsert_records(
        warehouse,
        TEST_RESULTS,
        create_local_dataframe(warehouse.spark, rows, _TEST_RESULTS_SCHEMA),
        table_names,
    )


def store_model_results(
    warehouse: Warehouse, outcomes: Sequence[BuildResult]
) -> DataFrame:
    """Store one row per table with its build status, test counts and any upstream table that blocked it."""
    rows = (
        {
            "table_name": outcome.table.name,
            "layer": outcome.table.layer,
            "build_status": outcome.status,
            "row_count": outcome.row_count,
            "tests_run": len(outcome.tests),
            "tests_failed": outcome.tests_failed,
            "failures": sum(test.failures for test in outcome.tests),
            "blocked_by": (
                min(outcome.failed_upstream, default=None)
                if outcome.status == SKIPPED
                else None
            ),
            "started_at": outcome.started_at,
            "duration_ms": outcome.duration_ms,
        }
        for outcome in outcomes
    )
    results_df = create_local_dataframe(warehouse.spark, rows, _MODEL_RESULTS_SCHEMA)
    return _upsert_records(
        warehouse,
        MODEL_RESULTS,
        results_df,
        [outcome.table.name for outcome in outcomes],
    )


def store_model_graph(warehouse: Warehouse) -> DataFrame:
    """Store the declared sources, models and tests as manifest nodes for the catalog and lineage jobs."""
    nodes = [_table_node(warehouse, table) for table in TABLES.values()]
    nodes += [
        node for table in TABLES.values() for node in _test_nodes(warehouse, table)
    ]
    return warehouse.table(META, MODEL_GRAPH).replace(
        create_local_dataframe(warehouse.spark, nodes, get_schema("manifest_nodes"))
    )


def record_build(warehouse: Warehouse, outcomes: Sequence[BuildResult]) -> DataFrame:
    """Store the model graph, model results and test results, and return the model results."""
    write_tasks = (
        partial(store_model_results, warehouse, outcomes),
        partial(store_test_results, warehouse, outcomes),
        partial(store_model_graph, warehouse),
    )
    return run_in_parallel(warehouse.spark, write_tasks)[0]


def store_profile(
    warehouse: Warehouse, names: Sequence[str], outcomes: Sequence[BuildResult] = ()
) -> DataFrame:
    """Profile the named tables and store one row per column as JSON Lines. Other tables keep their profiles.

    Row counts are reused from ``outcomes`` for tables that were tested during the build.
    """
    tables = {name: read_table(warehouse, name) for name in names}
    physical_tables = (TABLES[name] for name in names if TABLES[name].layer != STAGING)
    sizes = {
        table.name: warehouse.table(table.layer, table.name).size_bytes()
        for table in physical_tables
    }
    row_counts = {
        outcome.table.name: outcome.row_count for outcome in outcomes if outcome.tests
    }
    profile_df = describe_tables(warehouse.spark, tables, sizes, row_counts)
    return _upsert_records(warehouse, TABLE_PROFILE, profile_df, names, "json")


def node_id(warehouse: Warehouse, table: Table) -> str:
    """Return the table's node ID in the model graph and the catalog."""
    return (
        f"{'source' if table.layer == RAW else 'model'}.{warehouse.prefix}.{table.name}"
    )


def _upsert_records(
    warehouse: Warehouse,
    artifact_name: str,
    df: DataFrame,
    table_names: Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Replace the artifact's records for ``table_names``, preserve the rest, and return the new records as stored."""
    artifact_table = warehouse.table(META, artifact_name)
    is_replaced = col("table_name").isin(list(table_names))
    if artifact_table.exists():
        df = artifact_table.read().filter(~is_replaced).unionByName(df).coalesce(1)
    return artifact_table.replace(df, file_format=file_format).filter(is_replaced)


def _get_model_definition(warehouse: Warehouse, table: Table) -> str | None:
    """Return a staging view's SQL or a mart's Python source code."""
    if table.layer == STAGING:
        return view_query(warehouse, table)
    return table.compute and inspect.getsource(table.compute)


def _table_node(warehouse: Warehouse, table: Table) -> Mapping:
    return {
        "node_id": node_id(warehouse, table),
        "project": warehouse.prefix,
        "resource_type": "source" if table.layer == RAW else "model",
        "name": table.name,
        "relation_name": warehouse.relation_name(table.layer, table.name),
        "materialized": {STAGING: "view", MARTS: "table"}.get(table.layer),
        "description": table.notes.description,
        "tags": table.notes.tags,
        "depends_on": [node_id(warehouse, TABLES[name]) for name in table.inputs],
        "doc_columns": [
            {
                "name": name,
                "description": description,
                "is_synthetic": name in table.notes.synthetic,
            }
            for name, description in table.notes.columns.items()
        ],
        "sql_text": _get_model_definition(warehouse, table),
        "warn_after_days": table.freshness and table.freshness.warn_after_days,
        "error_after_days": table.freshness and table.freshness.error_after_days,
    }


def _test_nodes(warehouse: Warehouse, table: Table) -> list[Mapping]:
    return [
        {
            "node_id": f"test.{warehouse.prefix}.{rule.kind}_{table.name}_{rule.column}",
            "project": warehouse.prefix,
            "resource_type": "test",
            "name": f"{rule.kind}_{table.name}_{rule.column}",
            "depends_on": [node_id(warehouse, table)],
            "test_kind": rule.kind,
            "test_column": rule.column,
        }
        for rule in table.rules
    ]
