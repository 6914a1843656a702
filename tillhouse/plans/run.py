"""The end-to-end pipeline: load, check freshness, build and test, profile, and publish to the catalog."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.ingest.loader import load_exports
from tillhouse.operators.rows import labelled, union_by_name
from tillhouse.plans import artifacts
from tillhouse.plans.build import SKIPPED, build, read_table, skip_all
from tillhouse.plans.export import export_run
from tillhouse.plans.project import Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunResult:
    """The result of a run: one summary row per table, and whether all tables were built and passed their tests."""

    summary: DataFrame
    succeeded: bool


def run_all(warehouse: Warehouse, records: DataFrame, as_of: datetime) -> RunResult:
    """Load JSON export records into the raw tables, then ``refresh`` everything downstream."""
    load_exports(warehouse, records)
    return refresh(warehouse, as_of)


def refresh(
    warehouse: Warehouse, as_of: datetime, build_id: str | None = None
) -> RunResult:
    """Rebuild, test and profile all models from the raw tables.

    The build and tests are skipped if a source has a freshness error at ``as_of``; the catalog is updated either way.
    """
    freshness = artifacts.check_freshness(warehouse, [as_of])
    outcomes = (
        skip_all() if freshness.has_error else build(warehouse, build_id=build_id)
    )
    completed = [outcome for outcome in outcomes if outcome.status != SKIPPED]
    artifact_tasks = (
        partial(artifacts.record_build, warehouse, outcomes),
        partial(
            artifacts.store_profile,
            warehouse,
            [outcome.table.name for outcome in completed],
            completed,
        ),
    )
    model_results, profile = run_in_parallel(warehouse.spark, artifact_tasks)
    export_run(warehouse)

    totals = net_totals(warehouse, (outcome.table for outcome in completed))
    summary = _summarise(model_results, profile, freshness.results, totals)
    return RunResult(
        summary,
        len(completed) == len(outcomes)
        and not any(outcome.tests_failed for outcome in outcomes),
    )


def net_totals(warehouse: Warehouse, tables: Iterable[Table]) -> list[DataFrame]:
    """Return a one-row DataFrame of ``table_name`` and ``net_total`` for each stored table with a net column."""
    return [
        labelled(
            read_table(warehouse, mart.name).agg(
                total(mart.net_column).alias("net_total")
            ),
            table_name=mart.name,
        )
        for mart in tables
        if mart.net_column
    ]


def _summarise(
    model_results: DataFrame,
    profile: DataFrame,
    freshness: DataFrame,
    totals: Sequence[DataFrame],
) -> DataFrame:
    """Combine build results, profiles, freshness and totals into one row per table; inputs may omit tables."""
    metrics = union_by_name(
        [
            model_results.withColumn("net_total", lit(None).cast(TOTAL_TYPE)),
            profile.select(
                "table_name", "row_count", col("ordinal").alias("column_count")
            ),
            freshness.select("table_name", col("status").alias("freshness_status")),
            *totals,
        ]
    )
    summary_columns = (
        "layer",
        "build_status",
        "row_count",
        "column_count",
        "tests_run",
        "tests_failed",
        "freshness_status",
        "net_total",
    )
    return metrics.groupBy("table_name").agg(
        *(F.max(column).alias(column) for column in summary_columns)
    )
