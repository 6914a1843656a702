"""Build and test the declared tables in a warehouse."""

import logging
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

from tillhouse.models import staging
from tillhouse.plans.project import (
    STAGING_VIEWS,
    TABLES,
    Table,
    get_domain_marts,
    with_upstream,
)
from tillhouse.quality.rules import check_report
from tillhouse.sources.warehouse import MARTS, RAW, STAGING, Warehouse

logger = logging.getLogger(__name__)

SOURCE = "source"
BUILT = "built"
KEPT = "kept"
SKIPPED = "skipped"


@dataclass(frozen=True)
class BuildResult:
    """Build status and test results for one table.

    ``tests`` holds the table's rows from ``check_report``. ``failed_upstream`` names its direct
    and transitive dependencies that failed a test.
    """

    table: Table
    status: str
    tests: Sequence[Row] = ()
    failed_upstream: frozenset[str] = frozenset()
    started_at: datetime | None = None
    duration_ms: int | None = None

    @property
    def row_count(self) -> int | None:
        """The row count collected during testing, or None if the table wasn't tested."""
        return self.tests[0].row_count if self.tests else None

    @property
    def tests_failed(self) -> int:
        """The number of failed tests on this table, excluding upstream failures."""
        return sum(test.failures > 0 for test in self.tests)


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a declared table by name. Staging views are evaluated against the current raw table."""
    table = TABLES[name]
    if table.layer == STAGING:
        return table.notes.apply(
            read_table(warehouse, *table.inputs).selectExpr(*staging.select_list(name))
        )
    return warehouse.read(table.layer, name)


def view_query(warehouse: Warehouse, view: Table) -> str:
    """Return the SQL that defines a staging view."""
    return f"SELECT {', '.join(staging.select_list(view.name))} FROM {warehouse.relation_name(RAW, *view.inputs)}"


def publish_view(warehouse: Warehouse, view: Table) -> None:
    """Publish a staging model as a persistent view in its namespace and as an unqualified temporary view."""
    spark = warehouse.spark
    namespace = warehouse.namespace(STAGING)
    namespace.register_view(
        view.name,
        view_query(warehouse, view),
        read_table(warehouse, view.name).schema,
        view.notes,
    )
    if not (warehouse.steps_aside and spark.catalog.tableExists(view.name)):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view.name} AS SELECT * FROM {namespace.name}.{view.name}"
        )


def build(
    warehouse: Warehouse,
    selected: Iterable[str] = tuple(TABLES),
    *,
    tested: Collection[str] = tuple(TABLES),
    stop_at_failures: bool = True,
    build_id: str | None = None,
) -> list[BuildResult]:
    """Build the selected tables and their dependencies, testing those in ``tested`` before building downstream.

    With ``stop_at_failures``, tables downstream of a failed test are skipped and keep their stored
    version. Rerunning with the same ``build_id`` reuses the marts that were already completed,
    unless their inputs have been written since. Tables that don't depend on each other are built
    in parallel.
    """

    def build_table(table: Table, upstream_futures: Sequence[Future]) -> BuildResult:
        failed_upstream: set[str] = set()
        for upstream in map(Future.result, upstream_futures):
            failed_upstream |= upstream.failed_upstream | (
                {upstream.table.name} if upstream.tests_failed else set()
            )
        if failed_upstream and stop_at_failures:
            logger.info(
                "%s: skipped after failed tests on %s",
                table.name,
                ", ".join(sorted(failed_upstream)),
            )
            return BuildResult(
                table, SKIPPED, failed_upstream=frozenset(failed_upstream)
            )
        started_at = datetime.now(timezone.utc)
        status = _materialize(warehouse, table, build_id)
        duration_ms = (datetime.now(timezone.utc) - started_at) // timedelta(
            milliseconds=1
        )
        tests = (
            _run_tests(warehouse, table, [f.result() for f in upstream_futures])
            if table.name in tested
            else ()
        )
        outcome = BuildResult(
            table, status, tests, frozenset(failed_upstream), started_at, duration_ms
        )
        level = logging.WARNING if outcome.tests_failed else logging.INFO
        logger.log(
            level,
            "%s: %s, %d of %d tests failed",
            table.name,
            status,
            outcome.tests_failed,
            len(tests),
        )
        return outcome

    tables = with_upstream(selected)
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(TABLES)) as pool:
        for table in tables:
            task = inheritable_thread_target(warehouse.spark)(build_table)
            futures[table.name] = pool.submit(
                task, table, [futures[name] for name in table.inputs]
            )
    return [future.result() for future in futures.values()]


def build_domain(
    warehouse: Warehouse, domain: str, build_id: str | None = None
) -> list[BuildResult]:
    """Build a domain's marts and their upstream marts regardless of test failures, and return their results."""
    marts = [
        table.name
        for table in with_upstream(get_domain_marts(domain))
        if table.layer == MARTS
    ]
    outcomes = build(
        warehouse, marts, tested=marts, stop_at_failures=False, build_id=build_id
    )
    return [outcome for outcome in outcomes if outcome.table.layer == MARTS]


def register_tables_and_views(warehouse: Warehouse) -> None:
    """Register all stored tables and staging views in a session whose catalog doesn't contain them."""
    for table in warehouse.stored_tables():
        table.read()
    for view in STAGING_VIEWS:
        if warehouse.table(RAW, *view.inputs).exists():
            publish_view(warehouse, view)


def skip_all() -> list[BuildResult]:
    """Return results marking every model as skipped, for a build that was blocked from starting."""
    return [
        BuildResult(table, SOURCE if table.layer == RAW else SKIPPED)
        for table in TABLES.values()
    ]


def _materialize(warehouse: Warehouse, table: Table, build_id: str | None) -> str:
    if table.layer == RAW:
        return SOURCE
    if table.layer == STAGING:
        publish_view(warehouse, table)
        return BUILT
    mart = warehouse.table(MARTS, table.name)
    stamp = (
        None
        if build_id is None
        else f"build {build_id} from {_input_versions(warehouse, table)}"
    )
    if stamp is not None and mart.has_stamp(stamp):
        return KEPT
    mart.replace(
        table.compute(*(read_table(warehouse, name) for name in table.inputs)),
        table.notes,
        stamp=stamp,
    )
    return BUILT


def _input_versions(warehouse: Warehouse, mart: Table) -> dict[str, int]:
    physical_tables = (
        table for table in with_upstream(mart.inputs) if table.layer != STAGING
    )
    return {
        table.name: warehouse.table(table.layer, table.name).current().number
        for table in physical_tables
    }


def _run_tests(
    warehouse: Warehouse, table: Table, upstream_results: Sequence[BuildResult]
) -> list[Row]:
    """Run a table's tests. Staging views preserve every row, so pass-through columns can reuse raw test results."""
    if table.layer == STAGING:
        (source_result,), column_exprs = (
            upstream_results,
            staging.EXPRESSIONS[table.name],
        )
        is_passthrough = all(
            column_exprs[rule.column] == rule.column for rule in table.rules
        )
        if (
            source_result.tests
            and source_result.table.rules == table.rules
            and is_passthrough
        ):
            return [
                Row(**{**test.asDict(), "table_name": table.name})
                for test in source_result.tests
            ]
    return check_report(
        {table.name: read_table(warehouse, table.name)}, {table.name: table.rules}
    ).collect()
