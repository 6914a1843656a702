"""Test edge cases of the catalog, lineage and change data capture jobs against hand-computed results."""

import json
from decimal import Decimal

from tests.worked import NEW_YEAR, node, result
from tillhouse.catalog import jobs as catalog
from tillhouse.changes import jobs as changes
from tillhouse.functions.dates import utc
from tillhouse.lineage import jobs as lineage

MICROSECONDS_PER_DAY = 86_400_000_000


def test_schema_drift_ignores_case_but_not_whitespace(run_on):
    doc_columns = [
        {"name": "ID"},
        {"name": "id"},
        {"name": "mail "},
        {"name": None},
        None,
    ]
    physical_columns = [
        {"name": "Id"},
        {"name": "mail", "data_type": "TEXT"},
        {"name": "MAIL", "data_type": "BLOB"},
    ]
    nodes = [
        node("m", "model", doc_columns=doc_columns),
        node("unstored", "model", doc_columns=doc_columns),
    ]
    tables = [{"relation_name": "m", "physical_columns": physical_columns}]
    assert run_on(
        catalog.schema_drift, manifest_nodes=nodes, warehouse_tables=tables
    ) == [
        ("m", "mail", "m", "undocumented", "BLOB"),
        ("m", "mail ", "m", "missing_in_warehouse", None),
    ]


def test_key_coverage_requires_unique_and_not_null_on_same_column(run_on):
    tests = [
        ("a", "unique", "id"),
        ("a", "not_null", "id"),
        ("b", "unique", "id"),
        ("b", "not_null", "other"),
    ]
    nodes = [
        node(
            "a",
            "model",
            description="text",
            doc_columns=[{"description": "text"}, {"description": " "}, None],
        ),
        node("b", "source", description=" \n"),
        node("c", "model"),
        *(
            node(
                f"t{n}",
                "test",
                project="audit",
                depends_on=[table],
                test_kind=kind,
                test_column=column,
            )
            for n, (table, kind, column) in enumerate(tests)
        ),
    ]
    actual = run_on(catalog.documentation_and_test_coverage, manifest_nodes=nodes)
    assert actual == [("shop", 3, 1, 2, 1, 2, 1, Decimal("66.67"))]


def test_freshness_breach_requires_exceeding_threshold(run_on):
    nodes = [
        node("probed", "source", warn_after_days=1, error_after_days=2),
        node("quiet", "source", warn_after_days=1),
        node("unlimited", "source"),
    ]
    checks = [
        result(day, "probed", "success", day, max_loaded_at=NEW_YEAR)
        for day in (2, 3, 4, 4)
    ]
    checks += [
        result(5, "probed", "error", 5),
        result(6, "probed", "success", 6, max_loaded_at=utc(2025, 2, 1)),
    ]
    assert run_on(
        catalog.freshness_history, manifest_nodes=nodes, run_results=checks
    ) == [
        ("probed", 5, 2, 1, 2, 3 * MICROSECONDS_PER_DAY, utc(2025, 1, 5)),
        ("quiet", 0, 0, 0, 0, None, None),
    ]


def test_errors_and_duplicate_results_do_not_reset_failure_streak(run_on):
    statuses = ["fail", "pass", "warn", "error", "fail"]
    results = [
        result(day, "t", status, day, failures=9 - day)
        for day, status in enumerate(statuses, 1)
    ]
    tied_results = [result(11, "u", "pass", 1), result(10, "u", "fail", 1)]
    nodes = [node("t", "test"), node("u", "test")]
    assert run_on(
        catalog.test_reliability,
        manifest_nodes=nodes,
        run_results=results[::-1] * 2 + tied_results,
    ) == [
        ("t", 4, 3, 2, 2, utc(2025, 1, 3), 8),
        ("u", 2, 1, 1, 0, None, None),
    ]


def test_runtime_regression_requires_twice_the_median_of_at_least_three_prior_builds(
    run_on,
):
    durations = {
        "doubled": [10, 20, 31, 900, 51],
        "nearly": [10, 20, 31, 900, 50],
        "young": [1, 1, 99],
    }
    builds = [
        (name, day, ms)
        for name, history in durations.items()
        for day, ms in enumerate(history, 1)
    ]
    results = [
        result(n, name, "success", day, duration_ms=ms)
        for n, (name, day, ms) in enumerate(builds)
    ]
    nodes = [node(name, "model") for name in durations]
    actual = run_on(
        catalog.model_runtime_regressions, manifest_nodes=nodes, run_results=results * 2
    )
    assert actual == [("doubled", 5, 51, 4, 25.5, 2.0)]


def test_declared_vs_observed_lineage_ignores_self_loops_and_duplicates(run_on):
    nodes = [
        node("a", "source"),
        node("b", "source"),
        node("m", "model", depends_on=["a", "b", "m", "unknown"]),
    ]
    events = [(1, None, NEW_YEAR, "m", ["a", "a", "m", None])] * 2 + [
        (2, None, utc(2025, 1, 2), "m", ["a", "A"])
    ]
    assert run_on(
        lineage.lineage_declared_vs_observed,
        manifest_nodes=nodes,
        lineage_events=events,
    ) == [
        ("A", "m", "observed_only", 1, utc(2025, 1, 2)),
        ("a", "m", "both", 2, utc(2025, 1, 2)),
        ("b", "m", "declared_only", 0, None),
    ]


def test_status_history_collapses_consecutive_duplicates_and_keeps_timestamp_ties(
    run_on,
):
    states = [
        (1, " Pending", False),
        (2, "pending", False),
        (3, "shipped", False),
        (3, "stray", True),
    ]
    updates = [
        (n, "o", "c", status, None, is_deleted, utc(2025, 1, day))
        for n, (day, status, is_deleted) in enumerate(states)
    ]
    jan_3 = utc(2025, 1, 3)
    assert run_on(changes.order_status_history, order_updates=updates[::-1] * 2) == [
        ("o", 1, "pending", False, NEW_YEAR, jan_3, False),
        ("o", 2, "shipped", False, jan_3, jan_3, False),
        ("o", 3, None, True, jan_3, None, True),
    ]


def test_snapshot_diff_compares_normalised_values(run_on):
    midnight = "2025-01-01T00:00:00Z"
    snapshot_rows = [
        *((1, id_, "shipped", midnight) for id_ in ("same", "changed", "gone")),
        (2, "between", "shipped", midnight),
        (3, "same", " SHIPPED", "2025-01-01T02:00:00+02:00"),
        (3, "changed", "shipped", midnight),
        (3, "changed", "returned", midnight),
        (3, "gone", "shipped", "no time"),
        (3, "new", "pending", "20250101T000000Z"),
    ]

    def make_payload(id_: str, status: str, timestamp: str) -> str:
        return json.dumps(
            {
                "order_id": id_,
                "customer_id": "c",
                "order_status": status,
                "order_timestamp": timestamp,
            }
        )

    records = [
        (n, load_id, "raw_orders", None, make_payload(*fields))
        for n, (load_id, *fields) in enumerate(snapshot_rows)
    ]
    assert run_on(changes.load_snapshot_diff, load_records=records) == [
        ("changed", "changed", "c", "c", "shipped", "returned", NEW_YEAR, NEW_YEAR),
        ("gone", "deleted", "c", None, "shipped", None, NEW_YEAR, None),
        ("new", "inserted", None, "c", None, "pending", None, NEW_YEAR),
    ]
