"""Tests for the data persisted by catalog exports and imports."""

import shutil

import pytest

from tests.support import make_df, collect_sorted_rows, write_tables
from tillhouse import Warehouse
from tillhouse.catalog import entries, imports, jobs, staged
from tillhouse.functions.dates import utc
from tillhouse.sources.files import Folder

MODEL = {
    "node_id": "m",
    "resource_type": "model",
    "relation_name": "a.m",
    "tags": ["b", None, "a", "b"],
    "doc_columns": [
        None,
        {"name": "email", "description": "Contact", "is_synthetic": True},
    ],
}


def test_entries_nest_columns_and_tests_in_deterministic_order(spark):
    def make_test_node(name: str, kind: str) -> dict:
        target_fields = {
            "depends_on": ["m", "m"],
            "test_column": "email" if name == "t3" else "ID",
        }
        return {
            "node_id": name,
            "resource_type": "test",
            "test_kind": kind,
            **target_fields,
        }

    test_nodes = [
        make_test_node("t1", "unique"),
        make_test_node("t2", "not_null"),
        make_test_node("t3", "not_null"),
    ]
    physical_cols = [
        {"name": "EMAIL", "ordinal": 2, "data_type": "TEXT"},
        {"name": "id", "ordinal": 1, "data_type": "INT"},
    ]
    (entry,) = entries.build_entries(
        make_df(spark, "manifest_nodes", [MODEL, *test_nodes]),
        make_df(
            spark,
            "warehouse_tables",
            [{"relation_name": "a.m", "physical_columns": physical_cols}],
        ),
        make_df(
            spark, "run_results", [{"node_id": "t1", "status": "fail", "failures": 7}]
        ),
    ).collect()
    assert entry.tags == ["a", "b"]
    assert entry.columns == [
        (1, "id", "INT", None, False, True),
        (2, "EMAIL", "TEXT", "Contact", True, False),
    ]
    assert entry.tests == [
        ("t1", "ID", "unique", "fail", 7),
        ("t2", "ID", "not_null", None, None),
        ("t3", "email", "not_null", None, None),
    ]


def test_export_requires_only_manifest(spark, warehouse, untidy_dir, tmp_path):
    shutil.copy(f"{untidy_dir}/manifest_nodes.parquet", tmp_path)
    with pytest.warns(UserWarning, match="going on without it"):
        manifest_only_df = jobs.catalog_entry_export(spark, str(tmp_path), warehouse)
    assert collect_sorted_rows(
        manifest_only_df.select("row_count", "last_status").distinct()
    ) == [(None, None)]

    full_df = jobs.catalog_entry_export(spark, untidy_dir, warehouse)
    assert collect_sorted_rows(
        spark.table("ecommerce_export.entries").select(*full_df.columns)
    ) == collect_sorted_rows(full_df)
    assert full_df.count() == manifest_only_df.count()


def test_validation_records_problems_without_importing(spark, warehouse, untidy_dir):
    problems_df = jobs.catalog_import_validation(spark, untidy_dir, warehouse)
    assert collect_sorted_rows(
        warehouse.read("export", "import_problems")
    ) == collect_sorted_rows(problems_df)
    assert not imports.get_catalog_table(warehouse).exists()


def test_full_import_matches_report_and_is_idempotent(spark, warehouse, untidy_dir):
    report_df = jobs.catalog_sync_full(spark, untidy_dir, warehouse)
    expected_rows = collect_sorted_rows(
        report_df.filter("action <> 'deleted'").drop("action")
    )
    assert (
        collect_sorted_rows(spark.table("ecommerce_catalog.entries")) == expected_rows
    )

    rerun_df = jobs.catalog_sync_full(spark, untidy_dir, warehouse, utc(2026, 2, 1))
    assert collect_sorted_rows(rerun_df.select("action").distinct()) == [("unchanged",)]
    assert (
        collect_sorted_rows(spark.table("ecommerce_catalog.entries")) == expected_rows
    )


def test_aspects_only_import_preserves_entries_and_is_idempotent(
    spark, warehouse, untidy_dir
):
    report_df = jobs.catalog_sync_aspects_only(spark, untidy_dir, warehouse).drop(
        "action"
    )
    catalog = imports.get_catalog_table(warehouse)
    first_import_df = catalog.read()
    assert collect_sorted_rows(
        first_import_df.select(*report_df.columns)
    ) == collect_sorted_rows(report_df)

    rerun_df = jobs.catalog_sync_aspects_only(
        spark, untidy_dir, warehouse, utc(2026, 2, 1)
    )
    assert collect_sorted_rows(rerun_df.select("action").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]
    assert collect_sorted_rows(catalog.read()) == collect_sorted_rows(first_import_df)


def test_new_run_status_is_stored_without_counting_as_update(spark, warehouse):
    catalog = imports.get_catalog_table(warehouse)
    manifest_df = make_df(spark, "manifest_nodes", [MODEL])
    for day, status, action in ((1, "success", "inserted"), (2, "error", "unchanged")):
        results_df = make_df(
            spark,
            "run_results",
            [{"node_id": "m", "status": status, "started_at": utc(2026, 1, day)}],
        )
        assert (
            imports.run_incremental_import(
                catalog, manifest_df, results_df, utc(2026, 1, day)
            )
            .first()
            .action
            == action
        )
        assert collect_sorted_rows(
            catalog.read().select("last_status", "imported_at")
        ) == [(status, utc(2026, 1, 1))]


def stage(warehouse, *nodes: dict) -> None:
    tables = {"manifest_nodes": nodes, "warehouse_tables": [], "run_results": []}
    entries.export_with_links(
        warehouse,
        *(make_df(warehouse.spark, *table) for table in tables.items()),
        every_node=True,
    )


def test_staged_import_syncs_catalog_with_manifest(warehouse):
    def import_nodes(*nodes: dict, prune: bool = True) -> list[tuple]:
        stage(warehouse, *nodes)
        staged.import_staged_files(warehouse, utc(2026, 1, 1), prune=prune)
        return collect_sorted_rows(
            imports.get_catalog_table(warehouse)
            .read()
            .selectExpr("entry_id", "description", "links.to_entry")
        )

    child = {"node_id": "child", "resource_type": "model", "depends_on": ["m"]}
    assert import_nodes(MODEL, child) == [("child", None, ["m"]), ("m", None, [])]
    assert import_nodes({**MODEL, "description": "new"}, prune=False) == [
        ("child", None, ["m"]),
        ("m", "new", []),
    ]
    assert import_nodes(MODEL) == [("m", None, [])]


def test_catalog_stores_columns_keys_tests_freshness_and_links(
    spark, warehouse, tmp_path
):
    column_docs = [{"name": "ID", "description": text} for text in (None, "b", "a")]
    source = {
        "node_id": "s",
        "resource_type": "source",
        "relation_name": "a.s",
        "warn_after_days": 1,
    }
    key_test = {
        "resource_type": "test",
        "depends_on": ["s", "s", "gone"],
        "test_column": "Id",
    }
    physical_cols = [
        {"name": "id", "ordinal": 2},
        {"ordinal": 1},
        None,
        {"name": "x"},
        {"name": "id", "ordinal": 2},
    ]
    tables = {
        "manifest_nodes": [
            {**source, "doc_columns": column_docs},
            {**MODEL, "depends_on": ["s"], "sql_text": "SELECT\n1", "description": ""},
            {**key_test, "node_id": "t1", "test_kind": "unique"},
            {**key_test, "node_id": "t2", "test_kind": "not_null"},
        ],
        "warehouse_tables": [
            {"relation_name": "a.s", "row_count": 5, "physical_columns": physical_cols}
        ],
        "run_results": [
            {
                "node_id": "s",
                "status": "success",
                "started_at": utc(2026, 1, 3),
                "max_loaded_at": utc(2026, 1, 1),
            },
            {
                "node_id": "t1",
                "status": "pass",
                "started_at": utc(2026, 1, 3),
                "result_id": 1,
                "failures": 0,
            },
            {
                "node_id": "t1",
                "status": "fail",
                "started_at": utc(2026, 1, 3),
                "result_id": 2,
                "failures": 7,
            },
        ],
        "catalog_entries": [
            {"entry_id": "gone", "entry_type": "model"},
            {"entry_id": "m", "description": "old"},
        ],
    }
    catalog_df = jobs.catalog_export_and_import(
        spark, write_tables(tmp_path / "data", tables), warehouse
    )
    model, source, failed_test, unexecuted_test = catalog_df.orderBy(
        "entry_id"
    ).collect()

    assert model == (
        "m",
        "model",
        "",
        "SELECT\n1",
        None,
        None,
        None,
        None,
        [],
        [],
        [("depends_on", "s")],
    )
    assert (source.row_count, source.freshness_status, source.links) == (
        5,
        "warn",
        [("physical", "a.s")],
    )
    assert source.tests == [("t1", "fail", 7), ("t2", None, None)]
    assert source.table_columns == [
        (None, "x", None, None, False),
        *[(2, "id", None, "a", True)] * 2,
    ]
    assert (
        failed_test.last_status,
        unexecuted_test.last_status,
        unexecuted_test.links,
    ) == ("fail", None, [("tests", "s")])


def test_interrupted_import_can_be_retried_and_is_idempotent(
    spark, warehouse, untidy_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    jobs.catalog_sync_aspects_only(spark, untidy_dir, warehouse)
    rows_before = collect_sorted_rows(spark.table("ecommerce_catalog.entries"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            imports.get_catalog_table(warehouse), "_commit", raise_interrupted
        )
        jobs.catalog_export_and_import(spark, untidy_dir, warehouse)
    assert collect_sorted_rows(spark.table("ecommerce_catalog.entries")) == rows_before

    jobs.catalog_export_and_import(spark, untidy_dir, warehouse)
    imported_rows = collect_sorted_rows(spark.table("ecommerce_catalog.entries"))
    rerun_df = staged.import_staged_files(warehouse, utc(2026, 2, 1))
    assert collect_sorted_rows(rerun_df.select("action").distinct()) == [("unchanged",)]
    assert (
        collect_sorted_rows(spark.table("ecommerce_catalog.entries")) == imported_rows
    )


def test_import_rejects_corrupt_staged_files(spark, warehouse):
    stage(warehouse, MODEL)
    # Synthetic invalid records: a truncated line, a duplicate entry and a dangling link.
    invalid_lines = {
        "entries": '{"entry_id": "cut\n{"entry_id": "m", "entry_type": "model"}\n',
        "entry_links": '{"from_entry": "m", "link_type": "depends_on", "to_entry": "nowhere"}\n',
    }
    for name, lines in invalid_lines.items():
        Folder(spark, *warehouse.table("export", name).locations()).publish_text(
            "damage.json", lines
        )
    with pytest.raises(staged.ImportValidationError) as exc_info:
        staged.import_staged_files(Warehouse(spark, warehouse.root), utc(2026, 1, 1))
    assert exc_info.value.faults == {
        "unreadable lines": 1,
        "repeated entries": 1,
        "missing entries": 1,
    }
    assert not imports.get_catalog_table(warehouse).exists()
