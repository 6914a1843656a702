"""Tests for builds, build artifacts and the end-to-end pipeline from source exports to catalog entries."""

import dataclasses
import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, nullif, substring_index

from tests import small_shop
from tests.support import collect_sorted_rows, write_tables
from tillhouse import Warehouse
from tillhouse.changes import jobs as change_jobs
from tillhouse.functions.dates import utc
from tillhouse.lineage.edges import get_declared_edges, lineage_closure
from tillhouse.models import jobs as model_jobs
from tillhouse.plans import artifacts, jobs
from tillhouse.plans.build import build, build_domain, read_table
from tillhouse.plans.export import export_run
from tillhouse.plans.project import MART_TABLES, TABLES
from tillhouse.plans.raw_layer import attach_raw_tables, store_raw_tables
from tillhouse.sources import registry
from tillhouse.sources.schemas import RAW_COLUMNS

# At IN_TIME the latest signup is 29 days old, a freshness warning; two days later, at TOO_LATE, it is an error.
IN_TIME = utc(2024, 3, 1)
TOO_LATE = utc(2024, 3, 3)


@pytest.fixture
def shop(warehouse, small_shop_dir) -> Warehouse:
    return attach_raw_tables(warehouse, small_shop_dir)


@pytest.fixture
def exports_dir(spark, tmp_path) -> str:
    def serialize_row(table: str, row: tuple) -> str:
        fields = dict(zip(RAW_COLUMNS[table], row))
        return json.dumps(
            fields,
            default=lambda v: float(v) if isinstance(v, Decimal) else v.isoformat(),
        )

    payloads = [
        (table, serialize_row(table, row))
        for table, rows in small_shop.TABLES.items()
        for row in rows
    ]
    records = [
        (record_id, 1, table, IN_TIME, payload)
        for record_id, (table, payload) in enumerate(payloads)
    ]
    return write_tables(tmp_path / "exports", {"load_records": records})


def get_mart_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current version number of each mart, omitting marts with no version."""
    versions = {
        mart.name: warehouse.table("marts", mart.name).version() for mart in MART_TABLES
    }
    return {name: version.number for name, version in versions.items() if version}


def test_tables_are_declared_in_topological_order():
    names = list(TABLES)
    assert all(
        names.index(name) < names.index(table.name)
        for table in TABLES.values()
        for name in table.inputs
    )
    assert (len(names), sum(len(table.rules) for table in TABLES.values())) == (16, 35)


def test_staging_view_is_queryable_and_reflects_raw_table_changes(
    spark, warehouse, small_shop_dir
):
    staged_df = model_jobs.stg_customers(spark, small_shop_dir, warehouse)
    view_name = "ecommerce_staging.stg_customers"
    assert (
        collect_sorted_rows(spark.table(view_name))
        == collect_sorted_rows(spark.table("stg_customers"))
        == collect_sorted_rows(staged_df)
    )
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    synthetic_cols = [
        field.name for field in staged_df.schema if field.metadata.get("is_synthetic")
    ]
    assert synthetic_cols == ["first_name", "last_name", "email"]
    assert registry.get_table_properties(spark, view_name)[
        "synthetic_columns"
    ] == ",".join(synthetic_cols)
    for view in (view_name, "stg_customers"):
        assert [
            field.name
            for field in spark.table(view).schema
            if field.metadata.get("is_synthetic")
        ] == synthetic_cols

    store_raw_tables(
        warehouse,
        {
            "raw_customers": read_table(warehouse, "raw_customers").filter(
                "customer_id = 'C1'"
            )
        },
    )
    assert spark.table(view_name).count() == spark.table("stg_customers").count() == 1


def test_failed_data_test_skips_downstream_tables_and_leaves_them_unchanged(shop):
    assert not any(outcome.tests_failed for outcome in build(shop))
    customers_df = read_table(shop, "raw_customers")
    store_raw_tables(
        shop,
        {
            "raw_customers": customers_df.union(
                customers_df.filter("customer_id = 'C1'")
            )
        },
    )

    results_df = artifacts.record_build(shop, build(shop))
    skipped = ["dim_customers", "fct_customer_lifetime_value", "stg_customers"]
    blocked_df = results_df.filter("build_status = 'skipped'").select(
        "table_name", "blocked_by"
    )
    assert collect_sorted_rows(blocked_df) == [
        (name, "raw_customers") for name in skipped
    ]
    assert get_mart_versions(shop) == {
        mart.name: 1 if mart.name in skipped else 2 for mart in MART_TABLES
    }
    failed_df = shop.read("meta", "test_results").filter("status = 'fail'")
    assert collect_sorted_rows(failed_df) == [
        ("raw_customers", "customer_id", "unique", 1, "fail")
    ]


def test_failed_data_test_on_mart_blocks_downstream_tables(shop):
    orders_df = read_table(shop, "raw_orders").withColumn(
        "customer_id", nullif("customer_id", lit("C9"))
    )
    store_raw_tables(shop, {"raw_orders": orders_df})
    skipped = {
        outcome.table.name: outcome.failed_upstream
        for outcome in build(shop)
        if outcome.status == "skipped"
    }
    downstream_tables = [
        "fct_daily_revenue",
        "dim_customers",
        "fct_customer_lifetime_value",
    ]
    assert skipped == dict.fromkeys(downstream_tables, {"fct_orders"})


def test_domain_build_materializes_only_required_marts(spark, shop):
    with pytest.raises(ValueError, match="Unknown domain"):
        build_domain(shop, "legal")
    build_domain(shop, "marketing")
    assert set(get_mart_versions(shop)) == {
        "fct_orders",
        "dim_customers",
        "fct_customer_lifetime_value",
    }
    assert (
        registry.get_table_properties(spark, "ecommerce_marts.dim_customers")["tags"]
        == "marketing"
    )
    assert (
        spark.table("ecommerce_marts.dim_customers")
        .schema["email"]
        .metadata["is_synthetic"]
    )


def test_interrupted_build_resumes_from_storage(spark, shop, monkeypatch):
    mart = TABLES["dim_customers"]

    def compute_with_error(*inputs):
        return mart.compute(*inputs).filter(
            "if(customer_id = 'C4', raise_error('stop'), true)"
        )

    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="stop"
    ):
        patch.setitem(
            TABLES, mart.name, dataclasses.replace(mart, compute=compute_with_error)
        )
        build(shop, tested=(), build_id="tonight")
    pending_marts = {"dim_customers", "fct_customer_lifetime_value"}
    assert not pending_marts & get_mart_versions(shop).keys()

    spark.sql("DROP TABLE ecommerce_raw.raw_customers")
    reopened = Warehouse(spark, shop.root)
    outcomes = [
        outcome
        for outcome in build(reopened, tested=(), build_id="tonight")
        if outcome.table.layer == "marts"
    ]
    assert {
        outcome.table.name for outcome in outcomes if outcome.status == "built"
    } == pending_marts
    assert list(get_mart_versions(reopened).values()) == [1] * 6
    assert read_table(reopened, "dim_customers").count() == 5

    build(reopened, ["dim_products"], tested=(), build_id="tomorrow")
    assert get_mart_versions(reopened)["dim_products"] == 2


def test_resumed_build_rebuilds_marts_with_changed_inputs(shop):
    build(shop, tested=(), build_id="tonight")
    store_raw_tables(
        shop,
        {"raw_products": read_table(shop, "raw_products").filter("product_id = 'P1'")},
    )
    build(shop, tested=(), build_id="tonight")
    rebuilt_marts = {
        name for name, version in get_mart_versions(shop).items() if version == 2
    }
    assert rebuilt_marts == {"dim_products", "fct_product_performance"}


def test_freshness_threshold_triggers_only_when_exceeded(shop):
    as_of_times = [
        utc(2024, 3, day, 10, 0, 0, microsecond)
        for day in (5, 10)
        for microsecond in (0, 1)
    ]
    freshness = artifacts.check_freshness(shop, as_of_times)
    statuses_df = freshness.results.filter("table_name = 'raw_orders'").select(
        "as_of", "status"
    )
    assert collect_sorted_rows(statuses_df) == list(
        zip(as_of_times, ["pass", "warn", "warn", "error"])
    )
    assert (
        freshness.has_error and not artifacts.check_freshness(shop, [IN_TIME]).has_error
    )


@pytest.mark.parametrize("folder", ["untidy_dir", "empty_dir"])
def test_profile_matches_stored_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profile = jobs.profile_tables(spark, data_dir).collect()
    assert sorted(row[:4] for row in profile) == sorted(
        (table, name, position, data_type)
        for table, columns in RAW_COLUMNS.items()
        for position, (name, data_type) in enumerate(columns.items(), start=1)
    )
    for row in profile:
        assert (
            row.row_count
            == pq.read_metadata(f"{data_dir}/{row.table_name}.parquet").num_rows
        )
        assert row.size_bytes > 0
        assert row.is_synthetic == (
            row.column_name in ("first_name", "last_name", "email")
        )
        assert bool(row.description) == (row.is_synthetic or row.ordinal == 1)


def test_stored_model_graph_supports_lineage_queries(warehouse):
    upstream_counts = dict(
        collect_sorted_rows(
            lineage_closure(get_declared_edges(artifacts.store_model_graph(warehouse)))
            .groupBy(1)
            .count()
        )
    )
    marts = (
        "fct_daily_revenue",
        "fct_customer_lifetime_value",
        "fct_product_performance",
    )
    assert [upstream_counts[f"model.ecommerce.{name}"] for name in marts] == [7, 10, 7]


def test_end_to_end_run_builds_and_exports_idempotently(spark, warehouse, exports_dir):
    summary = collect_sorted_rows(
        jobs.end_to_end_run(spark, exports_dir, warehouse, "whole", IN_TIME)
    )
    by_table = {row[0]: row[1:] for row in summary}
    assert len(summary) == 16 and sum(row[5] for row in summary) == 35
    assert by_table["raw_customers"] == ("raw", "source", 5, 6, 2, 0, "warn", None)
    assert by_table["raw_order_items"] == ("raw", "source", 7, 5, 2, 0, None, None)
    assert by_table["stg_payments"] == ("staging", "built", 6, 7, 2, 0, None, None)
    assert by_table["fct_orders"] == ("marts", "built", 7, 12, 3, 0, None, 635)
    assert [by_table[mart.name][-1] for mart in MART_TABLES] == [
        635,
        635,
        650,
        650,
        None,
        700,
    ]

    (entries_dir,) = (
        warehouse.with_prefix("whole").table("export", "entries").locations()
    )
    files = Path(entries_dir.removeprefix("file:")).glob("*.json")
    entries = {
        entry["name"]: entry
        for file in files
        for entry in map(json.loads, file.read_text().splitlines())
    }
    assert entries.keys() == TABLES.keys()
    customers = entries["dim_customers"]
    assert (customers["relation_name"], customers["tags"]) == (
        "whole_marts.dim_customers",
        ["marketing"],
    )
    assert (
        customers["row_count"],
        customers["tests_passed"],
        customers["last_status"],
    ) == (5, 3, "success")
    assert [column["name"] for column in customers["columns"]] == spark.table(
        "whole_marts.dim_customers"
    ).columns
    assert entries["raw_customers"]["freshness_status"] == "warn"
    assert spark.table("whole_export.entry_links").count() == 16 + 35 + 16

    assert (
        collect_sorted_rows(
            jobs.end_to_end_run(spark, exports_dir, warehouse, "whole", IN_TIME)
        )
        == summary
    )


def test_stale_sources_abort_run_before_build(spark, warehouse, exports_dir):
    summary = collect_sorted_rows(
        jobs.end_to_end_run(spark, exports_dir, warehouse, as_of=TOO_LATE)
    )
    by_table = {row[0]: row[2:] for row in summary}
    assert by_table["raw_customers"] == ("source", 5, 6, 0, 0, "error", None)
    assert (
        list(by_table.values()).count(("skipped", None, None, 0, 0, None, None)) == 11
    )
    assert get_mart_versions(warehouse) == {}


def test_export_warns_on_missing_artifacts_and_requires_model_graph(warehouse):
    with pytest.warns(UserWarning), pytest.raises(LookupError, match="model graph"):
        export_run(warehouse)
    artifacts.store_model_graph(warehouse)
    with pytest.warns(UserWarning, match="is missing") as caught_warnings:
        assert export_run(warehouse).count() == 16
    missing = [
        str(warning.message).split()[0]
        for warning in caught_warnings
        if warning.category is UserWarning
    ]
    artifact_tables = [
        "table_profile",
        "model_results",
        "test_results",
        "freshness_results",
    ]
    assert missing == [f"ecommerce_meta.{name}" for name in artifact_tables]


def test_table_health_matches_recorded_test_results(spark, warehouse, untidy_dir):
    health_df = jobs.table_health(spark, untidy_dir, warehouse)
    actual_df = health_df.select(
        substring_index("entry_id", ".", -1),
        "row_count",
        "tests_declared",
        "tests_failed",
    )
    expected_df = warehouse.read("meta", "model_results").select(
        "table_name", "row_count", "tests_run", "tests_failed"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert health_df.filter("freshness_status IS NOT NULL").count() == 4


def test_jobs_preserve_existing_warehouse_tables(
    spark, warehouse, untidy_dir, small_shop_dir
):
    change_jobs.orders_upsert(spark, untidy_dir, warehouse)
    merged_rows = collect_sorted_rows(warehouse.read("raw", "raw_orders"))
    jobs.source_freshness(spark, untidy_dir, warehouse)
    results = collect_sorted_rows(jobs.data_test_report(spark, untidy_dir, warehouse))
    jobs.profile_tables(spark, untidy_dir, warehouse)
    model_jobs.dim_products(spark, untidy_dir, warehouse)
    assert collect_sorted_rows(spark.table("ecommerce_raw.raw_orders")) == merged_rows
    assert (
        collect_sorted_rows(spark.table("ecommerce_meta.test_results")) == results
        and len(results) == 35
    )

    names = [
        "stg_products",
        "ecommerce_raw.raw_products",
        "ecommerce_marts.dim_products",
    ]
    rows_before = [collect_sorted_rows(spark.table(name)) for name in names]
    one_off_rows = collect_sorted_rows(model_jobs.dim_products(spark, small_shop_dir))
    assert [collect_sorted_rows(spark.table(name)) for name in names] == rows_before
    assert (
        collect_sorted_rows(spark.table("ecommerce_one_off_marts.dim_products"))
        == one_off_rows
        != rows_before[-1]
    )


def test_one_off_runs_reuse_prefix_until_persistent_warehouse_claims_it(
    spark, warehouse
):
    def write_and_get_relation_name(target: Warehouse) -> str:
        target.table("marts", "numbers").replace(spark.range(1))
        return target.relation_name("marts", "numbers")

    for target in (Warehouse.fresh(spark), Warehouse.fresh(spark), warehouse):
        assert (
            write_and_get_relation_name(target.with_prefix("contested"))
            == "contested_marts.numbers"
        )
    assert (
        write_and_get_relation_name(Warehouse.fresh(spark, "contested"))
        == "contested_one_off_marts.numbers"
    )
