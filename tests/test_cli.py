"""End-to-end CLI tests, from an empty warehouse to an imported catalog."""

import pytest

from tests import small_shop
from tests.support import collect_sorted_rows, write_tables
from tillhouse import cli


@pytest.fixture
def tillhouse(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str, as_of: str = "2026-01-01") -> int:
        return cli.main(["--warehouse", warehouse.root, "--as-of", as_of, *args])

    return run_cli


def test_generated_data_passes_all_checks_and_imports_into_catalog(
    tillhouse, warehouse, empty_dir, capsys
):
    assert tillhouse("generate") == 0
    assert tillhouse("run") == 0
    assert collect_sorted_rows(
        warehouse.read("meta", "test_results").groupBy("status").count()
    ) == [("pass", 35)]

    assert tillhouse("import-catalog", "--validate-only") == 0
    assert not warehouse.table("catalog", "entries").exists()
    assert (
        tillhouse("import-catalog") == tillhouse("import-catalog", "--keep-absent") == 0
    )
    entries_df = warehouse.read("catalog", "entries")
    assert entries_df.count() == 16 + 35
    never_run_df = entries_df.filter("last_run_at IS NULL").select("entry_id")
    assert collect_sorted_rows(never_run_df) == [("source.ecommerce.raw_order_items",)]

    capsys.readouterr()
    assert tillhouse("lineage", "raw_products", "--direction", "downstream") == 0
    output = capsys.readouterr().out
    assert "fct_product_performance" in output and "fct_orders" not in output
    assert tillhouse("freshness", as_of="2026-03-01") == 1

    assert tillhouse("refresh", empty_dir, as_of="2026-03-01") == 0
    assert (
        warehouse.read("catalog", "entries")
        .filter("name = 'raw_orders'")
        .first()
        .freshness_status
        == "error"
    )


def test_failed_tests_and_rejected_loads_exit_nonzero(tillhouse, untidy_dir, tmp_path):
    assert tillhouse("attach", untidy_dir) == 0
    assert tillhouse("build", "--domain", "operations") == 1
    (tmp_path / "orders.json").write_text("{}\n")
    assert tillhouse("load", "raw_orders", str(tmp_path / "orders.json")) == 1


def test_runs_job_by_name(tillhouse, warehouse, small_shop_dir):
    assert tillhouse("job", "relationship_violations", small_shop_dir) == 0
    missing_df = warehouse.read("reports", "relationship_violations").select(
        "missing_value"
    )
    assert collect_sorted_rows(missing_df) == [("C9",), ("O9",), ("P9",)]


def test_sql_resolves_tables_and_views_dropped_from_spark_catalog(
    spark, tillhouse, small_shop_dir, capsys
):
    assert (
        tillhouse("--prefix", "forgotten", "job", "dim_products", small_shop_dir) == 0
    )
    for layer in ("staging", "raw", "marts"):
        spark.sql(f"DROP DATABASE forgotten_{layer} CASCADE")
    capsys.readouterr()
    from_clause = "forgotten_marts.dim_products JOIN forgotten_staging.stg_products USING (product_id, product_name)"
    assert (
        tillhouse(
            "--prefix",
            "forgotten",
            "sql",
            f"SELECT min(product_name) FROM {from_clause}",
        )
        == 0
    )
    assert "Atlas" in capsys.readouterr().out


def test_catalog_records_test_failures_freshness_keys_and_sql(
    spark, tillhouse, tmp_path
):
    tables = {
        **small_shop.TABLES,
        "raw_customers": small_shop.TABLES["raw_customers"] * 2,
    }
    assert tillhouse("attach", write_tables(tmp_path / "data", tables)) == 0
    assert tillhouse("run", as_of="2024-03-01") == 1
    assert tillhouse("import-catalog") == 0

    entries = {
        row.name: row for row in spark.table("ecommerce_catalog.entries").collect()
    }
    failed_tests = [
        (test.test_id, test.failures)
        for test in entries["raw_customers"].tests
        if test.status == "fail"
    ]
    assert failed_tests == [("test.ecommerce.unique_raw_customers_customer_id", 5)]
    assert entries["raw_customers"].freshness_status == "warn"
    assert [
        column.name for column in entries["fct_orders"].columns if column.is_key
    ] == ["order_id"]
    assert "net_order_revenue" in entries["fct_orders"].sql_text
    assert (
        sum(
            link.link_type == "depends_on"
            for entry in entries.values()
            for link in entry.links
        )
        == 16
    )


def test_sql_output_is_not_truncated(spark, tillhouse, tmp_path, capsys):
    assert tillhouse("sql", "SELECT id, id FROM range(500)") == 0
    assert capsys.readouterr().out.splitlines() == [
        "id\tid",
        *(f"{n}\t{n}" for n in range(500)),
    ]
    assert (
        tillhouse(
            "sql", "SELECT id FROM range(500)", "--output", str(tmp_path / "result")
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 500
