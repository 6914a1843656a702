"""Test table storage, catalog registration and the shared scratch directory."""

import contextlib
import itertools
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.support import make_df, sort_rows, collect_sorted_rows
from tillhouse import Warehouse
from tillhouse.functions.dates import utc
from tillhouse.sources import merged_tables, registry, scratch, tables
from tillhouse.sources.annotations import Annotations

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(warehouse):
    return warehouse.table("marts", "pairs")


@pytest.fixture
def merged(warehouse):
    return warehouse.table("history", "pairs")


def test_namespace_uses_prefix_and_trimmed_layer(warehouse):
    assert warehouse.namespace(" marts ").name == "ecommerce_marts"
    assert warehouse.with_prefix("dev").namespace().name == "dev_staging"
    with pytest.raises(ValueError, match="table name"):
        warehouse.table("marts", "../elsewhere")


def test_table_does_not_exist_until_write_is_committed(spark, table):
    table.write_part(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert not table.exists()
    with pytest.raises(LookupError):
        table.read()


def test_annotations_persist_in_storage_and_catalog(spark, warehouse, table):
    annotations = Annotations(
        "The shop's pairs", {"key": "A name"}, synthetic=("key",), tags=("finance",)
    )
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), annotations)

    reloaded_df = Warehouse(spark, warehouse.root).read("marts", "pairs")
    for df in (reloaded_df, spark.table(table.name)):
        assert df.schema["key"].metadata == {"comment": "A name", "is_synthetic": True}
        assert collect_sorted_rows(df) == [("a", 1)]
    assert spark.catalog.getTable(table.name).description == "The shop's pairs"
    assert registry.get_table_properties(spark, table.name)["tags"] == "finance"


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    original_df = table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    original_locations = table.locations()
    table.replace(original_df.withColumn("value", col("value") + 1))
    assert table.unused_locations() == original_locations
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [("a", 2)]
    )
    assert collect_sorted_rows(original_df) == [("a", 1)]


@pytest.mark.parametrize(
    ("layer", "write"),
    [
        ("marts", tables.StoredTable.replace),
        ("history", lambda table, df: table.merge(df, ["key"])),
    ],
)
def test_failed_write_preserves_previous_version(spark, warehouse, layer, write):
    table = warehouse.table(layer, "pairs")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("1", 1)]))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS key", "if(id < 90, int(id), raise_error('stop')) AS value"
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        write(table, failing_df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [("1", 1)]
    )


def test_catalog_table_stays_readable_when_merge_fails_at_any_statement(
    spark, merged, monkeypatch
):
    original_sql = spark.sql
    for fail_at in itertools.count():
        merged.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
        statement_counter = itertools.count()

        def failing_sql(*args, **kwargs):
            if next(statement_counter) == fail_at:
                raise InterruptedError
            return original_sql(*args, **kwargs)

        with monkeypatch.context() as patch, contextlib.suppress(InterruptedError):
            patch.setattr(spark, "sql", failing_sql)
            merged.merge(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), ["key"])
            break
        assert collect_sorted_rows(spark.table(merged.name)) == [("a", 1)]
    assert fail_at > 1 and collect_sorted_rows(spark.table(merged.name)) == [("a", 2)]


def test_merges_match_in_memory_reference_across_compactions(
    spark, merged, monkeypatch
):
    monkeypatch.setattr(merged_tables, "MAX_PARTS", 3)
    rng = random.Random(4)
    keys = [None, "a", "b", "c", "d", "e"]
    expected = [(f"bulk {rng.random()}", i) for i in range(5000)] + [
        (key, 0) for key in keys
    ]
    merged.replace(make_df(spark, KEY_VALUE_SCHEMA, expected))
    (base_location,) = merged.locations()

    for step in range(1, 8):
        upserts, deleted_keys = [
            (key, step) for key in rng.choices(keys, k=3)
        ], rng.sample(keys, 1)
        merged.merge(
            make_df(spark, KEY_VALUE_SCHEMA, upserts),
            ["key"],
            make_df(spark, "key string", zip(deleted_keys)),
        )
        expected = [
            row for row in expected if row[0] not in {*deleted_keys, *dict(upserts)}
        ] + upserts
        assert (
            collect_sorted_rows(merged.read())
            == collect_sorted_rows(spark.table(merged.name))
            == sort_rows(expected)
        )
        assert len(merged.locations()) <= 3
    assert merged.locations()[0] == base_location


def test_appends_accumulate_and_are_compacted(spark, merged, monkeypatch):
    monkeypatch.setattr(merged_tables, "MAX_PARTS", 3)
    for step in range(5):
        merged.append(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", step)]), stamp=f"step {step}"
        )
        assert merged.has_stamp(f"step {step}")
    assert (
        collect_sorted_rows(merged.read())
        == collect_sorted_rows(spark.table(merged.name))
        == [("a", step) for step in range(5)]
    )
    assert len(merged.locations()) <= 3


def test_incremental_writes_reject_mismatched_schema_or_merge_key(spark, merged):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    merged.replace(df)
    with pytest.raises(ValueError, match="columns"):
        merged.append(df.withColumn("value", lit("text")))
    merged.merge(df, ["key"])
    with pytest.raises(ValueError, match="key"):
        merged.merge(df, ["value"])


def test_attached_files_are_never_modified(spark, merged, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)])
    external_dir = tmp_path / "outside files"
    df.write.parquet(str(external_dir))
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    merged.attach(str(external_dir), df.schema, Annotations())
    assert collect_sorted_rows(spark.table(merged.name)) == [("a", 1), ("b", 1)]
    merged.merge(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), ["key"])
    assert (
        collect_sorted_rows(merged.read())
        == collect_sorted_rows(spark.table(merged.name))
        == [("a", 2), ("b", 1)]
    )
    merged.replace(df.limit(0))
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents


def test_json_tables_preserve_microseconds_and_nulls(spark, table):
    rows = [(utc(2025, 1, 1, 0, 0, 0, 1), None)]
    assert (
        collect_sorted_rows(
            table.replace(
                make_df(spark, "at timestamp, note string", rows), file_format="json"
            )
        )
        == rows
    )


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    spark.sql("CREATE DATABASE IF NOT EXISTS ecommerce_marts")
    spark.range(3).write.saveAsTable("ecommerce_marts.someone_elses")
    with pytest.raises(ValueError, match="managed"):
        warehouse.table("marts", "someone_elses").replace(spark.range(1))
    assert spark.table("ecommerce_marts.someone_elses").count() == 3


def test_temporary_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.written_briefly(spark, spark.range(3)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
