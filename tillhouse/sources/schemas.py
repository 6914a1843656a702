"""Input table schemas, in column order. The first column of a raw table is its primary key."""

from pyspark.sql.types import StructType

from tillhouse.functions.money import MONEY_TYPE

RAW_COLUMNS = {
    "raw_customers": {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "country": "string",
        "signup_date": "timestamp",
    },
    "raw_products": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "price": MONEY_TYPE,
        "cost": MONEY_TYPE,
        "created_at": "timestamp",
    },
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_timestamp": "timestamp",
    },
    "raw_order_items": {
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "quantity": "bigint",
        "unit_price": MONEY_TYPE,
    },
    "raw_payments": {
        "payment_id": "string",
        "order_id": "string",
        "payment_method": "string",
        "amount": MONEY_TYPE,
        "payment_status": "string",
        "payment_timestamp": "timestamp",
    },
}
RAW_TABLES = tuple(RAW_COLUMNS)

FEED_COLUMNS = {
    "order_updates": {
        "update_id": "bigint",
        **RAW_COLUMNS["raw_orders"],
        "is_deleted": "boolean",
        "updated_at": "timestamp",
    },
    "load_records": {
        "record_id": "bigint",
        "load_id": "bigint",
        "target_table": "string",
        "received_at": "timestamp",
        "payload": "string",
    },
}

METADATA_COLUMNS = {
    "manifest_nodes": {
        "node_id": "string",
        "project": "string",
        "resource_type": "string",
        "name": "string",
        "relation_name": "string",
        "materialized": "string",
        "description": "string",
        "tags": "array<string>",
        "depends_on": "array<string>",
        "doc_columns": "array<struct<name: string, description: string, is_synthetic: boolean>>",
        "sql_text": "string",
        "test_kind": "string",
        "test_column": "string",
        "warn_after_days": "int",
        "error_after_days": "int",
    },
    "warehouse_tables": {
        "relation_name": "string",
        "table_type": "string",
        "row_count": "bigint",
        "size_bytes": "bigint",
        "physical_columns": "array<struct<name: string, ordinal: int, data_type: string>>",
    },
    "run_results": {
        "result_id": "bigint",
        "run_id": "bigint",
        "node_id": "string",
        "started_at": "timestamp",
        "duration_ms": "bigint",
        "status": "string",
        "failures": "bigint",
        "max_loaded_at": "timestamp",
        "message": "string",
    },
    "lineage_events": {
        "event_id": "bigint",
        "run_id": "bigint",
        "event_time": "timestamp",
        "target_relation": "string",
        "source_relations": "array<string>",
    },
    "catalog_entries": {
        "entry_id": "string",
        "entry_type": "string",
        "description": "string",
        "materialized": "string",
        "tags": "array<string>",
        "imported_at": "timestamp",
    },
}

COLUMNS = {**RAW_COLUMNS, **FEED_COLUMNS, **METADATA_COLUMNS}


def get_schema(table: str) -> StructType:
    """Return the Spark schema of an input table."""
    return StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS[table].items())
    )


def get_primary_key(table: str) -> str:
    """Return the primary key column of a raw table. The constraint is not enforced on ingestion."""
    return next(iter(RAW_COLUMNS[table]))
