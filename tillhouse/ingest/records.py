"""Strict parsing of JSON export records.

Spark's JSON reader is lenient: it coerces numbers to strings, accepts missing fields and parses
timestamps loosely. Here each field is read as a variant, which preserves its JSON type, and is
validated against the target column before casting. Everything runs in the JVM, and most records
are parsed only once.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.text import has_text
from tillhouse.sources.schemas import RAW_COLUMNS, RAW_TABLES

# Date, time and zone in ISO 8601 extended or basic format; seconds and fractional seconds are optional.
ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
# The canonical format, which Spark can cast without normalization.
_CANONICAL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def parse_records(records: DataFrame, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Parse each record's ``payload`` against the schema of its ``target_table``, which should be one of ``tables``.

    Adds the typed columns of those tables, ``reason`` and ``column_name``. The reason is null for
    a valid record, and otherwise the first of 'unknown_table', 'malformed', 'missing_value' and
    'wrong_type' that applies. For the last two, ``column_name`` is the first failing column.
    Also supports streaming DataFrames.
    """
    column_types = {
        name: data_type
        for table in tables
        for name, data_type in RAW_COLUMNS[table].items()
    }

    def to_typed_struct(elements: Column) -> Column:
        fields = get(elements, 0)
        return struct(
            (
                fields.isNotNull()
                & get(elements, 1)[_SENTINEL_FIELD].eqNullSafe(_seal())
            ).alias("_is_object"),
            fields.alias("_fields"),
            *(
                _convert_if_present(fields[name], name, data_type)
                for name, data_type in column_types.items()
            ),
        )

    def find_first_invalid_column(condition_template: str) -> Column:
        def build_table_clause(table: str) -> str:
            checks = " ".join(
                f"WHEN {condition_template.format(name)} THEN '{name}'"
                for name in RAW_COLUMNS[table]
            )
            return f"WHEN '{table}' THEN CASE {checks} END"

        return expr(
            f"CASE target_table {' '.join(map(build_table_clause, tables))} END"
        )

    missing_column = find_first_invalid_column(
        "_fields.{0} IS NULL OR is_variant_null(_fields.{0})"
    )
    wrong_type_column = find_first_invalid_column("{0} IS NULL")
    reason = (
        when(~coalesce(col("target_table").isin(*tables), lit(False)), "unknown_table")
        .when(~col("_is_object"), "malformed")
        .when(missing_column.isNotNull(), "missing_value")
        .when(wrong_type_column.isNotNull(), "wrong_type")
    )
    column_name = when(col("_is_object"), coalesce(missing_column, wrong_type_column))
    # Use a generator expression to parse only once. Spark would copy a projection into every downstream filter.
    parsed_records = records.select(
        "*",
        inline(transform(array(_parse_with_sentinel(column_types)), to_typed_struct)),
    )
    return parsed_records.withColumns(
        {"reason": reason, "column_name": column_name}
    ).drop("_is_object", "_fields")


def select_valid_rows(records: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Return the valid records for one raw table, with that table's columns followed by ``extra_columns``."""
    parsed_records = parse_records(
        records.filter(col("target_table") == table), [table]
    )
    return parsed_records.filter(col("reason").isNull()).select(
        *RAW_COLUMNS[table], *extra_columns
    )


def bad_records(parsed_records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their rejection reason and original payload."""
    columns = (
        "record_id",
        "load_id",
        "target_table",
        "reason",
        "column_name",
        "payload",
    )
    return parsed_records.filter(col("reason").isNotNull()).select(*columns)


def read_json_lines(
    spark: SparkSession, path: str, table: str, load_id: int = 1
) -> DataFrame:
    """Read a table's JSON Lines export as the records of a single load, skipping blank lines."""
    lines = spark.read.text(path).filter(has_text(col("value")))
    return lines.select(
        monotonically_increasing_id().alias("record_id"),
        lit(load_id).cast("long").alias("load_id"),
        lit(table).alias("target_table"),
        col("value").alias("payload"),
    )


def _parse_with_sentinel(field_names: Iterable[str]) -> Column:
    """Parse the payload into a two-element array: its fields as variants, followed by a sentinel.

    Spark stops reading after the first JSON value and ignores the rest. The sentinel is the payload's
    own hash, which the payload cannot forge, so finding it confirms there is no trailing content.
    """
    sentinel_json = concat(lit(f'{{"{_SENTINEL_FIELD}":'), _seal(), lit("}"))
    schema = f"array<struct<{', '.join(f'{name}: variant' for name in field_names)}, {_SENTINEL_FIELD}: string>>"
    return from_json(
        concat(lit("["), "payload", lit(","), sentinel_json, lit("]")),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _seal() -> Column:
    return xxhash64("payload").cast("string")


def _convert_if_present(field: Column, name: str, data_type: str) -> Column:
    """Convert a field only if it is present, so other tables' fields cost just one null check each."""
    return when(field.isNotNull(), _convert_variant(field, name, data_type)).alias(name)


def _convert_variant(field: Column, name: str, data_type: str) -> Column:
    """Cast a variant to the column's type, returning null if the JSON type doesn't match or the cast fails."""
    json_type = schema_of_variant(field)
    if data_type == "bigint":
        return when(json_type == "BIGINT", field.try_cast("bigint"))
    if data_type == MONEY_TYPE:
        is_exact_numeric = substring_index(json_type, "(", 1).isin("BIGINT", "DECIMAL")
        return when(is_exact_numeric, field.try_cast(MONEY_TYPE)).when(
            json_type == "DOUBLE", _reparse_as_decimal(field, name)
        )
    text = when(json_type == "STRING", field.try_cast("string"))
    return _parse_timestamp(text) if data_type == "timestamp" else text


def _reparse_as_decimal(field: Column, name: str) -> Column:
    """Reparse a field as a decimal, since variants store numbers with an exponent or many digits as doubles.

    Only reparses magnitudes where precision matters: a decimal with an exponent in the millions takes minutes to round.
    """
    needs_reparse = F.abs(field.try_cast("double")).between(1e-12, 1e20)
    return when(
        needs_reparse, from_json("payload", f"{name} {MONEY_TYPE}")[name]
    ).otherwise(field.try_cast(MONEY_TYPE))


def _parse_timestamp(text: Column) -> Column:
    normalized = regexp_replace(
        regexp_extract(text, ISO_TIMESTAMP_PATTERN, 0),
        ISO_TIMESTAMP_PATTERN,
        r"$1-$2-$3T$4:$5:$6.$7\0$8",
    )
    candidates = regexp_extract(text, _CANONICAL_TIMESTAMP_PATTERN, 0), replace(
        normalized, lit(":."), lit(":00.")
    )
    return coalesce(*(candidate.try_cast("timestamp") for candidate in candidates))
