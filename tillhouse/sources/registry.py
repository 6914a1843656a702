"""Spark catalog registration, which makes everything the library stores queryable with plain SQL.

Tables are registered as external, so replacing a catalog entry never deletes data files.
"""

import hashlib
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.text import quoted
from tillhouse.sources.annotations import Annotations

TAGS_PROPERTY = "tags"
SYNTHETIC_PROPERTY = "synthetic_columns"
DEFINITION_PROPERTY = "definition_digest"
ONE_OFF_COMMENT = "The names of a one-off run, which any other may take over"

_name_locks: dict[str, threading.Lock] = {}


@dataclass(frozen=True)
class Namespace:
    """A Spark catalog database, created on first use, and the root directory of its tables."""

    spark: SparkSession
    name: str
    path: str
    is_one_off: bool = False

    def register_table(
        self,
        table: str,
        path: str,
        file_format: str,
        schema: StructType,
        annotations: Annotations,
    ) -> None:
        """Register an external table at ``path``. The update is atomic if only the location changes."""
        name = f"{self.name}.{table}"
        digest = hashlib.sha256(
            f"{file_format} {schema.json()} {annotations}".encode()
        ).hexdigest()
        with self._claimed(name) as table_type:
            if (
                table_type == "EXTERNAL"
                and get_table_properties(self.spark, name).get(DEFINITION_PROPERTY)
                == digest
            ):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(path)}")
                return
            if table_type is not None:
                self.spark.sql(
                    f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}"
                )
            self.spark.catalog.createTable(
                name, path, file_format, schema, annotations.description
            )
            properties = (
                f"{_properties_sql(annotations)}, '{DEFINITION_PROPERTY}' = '{digest}'"
            )
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties})")

    def register_view(
        self, view: str, query: str, schema: StructType, annotations: Annotations
    ) -> None:
        """Register a persistent view with the given columns. An existing view is replaced in a single statement."""
        name = f"{self.name}.{view}"
        columns_sql = ", ".join(
            (
                f"`{column}` COMMENT {quoted(annotations.columns[column])}"
                if column in annotations.columns
                else f"`{column}`"
            )
            for column in schema.names
        )
        with self._claimed(name) as table_type:
            if table_type == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} ({columns_sql}) COMMENT {quoted(annotations.description)}"
                f" TBLPROPERTIES ({_properties_sql(annotations)}) AS {query}"
            )
            if annotations.synthetic:
                # SQL can only set comments on view columns, so other metadata goes through the JVM catalog.
                jvm_session = self.spark._jsparkSession
                jvm_schema = jvm_session.parseDataType(
                    annotations.annotate(schema).json()
                )
                jvm_session.sharedState().externalCatalog().alterTableDataSchema(
                    self.name.lower(), view.lower(), jvm_schema
                )

    @contextmanager
    def _claimed(self, name: str) -> Iterator[str | None]:
        """Acquire the name's thread lock, ensure the database exists, and yield the current table type or None."""
        with _name_locks.setdefault(name, threading.Lock()):
            table_type = (
                self.spark.catalog.getTable(name).tableType
                if self.spark.catalog.tableExists(name)
                else None
            )
            if table_type is None:
                # Dropping a database deletes its directory, so use a dedicated empty one.
                location = quoted(f"{self.path}/.database")
                comment = quoted(ONE_OFF_COMMENT if self.is_one_off else "")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.name} COMMENT {comment} LOCATION {location}"
                )
            elif table_type not in ("EXTERNAL", "VIEW"):
                raise ValueError(
                    f"{name} is a managed table; replacing it would delete its files"
                )
            if not self.is_one_off and not is_durable(self.spark, self.name):
                self.spark.sql(f"COMMENT ON DATABASE {self.name} IS ''")
            yield table_type


def is_durable(spark: SparkSession, database: str) -> bool:
    """Return whether the database exists and is not marked as belonging to a one-off run."""
    return (
        spark.catalog.databaseExists(database)
        and spark.catalog.getDatabase(database).description != ONE_OFF_COMMENT
    )


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a table or view."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _properties_sql(annotations: Annotations) -> str:
    properties = {
        TAGS_PROPERTY: annotations.tags,
        SYNTHETIC_PROPERTY: annotations.synthetic,
    }
    return ", ".join(
        f"{quoted(key)} = {quoted(','.join(value))}"
        for key, value in properties.items()
    )
