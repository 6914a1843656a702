"""Table version metadata and the SQL that merges a version's parts on read."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tillhouse.sources.annotations import Annotations

# Metadata columns added to parts written by a merge: tombstone flag and version number.
REMOVED, WRITTEN_IN = "_removed", "_version"


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of a table.

    With a ``key``, each incremental part replaces earlier rows with matching keys. Without one,
    parts are appended. ``stamp`` identifies the build or micro-batch that wrote the version.
    """

    number: int
    schema: StructType
    file_format: str
    notes: Annotations
    parts: Sequence[str]
    key: Sequence[str] = ()
    stamp: str | None = None

    def to_json(self) -> str:
        """Serialise this version to JSON for its version file."""
        return json.dumps(
            {**vars(self), "schema": self.schema.jsonValue(), "notes": vars(self.notes)}
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialise a version from the output of ``to_json``."""
        fields = json.loads(text)
        annotations = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields["notes"].items()
        }
        return cls(
            **{
                **fields,
                "schema": StructType.fromJson(fields["schema"]),
                "notes": Annotations(**annotations),
            }
        )

    def increment_schema(self) -> StructType:
        """Return the schema of the incremental parts (all parts after the first)."""
        if not self.key:
            return self.schema
        return (
            StructType(list(self.schema))
            .add(REMOVED, "boolean")
            .add(WRITTEN_IN, "long")
        )

    def rows_sql(self) -> str:
        """Build the snapshot query, with placeholders ``{base}`` for the first part and ``{increments}`` for the rest."""
        columns = _column_list_sql(self.schema.names)
        if len(self.parts) == 1:
            return f"SELECT {columns} FROM {{base}}"
        if not self.key:
            return f"SELECT {columns} FROM {{base}} UNION ALL SELECT {columns} FROM {{increments}}"
        changed_keys = (
            f"SELECT DISTINCT {_column_list_sql(self.key)} FROM {{increments}}"
        )
        latest_changes = (
            "{increments}"
            if len(self.parts) == 2
            else f"({self.folded_increments_sql()})"
        )
        return (
            f"SELECT {columns} FROM {{base}} AS stored LEFT ANTI JOIN ({changed_keys}) AS changed ON {self._same_key()}"
            f" UNION ALL SELECT {columns} FROM {latest_changes} WHERE NOT {REMOVED}"
        )

    def folded_increments_sql(self) -> str:
        """Build a query for the latest rows per key in ``{increments}``, or all rows if there is no key."""
        if not self.key:
            return "SELECT * FROM {increments}"
        key_sql = _column_list_sql(self.key)
        latest_versions = f"SELECT {key_sql}, max({WRITTEN_IN}) AS {WRITTEN_IN} FROM {{increments}} GROUP BY {key_sql}"
        return (
            f"SELECT * FROM {{increments}} AS stored LEFT SEMI JOIN ({latest_versions}) AS changed"
            f" ON {self._same_key()} AND stored.{WRITTEN_IN} = changed.{WRITTEN_IN}"
        )

    def _same_key(self) -> str:
        return " AND ".join(
            f"stored.`{column}` <=> changed.`{column}`" for column in self.key
        )


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
