"""Versioned tables with atomic commits, so that an interrupted job cannot corrupt them.

Spark's ``overwrite`` deletes the old files before the new ones exist. Here every write goes to a
new directory, called a part, and is committed by a small version file that references it. Readers
always see a consistent snapshot, and stored files are never modified or deleted. Each table
supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.sources.annotations import Annotations
from tillhouse.sources.files import Folder
from tillhouse.sources.registry import Namespace
from tillhouse.sources.versions import Version

# Spark's default JSON timestamp format only has millisecond precision.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


class StoredTable:
    """A table that is fully overwritten on each write, registered in Spark's catalog as the external table ``name``."""

    def __init__(self, namespace: Namespace, table: str):
        self.spark = namespace.spark
        self.name = f"{namespace.name}.{table}"
        self.path = f"{namespace.path}/{table}"
        self._namespace, self._table = namespace, table
        self._folder = Folder(self.spark, self.path)
        self._known: Version | None = None
        self._opened: dict[int, DataFrame] = {}

    def version(self) -> Version | None:
        """Return the latest committed version or None, listing the directory only if the cache is empty or stale."""
        if self._known is None or self._folder.has(
            _version_file(self._known.number + 1)
        ):
            latest_file = self._folder.last_match("version-*.json")
            self._known = (
                None
                if latest_file is None
                else Version.from_json(self._folder.read_text(latest_file))
            )
        return self._known

    def current(self) -> Version:
        """Return the latest committed version. Raise ``LookupError`` if there is none."""
        version = self.version()
        if version is None:
            raise LookupError(f"{self.name} has no complete version in {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def holds_own_rows(self) -> bool:
        """Return whether the current version has data under the table's own path, which ``attach`` would hide."""
        return self.exists() and any(
            location.startswith(f"{self.path}/") for location in self.locations()
        )

    def has_stamp(self, stamp: str) -> bool:
        """Return whether the current version was written by the build or micro-batch identified by ``stamp``."""
        version = self.version()
        return version is not None and version.stamp == stamp

    def locations(self) -> list[str]:
        """Return the part paths of the current version. There is exactly one after ``replace``."""
        return [self._location(part) for part in self.current().parts]

    def unused_locations(self) -> list[str]:
        """Return paths left by old versions and interrupted writes. Vacuum them only while no jobs are running."""
        active_parts = self.current().parts
        return [
            self._location(part)
            for part in self._folder.matches("rows-*")
            if part not in active_parts
        ]

    def size_bytes(self) -> int:
        """Return the stored size of the current version in bytes."""
        return sum(map(self._size_of, self.current().parts))

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't affect the returned DataFrame."""
        return self._open(self.current())

    def replace(
        self,
        df: DataFrame,
        annotations: Annotations | None = None,
        file_format: str = "parquet",
        stamp: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot. ``df`` may derive from the table itself."""
        previous = self.version()
        number = previous.number + 1 if previous else 1
        annotations = annotations or (previous.notes if previous else Annotations())
        parts = [self.write_part(df, file_format)]
        return self._commit(
            Version(
                number,
                annotations.annotate(df.schema),
                file_format,
                annotations,
                parts,
                stamp=stamp,
            )
        )

    def attach(self, path: str, schema: StructType, annotations: Annotations) -> None:
        """Replace the table's contents with a reference to existing Parquet files. Reattach them if they change."""
        previous = self.version()
        number = previous.number + 1 if previous else 1
        self._commit(
            Version(
                number,
                annotations.annotate(schema),
                "parquet",
                annotations,
                [Folder(self.spark, path).path],
            )
        )

    def write_part(self, df: DataFrame, file_format: str = "parquet") -> str:
        """Write ``df`` to a new part and return its name. The part is not visible to readers until committed."""
        part = f"rows-{uuid.uuid4().hex}"
        options = JSON_OPTIONS if file_format == "json" else {}
        df.write.format(file_format).options(**options).save(self._location(part))
        return part

    def _commit(self, version: Version) -> DataFrame:
        df = self._rows(version)
        self._folder.publish_text(_version_file(version.number), version.to_json())
        self._known = version
        self._register(version)
        self._opened = {version.number: df}
        return df

    def _open(self, version: Version) -> DataFrame:
        """Load a version, listing its files only once, and sync the catalog in case the writer failed to."""
        df = self._opened.get(version.number)
        if df is None:
            df = self._rows(version)
            self._register(version)
            self._opened = {version.number: df}
        return df

    def _rows(self, version: Version) -> DataFrame:
        (part,) = version.parts
        return self._scan([part], version.file_format, version.schema)

    def _register(self, version: Version) -> None:
        location = self._location(*version.parts)
        self._namespace.register_table(
            self._table, location, version.file_format, version.schema, version.notes
        )

    def _scan(
        self, parts: Sequence[str], file_format: str, schema: StructType
    ) -> DataFrame:
        return (
            self.spark.read.format(file_format)
            .schema(schema)
            .load([self._location(part) for part in parts])
        )

    def _location(self, part: str) -> str:
        """Resolve a part, which is either a subdirectory name or the full path of attached files."""
        return part if "/" in part else f"{self.path}/{part}"

    def _size_of(self, part: str) -> int:
        return Folder(self.spark, self._location(part)).size_bytes()


def _version_file(number: int) -> str:
    return f"version-{number:012d}.json"
