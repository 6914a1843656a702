"""Merge-on-read tables for streams and change feeds, where write cost depends only on the incoming rows."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.joins import semi_join_with_pushdown
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.versions import REMOVED, WRITTEN_IN, Version

MAX_PARTS = 16


class MergedTable(StoredTable):
    """A merge-on-read Parquet table made of a base part and zero or more incremental parts.

    It is always registered as a view in Spark's catalog, so each write updates the entry in a single
    statement and an interrupted job never leaves SQL readers without the table.
    """

    def rows_for(self, batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return stored rows whose key is in the batch, or an empty copy of the batch if the table doesn't exist."""
        return (
            semi_join_with_pushdown(self.read(), batch_df, key, match_null=True)
            if self.exists()
            else batch_df.limit(0)
        )

    def append(self, df: DataFrame, stamp: str | None = None) -> None:
        """Append rows, creating the table if it doesn't exist."""
        self.merge(df, (), stamp=stamp)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        stamp: str | None = None,
    ) -> None:
        """Upsert by key: delete stored rows whose key is in ``df`` or ``removed``, then insert ``df``.

        Keys need not be unique, and matching is null-safe. The table is created if it doesn't exist.
        """
        previous = self.version()
        if previous is None:
            self.replace(df, stamp=stamp)
            return
        self._check_increment(previous, df, key)
        version_number = previous.number + 1
        if key:
            df = df.withColumn(REMOVED, lit(False))
            if removed is not None:
                df = df.unionByName(
                    removed.select(*key, lit(True).alias(REMOVED)),
                    allowMissingColumns=True,
                )
            df = df.withColumn(WRITTEN_IN, lit(version_number).cast("long"))
        parts = [*previous.parts, self.write_part(df, previous.file_format)]
        version = dataclasses.replace(
            previous, number=version_number, parts=parts, key=key, stamp=stamp
        )
        self._commit(self._compacted(version) if len(parts) > MAX_PARTS else version)

    def _check_increment(
        self, previous: Version, df: DataFrame, key: Sequence[str]
    ) -> None:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in previous.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        if len(previous.parts) > 1 and list(previous.key) != list(key):
            raise ValueError(
                f"{self.name} was last changed by the key {list(previous.key)}, not {list(key)}"
            )

    def _compacted(self, version: Version) -> Version:
        """Compact the latest parts into one. An older part is rewritten only once they total half its size."""
        sizes = [self._size_of(part) for part in version.parts]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            compacted = self._rows(version)
        else:
            increments = self._scan(
                version.parts[start:], version.file_format, version.increment_schema()
            )
            compacted = self.spark.sql(
                version.folded_increments_sql(), increments=increments
            )
        parts = [
            *version.parts[:start],
            self.write_part(compacted, version.file_format),
        ]
        return dataclasses.replace(version, parts=parts)

    def _rows(self, version: Version) -> DataFrame:
        base = self._scan(version.parts[:1], version.file_format, version.schema)
        if len(version.parts) == 1:
            return base
        increments = self._scan(
            version.parts[1:], version.file_format, version.increment_schema()
        )
        return self.spark.sql(version.rows_sql(), base=base, increments=increments)

    def _register(self, version: Version) -> None:
        base_path = self._location(version.parts[0])
        increments_glob = f"{self.path}/{{{','.join(version.parts[1:])}}}"
        query = version.rows_sql().format(
            base=f"parquet.`{base_path}`", increments=f"parquet.`{increments_glob}`"
        )
        self._namespace.register_view(self._table, query, version.schema, version.notes)
