"""Table and column metadata: descriptions, tags and synthetic-data flags."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Column metadata keys. Spark displays DESCRIPTION as the column comment.
DESCRIPTION = "comment"
IS_SYNTHETIC = "is_synthetic"


@dataclass(frozen=True)
class Annotations:
    """Table and column descriptions, tags, and the columns that contain synthetic personal data."""

    description: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)
    synthetic: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()

    def metadata(self, column: str) -> dict:
        """Return the Spark metadata for a column."""
        base_metadata = (
            {DESCRIPTION: self.columns[column]} if column in self.columns else {}
        )
        return (
            {**base_metadata, IS_SYNTHETIC: True}
            if column in self.synthetic
            else base_metadata
        )

    def annotate(self, schema: StructType) -> StructType:
        """Return the schema with these annotations as metadata and all columns nullable, to match storage."""
        return StructType(
            [
                StructField(c.name, c.dataType, True, self.metadata(c.name))
                for c in schema
            ]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with these annotations as column metadata."""
        return df.to(self.annotate(df.schema))
