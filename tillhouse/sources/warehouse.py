"""Access to warehouse tables and views by layer and name."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.registry import Namespace, is_durable
from tillhouse.sources.scratch import get_checkpoint_dir
from tillhouse.sources.tables import StoredTable

DEFAULT_PREFIX = "ecommerce"

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
QUARANTINE = "quarantine"
HISTORY = "history"
META = "meta"
EXPORT = "export"
CATALOG = "catalog"
LIVE = "live"
LEARNING = "learning"
REPORTS = "reports"
LAYERS = (
    RAW,
    STAGING,
    MARTS,
    QUARANTINE,
    HISTORY,
    META,
    EXPORT,
    CATALOG,
    LIVE,
    LEARNING,
    REPORTS,
)

# Merge targets for streams, imports and change feeds. All other tables are always fully overwritten.
MERGED_LAYERS = (HISTORY, CATALOG, LIVE)
MERGED_TABLES = ((RAW, "raw_orders"), (MARTS, "fct_orders"))


class Warehouse:
    """Tables stored under ``root``, with one catalog namespace ``<prefix>_<layer>`` per layer.

    Storage is the source of truth: a new session that opens the same root discovers every table.
    A one-off warehouse never replaces the catalog entries of a durable one. On a prefix conflict,
    it sets ``steps_aside`` and falls back to the namespaces ``<prefix>_one_off_<layer>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = DEFAULT_PREFIX,
        *,
        is_one_off: bool = False,
    ):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = _validate_identifier(prefix)
        self.is_one_off = is_one_off
        self.steps_aside = is_one_off and any(
            is_durable(spark, f"{prefix}_{layer}") for layer in LAYERS
        )
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = DEFAULT_PREFIX) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory for a one-off run."""
        return cls(
            spark,
            f"{get_checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}",
            prefix,
            is_one_off=True,
        )

    def with_prefix(self, prefix: str) -> "Warehouse":
        """Return a warehouse with the same root and the given namespace prefix."""
        return Warehouse(self.spark, self.root, prefix, is_one_off=self.is_one_off)

    def namespace(self, layer: str | None = None) -> Namespace:
        """Return the namespace for a layer. The layer name is trimmed and defaults to staging."""
        layer = _validate_identifier((layer or "").strip() or STAGING)
        name = (
            f"{self.prefix}_one_off_{layer}"
            if self.steps_aside
            else f"{self.prefix}_{layer}"
        )
        return Namespace(
            self.spark, name, f"{self.root}/{self.prefix}_{layer}", self.is_one_off
        )

    def relation_name(self, layer: str | None, name: str) -> str:
        """Return the qualified SQL name of a table."""
        return f"{self.namespace(layer).name}.{_validate_identifier(name)}"

    def table(self, layer: str | None, name: str) -> StoredTable | MergedTable:
        """Return a handle to the named table, whether or not it has been written yet."""
        relation = self.relation_name(layer, name)
        if relation not in self._tables:
            table_cls = (
                MergedTable
                if layer in MERGED_LAYERS or (layer, name) in MERGED_TABLES
                else StoredTable
            )
            self._tables.setdefault(relation, table_cls(self.namespace(layer), name))
        return self._tables[relation]

    def stored_tables(self) -> list[StoredTable]:
        """List all tables with a committed version in the standard layers."""
        folders = {
            layer: Folder(self.spark, self.namespace(layer).path) for layer in LAYERS
        }
        tables = (
            self.table(layer, name)
            for layer, folder in folders.items()
            for name in folder.matches("[!.]*")
        )
        return [table for table in tables if table.exists()]

    def read(self, layer: str | None, name: str) -> DataFrame:
        """Read the current version of a stored table."""
        return self.table(layer, name).read()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} can't be part of a table name; use letters, digits and underscores"
        )
    return name
