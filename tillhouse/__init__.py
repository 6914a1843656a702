"""Commerce analytics on Spark: build tested data marts, a catalog and lineage from raw shop exports."""

from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
