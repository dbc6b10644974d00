"""Tillhouse: a retail analytics warehouse on PySpark."""

from tillhouse.sources.raw import FolderSource, RawLayerSource
from tillhouse.storage.warehouse import Warehouse

__all__ = ["FolderSource", "RawLayerSource", "Warehouse"]
