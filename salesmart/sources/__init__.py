"""Declared schemas, table readers and the loaders that clean raw extracts."""

from salesmart.sources.schemas import SCHEMAS, TENANT
from salesmart.sources.tables import Tables, tables

__all__ = ["SCHEMAS", "TENANT", "Tables", "tables"]
