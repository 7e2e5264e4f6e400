"""Input tables, upload-line parsing, and the versioned output folder."""

from tessera.sources.tables import LOG_COLUMNS, SCHEMAS, Warehouse, read_table

__all__ = ["LOG_COLUMNS", "SCHEMAS", "Warehouse", "read_table"]
