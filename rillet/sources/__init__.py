"""Declared-schema readers for raw line tables, dimension tables and topic records."""

from rillet.sources.tables import SCHEMAS, read_table, read_stream

__all__ = ["SCHEMAS", "read_table", "read_stream"]
