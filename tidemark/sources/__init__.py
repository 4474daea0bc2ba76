"""Readers for the raw tables."""

from tidemark.sources.tables import read_stream, read_table, table_path, table_schema, table_stream

__all__ = ["read_stream", "read_table", "table_path", "table_schema", "table_stream"]
