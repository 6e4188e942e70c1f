"""Raw inputs and stored tables: schemas and readers."""

from clickmart.sources.readers import read_events, read_mart, read_table, table_path

__all__ = ["read_events", "read_mart", "read_table", "table_path"]
