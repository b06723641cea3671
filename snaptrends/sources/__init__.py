"""Reading and writing store tables and captured documents."""

from snaptrends.sources.store import Tables, read_table, read_tables, read_captures

__all__ = ["Tables", "read_table", "read_tables", "read_captures"]
