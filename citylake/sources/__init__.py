"""Readers: lake tables, CSV snapshot files and the HTTP fetchers."""

from citylake.sources.tables import folder_lake, input_version, read_table, stored_columns

__all__ = ["folder_lake", "input_version", "read_table", "stored_columns"]
