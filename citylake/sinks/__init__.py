"""Writers of the lake's tables."""

from citylake.sinks.tables import VersionedTable, create_if_absent, materialize, overwrite_days, point_table

__all__ = ["VersionedTable", "create_if_absent", "materialize", "overwrite_days", "point_table"]
