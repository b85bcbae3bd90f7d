"""Relational building blocks shared by the jobs."""

from citylake.operators.dedupe import duplicate_groups, keep_first
from citylake.operators.numbering import number_records, number_rows
from citylake.operators.replace import (
    assign_daily_runs,
    range_lifetimes,
    recent_lifetimes,
    replace_range,
    replace_recent,
    rows_after_range_runs,
    rows_after_recent_runs,
    survivors_of_range_runs,
    survivors_of_recent_runs,
)

__all__ = [
    "assign_daily_runs", "duplicate_groups", "keep_first", "number_records", "number_rows", "range_lifetimes",
    "recent_lifetimes", "replace_range", "replace_recent", "rows_after_range_runs", "rows_after_recent_runs",
    "survivors_of_range_runs", "survivors_of_recent_runs",
]
