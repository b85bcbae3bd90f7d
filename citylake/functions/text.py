"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylake.schemas import NA_TOKENS


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs, line breaks and no-break spaces stay."""
    return F.trim(c)


def na_to_null(c: Column) -> Column:
    """A field that is exactly one of the CSV NA tokens becomes NULL."""
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def default_text(c: Column, default: str = "unknown") -> Column:
    """NULL becomes ``default``; empty strings are kept."""
    return F.coalesce(c, F.lit(default))


def clean_list_text(c: Column) -> Column:
    """A comma list as one string: commas become hyphens, then trim; NULL becomes 'unknown'."""
    return F.coalesce(F.trim(F.replace(c, F.lit(","), F.lit("-"))), F.lit("unknown"))


def first_segment(c: Column) -> Column:
    """Trimmed text before the first colon, the whole string when there is none; NULL stays NULL."""
    return F.trim(F.substring_index(c, ":", 1))
