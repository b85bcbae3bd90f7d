"""Numeric parsing of text fields and payload values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)


def plain_decimal(c: Column) -> Column:
    """Text with end spaces removed as a double when it is a plain decimal number, else NULL.

    '31,2357' (decimal comma), '1e5' and tab-padded text are not plain decimals.
    """
    t = F.trim(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), _try_cast(t, "double"))


def digits_to_long(c: Column) -> Column:
    """Text with end spaces removed as a long when only ASCII digits remain, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+\z"), _try_cast(t, "long"))


def text_to_double(c: Column) -> Column:
    """Lenient text to double (NULL when not numeric)."""
    return _try_cast(c, "double")


def truncate_to_int(c: Column) -> Column:
    """A number (or numeric text) as int with the fraction dropped; NULL when not numeric."""
    return _try_cast(_try_cast(c, "double"), "int")


def nonzero_flag(c: Column) -> Column:
    """Measured amount to flag: non-zero is true, zero false, NULL stays NULL."""
    return _try_cast(c, "double") != F.lit(0.0)


def price_residue(c: Column) -> Column:
    """Keep only ASCII digits and dots: '$80-$120' -> '80120', 'Rs. 1200' -> '.1200'."""
    return F.regexp_replace(c, r"[^0-9.]", "")


def is_number_text(c: Column) -> Column:
    """At least one digit and at most one dot (applied to a price residue)."""
    return c.rlike(r"^[0-9]*[.]?[0-9]*\z") & c.rlike(r"[0-9]")


def parse_price(c: Column) -> Column:
    """Price text to double from its digits and dots; 0 when NULL or not a number."""
    r = price_residue(c)
    return F.coalesce(F.when(is_number_text(r), _try_cast(r, "double")), F.lit(0.0))


def weighted_score(reviews: Column, rating: Column) -> Column:
    """Review count (text) times rating; 0 when either is NULL, zero or non-numeric."""
    return F.coalesce(plain_decimal(reviews) * rating.cast("double"), F.lit(0.0))
