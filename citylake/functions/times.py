"""Timestamp decoding. All timestamps are zone-less (TIMESTAMP_NTZ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def midnight(d: Column) -> Column:
    """A date read as its midnight."""
    return d.cast("timestamp_ntz")


def epoch_nanos_to_timestamp(n: Column) -> Column:
    """Integer nanoseconds since 1970 to a timestamp, exact to the microsecond."""
    micros = F.floor(n.cast("decimal(38,0)") / F.lit(1000)).try_cast("long")
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def timestamp_to_epoch_nanos(ts: Column) -> Column:
    """A zone-less timestamp as integer nanoseconds since 1970 (microseconds times 1000)."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts) * F.lit(1000)


def tolerant_timestamp(text: Column) -> Column:
    """Decode a published timestamp: digits are epoch nanoseconds, ISO text is a timestamp,
    other numeric text is nanoseconds rounded to the nearest second (halves away from zero),
    anything else is NULL. Digits are tested first: a bare '2026' would otherwise read as a year.
    """
    digits = text.rlike(r"^[0-9]+\z")
    iso = text.try_cast("timestamp_ntz")
    as_double = text.try_cast("double")
    # Beyond this many nanoseconds no timestamp exists.
    in_range = F.abs(as_double) < F.lit(9.2e21)
    rounded_seconds = F.round(F.when(in_range, as_double) / F.lit(1e9), 0).try_cast("long")
    return (
        F.when(digits, epoch_nanos_to_timestamp(text.try_cast("decimal(22,0)")))
        .when(iso.isNotNull(), iso)
        .when(in_range, F.timestamp_add("SECOND", rounded_seconds, _epoch()))
    )
