"""Choice of a share of all rows by hash: the same rows whenever and wherever it is evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RANGE = 1 << 62  # fine enough to pick some thousand rows out of any number


def in_share(share: float, *columns: Column | str) -> Column:
    """True for about ``share`` (0 to 1) of the distinct values of ``columns``."""
    limit = min(_RANGE, max(0, int(share * _RANGE)))
    return F.pmod(F.xxhash64(*columns), F.lit(_RANGE)) < limit
