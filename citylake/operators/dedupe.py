"""Top-1 per key and duplicate-group detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``. NULL keys form one group.

    Planned as ``row_number() = 1``, which Spark turns into a partial top-1 before the
    shuffle (WindowGroupLimit), so a hot key sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rn", F.row_number().over(w)).where(F.col("_keep_rn") == 1).drop("_keep_rn")


def duplicate_groups(df: DataFrame, keys: Sequence[Column | str], name: str = "rows") -> DataFrame:
    """Groups of more than one row (NULL keys group together), with their size."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
