"""Gap-free row numbers in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned on the full order key and sorted inside each partition; the
partitioned result is checkpointed so the sampled range boundaries cannot move between
the two passes (or after a lost executor). Each row's number is its position inside its
partition plus the number of rows in all earlier partitions. The per-partition counts
are one row per partition, so broadcasting them is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which must be a total order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = frozen.withColumn("_nr_mid", F.monotonically_increasing_id()).withColumn(
        "_nr_part", F.shiftright(F.col("_nr_mid"), _LOCAL_BITS)
    )
    sizes = tagged.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_size"))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_nr_part", F.coalesce(F.sum("_nr_size").over(before), F.lit(0)).alias("_nr_off"))
    local = F.col("_nr_mid") - F.shiftleft(F.col("_nr_part"), _LOCAL_BITS)
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_nr_part")
        .withColumn(name, (base + F.col("_nr_off") + local).cast("long"))
        .drop("_nr_mid", "_nr_part", "_nr_off")
    )


def number_records(df: DataFrame, source: str, line: str, name: str) -> DataFrame:
    """Add ``name``, the number of each row in the order of (source, line), from 1.

    Where each source's lines are numbered 1, 2, ... without gaps, a row's number is its line plus the
    lines of earlier sources: only one row for each source is joined, and no full row is shuffled to
    be sorted. Other rows are numbered by :func:`number_rows`.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sources = df.groupBy(source).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(line).alias("_first"), F.max(line).alias("_last"),
        F.count_distinct(line).alias("_lines")).checkpoint()
    regular = (F.col("_first") == 1) & (F.col("_last") == F.col("_rows")) & (F.col("_lines") == F.col("_rows"))
    if not sources.where(~F.coalesce(regular, F.lit(False)) | F.col(source).isNull()).isEmpty():
        return number_rows(df, [F.col(source), F.col(line)], name)
    before = Window.orderBy(source).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sources.select(source, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return df.join(offsets, source).withColumn(name, (F.col(line) + F.col("_before")).cast("long")).drop("_before")
