"""Incremental replacement on immutable files, and its set-based replay over many runs.

A silver job deletes target rows and appends its batch. Two delete rules exist:

* range: rows whose city is in the batch and whose key (date or hour) lies inside the
  batch-wide inclusive [min, max] of that key. The bounds span the whole batch, not each
  city, so a city can lose a key that only another city's payload covers.
* recent: rows whose city is in the batch and whose time is at or after ``now - 1 day``.

For one run on a stored target these are anti-joins (:func:`replace_range`,
:func:`replace_recent`). For a replay of many daily runs, every run's batch is computed at
once and a row survives unless a later run deletes it; that is a join against the small
per-run table instead of a loop of writes (:func:`survivors_of_range_runs`,
:func:`survivors_of_recent_runs`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def _ts_lit(t: dt.datetime) -> Column:
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def assign_daily_runs(df: DataFrame, ts: str, first_run: dt.datetime, runs: int,
                      open_end: bool = False) -> DataFrame:
    """Tag each row with the daily runs whose lookback holds it.

    Run k has now_k = first_run + k days and reads rows with now_k - 1 day <= ts <= now_k.
    A row lands in one run, or in two when it sits exactly on a run boundary. Rows outside
    every run are dropped, except that with ``open_end`` the last run also takes every later
    row. The column ``run`` is an int.
    """
    us = F.timestamp_diff("MICROSECOND", _ts_lit(first_run), F.col(ts))
    lo = F.ceil(us / F.lit(_DAY_US)).cast("int")
    hi = (F.floor(us / F.lit(_DAY_US)) + 1).cast("int")
    lo_c = F.greatest(lo, F.lit(0))
    hi_c = F.least(hi, F.lit(runs - 1))
    in_span = F.col(ts) >= _ts_lit(first_run - dt.timedelta(days=1))
    if not open_end:
        in_span = in_span & (F.col(ts) <= _ts_lit(first_run + dt.timedelta(days=runs - 1)))
    else:
        lo_c = F.least(lo_c, F.lit(runs - 1))
    return (
        df.where(in_span)
        .withColumn("run", F.explode(F.sequence(lo_c, hi_c)))
    )


def run_time(run: Column, first_run: dt.datetime) -> Column:
    """now_k of run k as a timestamp column."""
    return F.timestamp_add("DAY", run, _ts_lit(first_run))


def _covering_runs(batches: DataFrame, key: str, city: str) -> DataFrame:
    """(_city, _key, _run) for each run whose batch names the city and whose bounds cover the key."""
    bounds = batches.groupBy("run").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    members = batches.select(F.col("run").alias("_run"), F.col(city).alias("_city")).distinct()
    keys = batches.select(F.col(city).alias("_city"), F.col(key).alias("_key")).distinct()
    # One bounds row per run: the span's day count bounds this side.
    covering = keys.join(
        F.broadcast(bounds.withColumnRenamed("run", "_run")),
        (F.col("_key") >= F.col("_lo")) & (F.col("_key") <= F.col("_hi")),
    ).select("_city", "_key", "_run")
    return covering.join(members, ["_run", "_city"], "left_semi")


def _range_deletes(batches: DataFrame, key: str, city: str) -> DataFrame:
    """(_city, _run, _low, _high) for each run and each city that its batch names: what the run deletes."""
    bounds = batches.groupBy(F.col("run").alias("_run")).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    members = batches.select(F.col("run").alias("_run"), F.col(city).alias("_city")).distinct()
    return members.join(F.broadcast(bounds), "_run")  # one row per run


def survivors_of_range_runs(batches: DataFrame, key: str, city: str = "city", spans: DataFrame | None = None) -> DataFrame:
    """Rows of all runs' batches left after replaying their range deletes in run order.

    ``batches`` holds every run's batch, one row per (run, city, key); rows that a later run replaces
    may be left out when ``spans`` has the first and last key of each run and city. A row survives
    when no later run's batch names its city and has bounds that cover its key. No range covers a
    NULL key, so such rows always survive.
    """
    deletes = _range_deletes(batches if spans is None else spans, key, city)
    covers = (F.col(city) == F.col("_city")) & F.col(key).between(F.col("_low"), F.col("_high"))
    return batches.join(deletes, covers & (F.col("_run") > F.col("run")), "left_anti")


def rows_after_range_runs(rows: DataFrame, batches: DataFrame, key: str, city: str = "city") -> DataFrame:
    """Rows stored before all runs of ``batches`` that none of their range deletes removes.

    Of the batches, the first and last key of each run and city are enough.
    """
    covers = (F.col(city) == F.col("_city")) & F.col(key).between(F.col("_low"), F.col("_high"))
    return rows.join(_range_deletes(batches, key, city), covers, "left_anti")


def rows_after_recent_runs(rows: DataFrame, batches: DataFrame, time_col: Column, first_run: dt.datetime,
                           city: str = "city") -> DataFrame:
    """Rows stored before all runs of ``batches`` that none of their recent-rows deletes removes.

    The first run that names a city deletes the most of it, since later ones look back less far.
    """
    since = F.timestamp_add("DAY", F.min("run") - F.lit(1), _ts_lit(first_run)).alias("_since")
    deletes = batches.groupBy(F.col(city).alias("_city")).agg(since)
    return rows.join(deletes, (F.col(city) == F.col("_city")) & (time_col >= F.col("_since")), "left_anti")


def range_lifetimes(batches: DataFrame, key: str, city: str = "city") -> DataFrame:
    """All runs' batches with ``until``, the later run whose range delete removes the row.

    ``until`` is NULL for the rows that :func:`survivors_of_range_runs` keeps.
    """
    later = Window.partitionBy("_city", "_key").orderBy("_run")
    deletes = _covering_runs(batches, key, city).withColumn("until", F.lead("_run").over(later))
    same = (F.col("run") == F.col("_run")) & (F.col(city) == F.col("_city")) & (F.col(key) == F.col("_key"))
    return batches.join(deletes, same, "left").drop("_run", "_city", "_key")


def recent_lifetimes(batches: DataFrame, time_col: Column, first_run: dt.datetime, city: str = "city") -> DataFrame:
    """All runs' batches with ``until``, the later run whose recent-rows delete removes the row.

    Run j deletes rows of its batch cities with time >= now_j - 1 day. Since now_j grows with
    j, a row that the next run naming its city leaves in place stays for good (NULL).
    """
    members = batches.select(F.col("run").alias("_run"), F.col(city).alias("_city")).distinct()
    nxt = members.withColumn("_next_run", F.lead("_run").over(Window.partitionBy("_city").orderBy("_run")))
    cutoff = F.timestamp_add("DAY", F.col("_next_run") - F.lit(1), _ts_lit(first_run))
    return (
        batches.join(nxt, (F.col("run") == F.col("_run")) & (F.col(city) == F.col("_city")))
        .withColumn("until", F.when(time_col >= cutoff, F.col("_next_run")))
        .drop("_run", "_city", "_next_run")
    )


def survivors_of_recent_runs(
    batches: DataFrame, time_col: Column, first_run: dt.datetime, city: str = "city"
) -> DataFrame:
    """Rows of all runs' batches left after replaying their recent-rows deletes in run order."""
    return recent_lifetimes(batches, time_col, first_run, city).where(F.col("until").isNull()).drop("until")


def replace_range(target: DataFrame, batch: DataFrame, key: str, lo, hi, city: str = "city") -> DataFrame:
    """Target rows left after deleting batch cities' rows with lo <= key <= hi, plus the batch.

    ``lo`` and ``hi`` are the batch-wide bounds (scalars). An empty batch changes nothing.
    """
    if lo is None:
        return target
    cities = batch.select(F.col(city).alias("_city")).distinct()
    inside = (F.col(key) >= F.lit(lo)) & (F.col(key) <= F.lit(hi))
    kept = target.join(cities, (F.col(city) == F.col("_city")) & inside, "left_anti")
    return kept.unionByName(batch)


def replace_recent(target: DataFrame, batch: DataFrame, time_col: Column, since: dt.datetime,
                   city: str = "city") -> DataFrame:
    """Target rows left after deleting batch cities' rows with time >= since, plus the batch."""
    cities = batch.select(F.col(city).alias("_city")).distinct()
    kept = target.join(cities, (F.col(city) == F.col("_city")) & (time_col >= _ts_lit(since)), "left_anti")
    return kept.unionByName(batch)
