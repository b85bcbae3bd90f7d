"""Silver jobs: flatten stored payloads into daily, hourly, current and landmark tables.

Each job has three shapes that share one batch builder:

* one run as of ``now`` (the last day's payloads) against a stored target, with the
  range or recent-rows replacement and a versioned commit;
* a replay of one run per day over a span, computed set-based: all runs' batches at once,
  then the rows no later run deletes (see :mod:`citylake.operators.replace`);
* the full history with no lookback, which the staging models read.

Inside a batch, copies of a bronze row (same id) are harmless: the keep-last step picks one
of identical rows, so no shuffle of the wide payload text is needed to remove them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.config import RunClock, fresh_dir
from citylake.functions import midnight
from citylake.operators import (
    assign_daily_runs,
    keep_first,
    number_rows,
    replace_range,
    replace_recent,
    survivors_of_range_runs,
    survivors_of_recent_runs,
)
from citylake.plans import payloads as P
from citylake.sinks import VersionedTable
from citylake.sources import read_table

DAILY_COLUMNS = ["id", "city", "date", "temp_max", "temp_min", "wind_speed_max", "weather_code", "ingested_at"]
HOURLY_COLUMNS = ["id", "city", "date", "temp", "humidity", "rain", "showers", "snowfall", "visibility",
                  "wind_speed", "weather_code", "ingested_at"]
CURRENT_COLUMNS = ["id", "city", "date", "temperature", "is_day", "rain", "snowfall", "showers", "weather_code",
                   "wind_speed", "humidity", "precipitation", "ingested_at"]
LANDMARK_COLUMNS = ["id", "city", "score", "distance", "latitude", "longitude", "address", "category",
                    "landmark_name", "ingested_at"]

_BRONZE_COLS = ["id", "city", "ingested_at", "raw_data"]


@dataclass(frozen=True)
class Runs:
    """Daily runs first, first + 1 day, ...; ``count`` = 1 is a single run as of ``first``."""

    first: dt.datetime
    count: int = 1
    open_end: bool = False

    @staticmethod
    def single(now: dt.datetime, open_end: bool = True) -> "Runs":
        """One run as of ``now``; its lookback has no upper bound unless ``open_end`` is False."""
        return Runs(now, 1, open_end)

    @staticmethod
    def span(clock: RunClock) -> "Runs":
        return Runs(clock.span_start, clock.runs)


def _tag(bronze: DataFrame, runs: Runs | None) -> DataFrame:
    """Bronze rows of each run's lookback (``run`` column); the whole table as run 0 when None."""
    b = bronze.select(F.col("id").alias("bronze_id"), "city", "ingested_at", "raw_data")
    if runs is None:
        return b.withColumn("run", F.lit(0))
    return assign_daily_runs(b, "ingested_at", runs.first, runs.count, runs.open_end)


def _keep_cols():
    return ("run", "bronze_id", "city", "ingested_at")


# ---------------------------------------------------------------- batches

def _last_arrived(rows: DataFrame, replaced: bool, *dates: str) -> DataFrame:
    """The row of the greatest bronze id for each run, city and ``dates``.

    Without ``replaced``, rows whose city and dates a later run's batch holds too are left out.
    """
    run = F.col("run") if replaced else F.when(F.col(dates[0]).isNull(), F.col("run"))
    order = [F.col(c).desc() for c in ("run", "bronze_id", "idx")]
    return keep_first(rows, ["city", *dates, run], order)


def daily_batch(bronze: DataFrame, runs: Runs | None, replaced: bool = True) -> DataFrame:
    """(run, city, date) -> the row of the greatest bronze id; order key (bronze_id, idx)."""
    parsed = P.parse_forecasts(_tag(bronze, runs), ["daily"])
    valid = parsed.where(P.forecast_reason(["daily"]).isNull())
    return _last_arrived(P.daily_rows(valid, keep=_keep_cols()), replaced, "date")


def hourly_batch(bronze: DataFrame, runs: Runs | None, replaced: bool = True) -> DataFrame:
    """(run, city, hour) -> the row of the greatest bronze id; order key (bronze_id, idx)."""
    parsed = P.parse_forecasts(_tag(bronze, runs), ["hourly"])
    valid = parsed.where(P.forecast_reason(["hourly"]).isNull())
    # Most forecasts of a day name the same hours, so only the last of these is taken apart.
    days = _last_arrived(P.hourly_days(valid, keep=_keep_cols()), replaced, "day", "time")
    return _last_arrived(P.hours_of_days(days, keep=_keep_cols()), replaced, "day", "date").drop("day")


def batch_ends(block: str, bronze: DataFrame, runs: Runs) -> DataFrame:
    """The first and last ``date`` that each run's batch has for a city, and a NULL if it has one.

    These few rows tell what the runs delete, so the batches need not be stored for it.
    """
    parsed = P.parse_forecasts(_tag(bronze, runs), [block])
    times = parsed.where(P.forecast_reason([block]).isNull()).select("run", "city", P.forecast_times(block).alias("times"))
    ends = times.where(F.size("times") > 0).groupBy("run", "city").agg(
        F.min(F.array_min("times")).alias("first"), F.max(F.array_max("times")).alias("last"),
        F.max(F.exists("times", lambda t: t.isNull())).alias("undated"))
    dates = F.when(F.col("undated"), F.array("first", "last", F.lit(None))).otherwise(F.array("first", "last"))
    return ends.select("run", "city", F.explode(dates).alias("date"))


def range_rows(block: str, bronze: DataFrame, runs: Runs, ends: DataFrame | None = None) -> DataFrame:
    """Daily or hourly rows that ``runs`` leave of their batches; ``ends`` are their :func:`batch_ends`."""
    batch = {"daily": daily_batch, "hourly": hourly_batch}[block](bronze, runs, replaced=False)
    return survivors_of_range_runs(batch, "date", spans=batch_ends(block, bronze, runs) if ends is None else ends)


def current_batch(bronze: DataFrame, runs: Runs | None, per_day: bool = False) -> DataFrame:
    """(run, city) -> current conditions of the greatest bronze id; with ``per_day`` the
    group is (run, city, ingest date), which is how the full history is kept."""
    parsed = P.parse_forecasts(_tag(bronze, runs), ["current"])
    valid = parsed.where(P.forecast_reason(["current"]).isNull())
    cols = P.current_row(valid)
    rows = valid.select(
        "run", "bronze_id", "city",
        *[c.alias(n) for n, c in cols.items()],
        F.to_date("ingested_at").alias("ingested_at"),
    ).withColumn("idx", F.lit(0))
    keys = ["run", "city"] + (["ingested_at"] if per_day else [])
    return keep_first(rows, keys, [F.col("bronze_id").desc()])


def landmark_batch(bronze: DataFrame, runs: Runs | None) -> DataFrame:
    """(run, city, exact landmark_name) -> the result of the greatest (bronze id, position)."""
    parsed = P.parse_pois(_tag(bronze, runs))
    valid = parsed.where(P.poi_reason().isNull())
    rows = P.poi_rows(valid, keep=_keep_cols()).withColumnRenamed("pos", "idx")
    return keep_first(rows, ["run", "city", "landmark_name"], [F.col("bronze_id").desc(), F.col("idx").desc()])


def weather_rejects(bronze: DataFrame, blocks=("daily", "hourly", "current")) -> DataFrame:
    """Stored forecast payloads the weather jobs cannot use: one row per id with its first fault."""
    parsed = P.parse_forecasts(bronze.select(*_BRONZE_COLS), list(blocks))
    return (
        parsed.select("id", "city", "ingested_at", P.forecast_reason(list(blocks)).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["id"])
    )


def landmark_rejects(bronze: DataFrame) -> DataFrame:
    """Stored POI payloads the landmark job cannot use: one row per id with its first fault."""
    parsed = P.parse_pois(bronze.select(*_BRONZE_COLS))
    return (
        parsed.select("id", "city", "ingested_at", P.poi_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["id"])
    )


# ---------------------------------------------------------------- numbering

ORDER_KEY = ["bronze_id", "idx"]


def _numbered(batch: DataFrame, columns: list[str], start=1, by_run: bool = False,
              numbered: bool = True) -> DataFrame:
    """Replace the order key by silver ids start, start+1, ... in (run,) bronze id, index order.

    With ``numbered=False`` the id is left NULL and the order key columns are kept instead;
    models that only compare ids (never show them) then skip the global numbering.
    """
    order = ([F.col("run")] if by_run else []) + [F.col(c) for c in ORDER_KEY]
    if not numbered:
        return batch.select(*[F.lit(None).cast("long").alias(c) if c == "id" else c for c in columns],
                            *([F.col("run").alias("_run")] if by_run else []), *ORDER_KEY)
    return number_rows(batch, order, "id", start=start).select(*columns)


def daily_history(bronze: DataFrame, numbered: bool = True) -> DataFrame:
    """Silver daily rules over every stored payload, no lookback: one row per (city, date)."""
    return _numbered(daily_batch(bronze, None), DAILY_COLUMNS, numbered=numbered)


def hourly_history(bronze: DataFrame, numbered: bool = True) -> DataFrame:
    """Silver hourly rules over every stored payload, no lookback: one row per (city, hour)."""
    return _numbered(hourly_batch(bronze, None), HOURLY_COLUMNS, numbered=numbered)


def current_history(bronze: DataFrame, numbered: bool = True) -> DataFrame:
    """Per (city, ingest date) the current conditions of the last valid payload of that date."""
    return _numbered(current_batch(bronze, None, per_day=True), CURRENT_COLUMNS, numbered=numbered)


def landmark_history(bronze: DataFrame, numbered: bool = True) -> DataFrame:
    """Silver landmark rules over every stored payload: one row per (city, exact name)."""
    return _numbered(landmark_batch(bronze, None), LANDMARK_COLUMNS, numbered=numbered)


# ---------------------------------------------------------------- replays (backfills)

def daily_backfill(bronze: DataFrame, runs: Runs) -> DataFrame:
    """The silver daily table after replaying one run per day with range replacement."""
    return _numbered(range_rows("daily", bronze, runs), DAILY_COLUMNS, by_run=True)


def hourly_backfill(bronze: DataFrame, runs: Runs) -> DataFrame:
    """The silver hourly table after replaying one run per day with range replacement."""
    return _numbered(range_rows("hourly", bronze, runs), HOURLY_COLUMNS, by_run=True)


def current_backfill(bronze: DataFrame, runs: Runs) -> DataFrame:
    """The accumulated silver current table after one run per day (dates read as midnight)."""
    final = survivors_of_recent_runs(current_batch(bronze, runs), midnight(F.col("ingested_at")), runs.first)
    return _numbered(final, CURRENT_COLUMNS, by_run=True)


def landmark_backfill(bronze: DataFrame, runs: Runs) -> DataFrame:
    """The accumulated silver landmark table after one run per day with recent-rows replacement."""
    final = survivors_of_recent_runs(landmark_batch(bronze, runs), F.col("ingested_at"), runs.first)
    return _numbered(final, LANDMARK_COLUMNS, by_run=True)


# ---------------------------------------------------------------- one run on a stored target

def _next_id(existing: DataFrame | None) -> int:
    if existing is None:
        return 1
    top = existing.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def silver_rows(kind: str, bronze: DataFrame, now: dt.datetime, start: int = 1, open_end: bool = True) -> DataFrame:
    """The rows one silver run as of ``now`` appends, ids from ``start`` (the table an empty
    target holds after the run)."""
    runs = Runs.single(now, open_end)
    if kind == "daily":
        return _numbered(daily_batch(bronze, runs), DAILY_COLUMNS, start)
    if kind == "hourly":
        return _numbered(hourly_batch(bronze, runs), HOURLY_COLUMNS, start)
    if kind == "current":
        return _numbered(current_batch(bronze, runs), CURRENT_COLUMNS, start)
    return _numbered(landmark_batch(bronze, runs), LANDMARK_COLUMNS, start)


def run_silver(kind: str, bronze: DataFrame, target: VersionedTable, quarantine: VersionedTable,
               now: dt.datetime, open_end: bool = True, label: str | None = None) -> DataFrame:
    """Run one silver job as of ``now`` on ``target`` and commit the result as a new version.

    Invalid payloads of the batch go to ``quarantine`` with their first fault. The target is
    replaced only by the commit, so a failure leaves it untouched.
    """
    label = label or f"{kind}@{now.isoformat()}"
    since = now - dt.timedelta(days=1)
    tagged = bronze.where(F.col("ingested_at") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
    if not open_end:
        tagged = tagged.where(F.col("ingested_at") <= F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))
    if kind == "landmarks":
        rejects = landmark_rejects(tagged)
    else:
        rejects = weather_rejects(tagged, [{"daily": "daily", "hourly": "hourly", "current": "current"}[kind]])
    quarantine.commit(rejects, label)

    existing = target.read()
    batch = silver_rows(kind, bronze, now, _next_id(existing), open_end)

    if existing is None:
        result = batch
    elif kind in ("daily", "hourly"):
        lo, hi = batch.agg(F.min("date"), F.max("date")).first()
        result = replace_range(existing, batch, "date", lo, hi)
    elif kind == "current":
        result = replace_recent(existing, batch, midnight(F.col("ingested_at")), since)
    else:
        result = replace_recent(existing, batch, F.col("ingested_at"), since)
    target.commit(result, label)
    return target.read()


def _single_run_job(kind: str, spark: SparkSession, data_dir: str) -> DataFrame:
    clock = RunClock.from_session(spark)
    table = "landmark_raw" if kind == "landmarks" else "weather_raw"
    bronze = read_table(spark, data_dir, table)
    base = fresh_dir(spark, f"silver_{kind}")
    return run_silver(kind, bronze, VersionedTable(spark, base), VersionedTable(spark, base + "_rejects"), clock.now)


def silver_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast rows of the last day's payloads, last-arrived forecast per (city, date)."""
    return _single_run_job("daily", spark, data_dir)


def silver_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecast rows of the last day's payloads, last-arrived forecast per (city, hour)."""
    return _single_run_job("hourly", spark, data_dir)


def silver_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current conditions of each city's last-arrived payload of the last day."""
    return _single_run_job("current", spark, data_dir)


def silver_landmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landmark rows of the last day's POI searches, last-arrived result per (city, name)."""
    return _single_run_job("landmarks", spark, data_dir)


def weather_payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast payload the weather jobs cannot use, with its first fault."""
    return weather_rejects(read_table(spark, data_dir, "weather_raw"))


def landmark_payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored POI payload the landmark job cannot use, with its first fault."""
    return landmark_rejects(read_table(spark, data_dir, "landmark_raw"))
