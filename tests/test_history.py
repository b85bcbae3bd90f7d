"""Profiles over the daily runs, lost forecasts and rows without a date, on made-up payloads."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from citylake.operators import survivors_of_range_runs
from citylake.plans import marts as M
from citylake.plans import staging as G
from citylake.plans.history import extend_history, profile_history
from citylake.plans.reconciliation import lost_forecasts
from citylake.plans.refresh import replay_runs
from citylake.plans.silver import Runs
from citylake.sinks import VersionedTable
from test_silver import _random_bronze

D = dt.date
T = dt.datetime
STAGED_RESTAURANTS = "city string, restaurant_source_id long"


def _rows(df):
    return sorted(tuple(str(v) for v in row) for row in df.collect())


def test_history_equals_profiles_built_after_each_run(spark):
    bronze = _random_bronze(spark, seed=5, days=4)
    weather, landmarks = bronze.where("source = 'open-meteo'"), bronze.where("source = 'TomTom API'")
    restaurants = spark.createDataFrame([("A", 1), ("A", 2), ("Z", 3), ("", 4), (None, 5)], STAGED_RESTAURANTS)
    first, count = T(2026, 3, 1, 12), 4
    base = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    expected = []
    for k in range(count):
        runs = Runs(first, k + 1)
        silver = {
            kind: replay_runs(kind, src, VersionedTable(spark, f"{base}/{kind}"),
                              VersionedTable(spark, f"{base}/{kind}_rejects"), runs)
            for kind, src in (("daily", weather), ("current", weather), ("landmarks", landmarks))
        }
        now = first + dt.timedelta(days=k)
        profile = M.city_profile(G.stg_daily_weather(silver["daily"]), G.stg_current_weather(silver["current"]),
                                 G.stg_landmarks(silver["landmarks"]), restaurants, now)
        expected += _rows(profile.select(F.lit(now.date()).alias("run_date"), *M.PROFILE_COLUMNS))
    assert _rows(profile_history(weather, landmarks, restaurants, Runs(first, count))) == sorted(expected)

    path = f"{base}/stored"
    extend_history(weather, landmarks, restaurants, Runs(first, 2), path)
    before = set(spark.read.parquet(path).inputFiles())
    assert _rows(extend_history(weather, landmarks, restaurants, Runs(first, count), path)) == sorted(expected)
    after = set(spark.read.parquet(path).inputFiles())
    assert before < after  # the two stored runs were left as they are
    extend_history(weather, landmarks, restaurants, Runs(first, count), path)
    assert set(spark.read.parquet(path).inputFiles()) == after


def test_rows_without_a_date_survive_range_deletes(spark):
    batches = spark.createDataFrame(
        [(0, "A", None, 1), (0, "A", D(2026, 3, 4), 2), (1, "A", D(2026, 3, 4), 3), (1, "A", None, 4)],
        "run int, city string, date date, v int")
    assert sorted(r.v for r in survivors_of_range_runs(batches, "date").collect()) == [1, 3, 4]


def test_lost_forecasts(spark):
    schema = "id long, city string, date date, temp_max double, ingested_at timestamp_ntz"
    early, late = T(2026, 3, 1), T(2026, 3, 2)
    rebuilt = spark.createDataFrame([
        (1, "A", D(2026, 3, 1), 20.0, late), (2, "A", D(2026, 3, 2), None, late), (3, "A", D(2026, 3, 3), 20.0, late),
        (4, "A", None, 20.0, late), (5, "B", D(2026, 3, 1), 20.0, late)], schema)
    kept = spark.createDataFrame([
        (7, "A", D(2026, 3, 1), 20.0, late), (8, "A", D(2026, 3, 2), None, late), (9, "A", D(2026, 3, 3), 21.0, early)],
        schema)
    assert _rows(lost_forecasts(kept, rebuilt, "daily")) == sorted([
        ("daily", "A", "2026-03-03 00:00:00", "different", str(early), str(late)),
        ("daily", "B", "2026-03-01 00:00:00", "missing", "None", str(late))])
