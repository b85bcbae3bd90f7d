"""Silver jobs on made-up payloads: keep-last, faults, replacement rules and replays."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

from pyspark.sql import functions as F

from citylake.functions import midnight
from citylake.operators import replace_range
from citylake.plans import payloads as P
from citylake.plans import silver as S
from citylake.plans.refresh import replay_runs
from citylake.sinks import VersionedTable
from helpers import shuffle_files
from payload_builders import BRONZE, bronze_row, forecast, pois

D = dt.date
T = dt.datetime


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_last_arrived_forecast_wins(spark):
    rows = [
        bronze_row(1, "A", T(2026, 3, 4, 0, 10), forecast(D(2026, 3, 4), [20.0, 21.0])),
        bronze_row(2, "A", T(2026, 3, 5, 0, 10), forecast(D(2026, 3, 5), [23.0, 24.0])),
    ]
    out = S.daily_history(_bronze(spark, rows)).orderBy("date").collect()
    assert [(r.id, r.date, r.temp_max, r.weather_code) for r in out] == [
        (1, D(2026, 3, 4), 20.0, 2), (2, D(2026, 3, 5), 23.0, 2), (3, D(2026, 3, 6), 24.0, 2)]


def test_payload_faults_and_first_reason(spark):
    short = forecast(D(2026, 3, 4), [20.0, 21.0]).replace('"temperature_2m_min": [10.0, 11.0]',
                                                           '"temperature_2m_min": [10.0]')
    longer = forecast(D(2026, 3, 4), [20.0, 21.0]).replace('"wind_speed_10m_max": [20.0, 20.0]',
                                                            '"wind_speed_10m_max": [20.0, 20.0, 9.0]')
    rows = [
        bronze_row(1, "A", T(2026, 3, 4), forecast(D(2026, 3, 4), [20.0, None])),  # null item stays null
        bronze_row(2, "A", T(2026, 3, 4), forecast(D(2026, 3, 4), [20.0])[:40]),  # truncated text
        bronze_row(3, "A", T(2026, 3, 4), forecast(D(2026, 3, 4), [20.0], drop=("daily", "weather_code"))),
        bronze_row(4, "A", T(2026, 3, 4), short),
        bronze_row(5, "A", T(2026, 3, 4), longer),  # extra items are ignored
        bronze_row(6, "A", T(2026, 3, 4), forecast(D(2026, 3, 4), [20.0], drop=("current", None))),
        bronze_row(6, "A", T(2026, 3, 4), forecast(D(2026, 3, 4), [20.0], drop=("current", None))),  # a copy
        bronze_row(7, "A", T(2026, 3, 4), "[1, 2]"),
    ]
    bronze = _bronze(spark, rows)
    reasons = {r.id: r.reason for r in S.weather_rejects(bronze).collect()}
    assert reasons == {2: "bad_json", 3: "missing_key", 4: "short_array", 6: "missing_key", 7: "bad_json"}
    daily = S.daily_batch(bronze, None)
    per_payload = {r.bronze_id: r["count"] for r in daily.groupBy("bronze_id").count().collect()}
    # keep-last per (city, date): payload 6 wins 03-04; only payload 5 covers 03-05
    assert per_payload == {5: 1, 6: 1}
    only_first = S.daily_batch(bronze.where(F.col("id") == 1), None).orderBy("date").collect()
    assert [r.temp_max for r in only_first] == [20.0, None]


def test_poi_rules(spark):
    rows = [
        bronze_row(1, "Giza", T(2026, 3, 4), pois(["Sphinx", " Sphinx "], categories=[[], None]), "TomTom API"),
        bronze_row(2, "Giza", T(2026, 3, 4), json_empty := '{"summary": {}, "results": []}', "TomTom API"),
        bronze_row(3, "Giza", T(2026, 3, 4), pois(["Tomb", None]), "TomTom API"),
    ]
    bronze = _bronze(spark, rows)
    reasons = {r.id: r.reason for r in S.landmark_rejects(bronze).collect()}
    assert reasons == {3: "missing_key"}
    out = S.landmark_history(bronze).orderBy("id").collect()
    assert [(r.landmark_name, r.category) for r in out] == [("Sphinx", None), (" Sphinx ", None)]
    assert json_empty


def test_range_replacement_uses_batch_wide_bounds(spark):
    schema = "city string, date date, v int"
    target = spark.createDataFrame([("A", D(2026, 3, 4), 0), ("B", D(2026, 3, 4), 0), ("C", D(2026, 3, 4), 0)], schema)
    batch = spark.createDataFrame([("A", D(2026, 3, 4), 1), ("A", D(2026, 3, 5), 1), ("B", D(2026, 3, 5), 1)], schema)
    out = sorted(tuple(r) for r in replace_range(target, batch, "date", D(2026, 3, 4), D(2026, 3, 5)).collect())
    assert out == [("A", D(2026, 3, 4), 1), ("A", D(2026, 3, 5), 1), ("B", D(2026, 3, 5), 1), ("C", D(2026, 3, 4), 0)]


def test_current_history_accumulates_across_days(spark):
    base = tempfile.mkdtemp(prefix="silver-current-", dir="/tmp")
    bronze = _bronze(spark, [bronze_row(1, "A", T(2026, 3, 4, 18), forecast(D(2026, 3, 4), [20.0]))])
    target = VersionedTable(spark, f"{base}/t")
    quarantine = VersionedTable(spark, f"{base}/q")
    now = T(2026, 3, 5, 12)
    S.run_silver("current", bronze, target, quarantine, now)
    out = S.run_silver("current", bronze, target, quarantine, now).collect()
    assert len(out) == 2 and {r.ingested_at for r in out} == {D(2026, 3, 4)}


def _random_bronze(spark, seed=3, days=6):
    rnd = random.Random(seed)
    rows, next_id = [], 100
    for d in range(days):
        for city in ["A", "B", "C "]:
            for _ in range(rnd.choice([0, 1, 1, 2])):
                ts = T(2026, 3, 1) + dt.timedelta(days=d, hours=rnd.choice([0, 6, 12, 18, 23]))
                first = (ts - dt.timedelta(hours=rnd.choice([0, 30]))).date()
                maxima = [round(rnd.uniform(10, 30), 1) for _ in range(rnd.choice([2, 3, 4]))]
                rows.append(bronze_row(next_id + rnd.choice([0, 0, -50]), city, ts,
                                       forecast(first, maxima, hours=rnd.choice([3, 5]))))
                rows.append(bronze_row(next_id + 1, city, ts,
                                       pois(rnd.sample(["P", "Q", "R", "S "], 2)), "TomTom API"))
                next_id += 2
    # one payload exactly on a run boundary belongs to two runs
    rows.append(bronze_row(9999, "A", T(2026, 3, 3, 12), forecast(D(2026, 3, 3), [1.0, 2.0])))
    return _bronze(spark, rows)


def _rows_without_id(df):
    cols = [c for c in df.columns if c != "id"]
    return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())


def test_set_based_backfill_equals_run_by_run_replay(spark):
    bronze = _random_bronze(spark)
    weather = bronze.where(F.col("source") == "open-meteo")
    landmarks = bronze.where(F.col("source") == "TomTom API")
    runs = S.Runs(T(2026, 3, 1, 12), 6)
    base = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    cases = {
        "daily": (S.daily_backfill, weather),
        "hourly": (S.hourly_backfill, weather),
        "current": (S.current_backfill, weather),
        "landmarks": (S.landmark_backfill, landmarks),
    }
    for kind, (build, src) in cases.items():
        replayed = replay_runs(kind, src, VersionedTable(spark, f"{base}/{kind}"),
                               VersionedTable(spark, f"{base}/{kind}_q"), runs)
        assert _rows_without_id(build(src, runs)) == _rows_without_id(replayed), kind


def test_replay_resumes_after_last_committed_run(spark):
    bronze = _random_bronze(spark).where(F.col("source") == "open-meteo")
    base = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    target = VersionedTable(spark, f"{base}/daily")
    quarantine = VersionedTable(spark, f"{base}/daily_q")
    replay_runs("daily", bronze, target, quarantine, S.Runs(T(2026, 3, 1, 12), 3))
    first_versions = target.latest()[0]
    replay_runs("daily", bronze, target, quarantine, S.Runs(T(2026, 3, 1, 12), 6))
    assert target.latest()[0] == first_versions + 3
    assert _rows_without_id(target.read()) == _rows_without_id(S.daily_backfill(bronze, S.Runs(T(2026, 3, 1, 12), 6)))


def test_midnight_reads_dates_at_start_of_day(spark):
    df = spark.createDataFrame([(D(2026, 3, 4),)], "d date")
    assert df.select(midnight(F.col("d"))).first()[0] == T(2026, 3, 4)


def test_hours_by_day_equal_hours_one_by_one(spark):
    # Made-up times: out of order, a day that comes twice, one that is no time, and an array that is longer.
    raw = json.loads(forecast(D(2026, 3, 4), [20.0], hours=40))
    times = raw["hourly"]["time"]
    raw["hourly"]["time"] = [*times[20:], "never", None, *times[:18]]
    raw["hourly"]["rain"].append(1.0)
    rows = [bronze_row(1, "A", T(2026, 3, 4), json.dumps(raw)),
            bronze_row(2, "B", T(2026, 3, 4), forecast(D(2026, 3, 4), [20.0], hours=0))]
    valid = P.parse_forecasts(_bronze(spark, rows), ["hourly"]).where(P.forecast_reason(["hourly"]).isNull())
    by_day = P.hours_of_days(P.hourly_days(valid))
    assert by_day.where(~F.to_date("date").eqNullSafe(F.col("day"))).isEmpty()
    assert sorted(by_day.drop("day").collect(), key=lambda r: r.idx) == sorted(P.hourly_rows(valid).collect(), key=lambda r: r.idx)


def test_hourly_backfill_shuffles_few_bytes_for_each_hour(spark):
    r = random.Random(5)
    rows = []
    for k in range(60):
        raw = json.loads(forecast(D(2026, 3, 1) + dt.timedelta(days=k // 10), [20.0], hours=168))
        raw["hourly"]["temperature_2m"] = [round(r.uniform(0, 40), 1) for _ in range(168)]
        rows.append(bronze_row(k, f"city {k % 10}", T(2026, 3, 1, 1) + dt.timedelta(days=k // 10), json.dumps(raw)))
    bronze, before = _bronze(spark, rows), shuffle_files(spark)
    S.hourly_backfill(bronze, S.Runs(T(2026, 3, 1, 12), 6)).collect()
    written = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert written < 45 * 60 * 168, written


def test_only_the_last_forecast_of_each_day_is_taken_apart(spark, monkeypatch):
    rows = [bronze_row(10 * k + c, f"city {c}", T(2026, 3, 1, 1) + dt.timedelta(days=k // 2),
                       forecast(D(2026, 3, 1) + dt.timedelta(days=k // 2), [20.0 + k], hours=72))
            for k in range(8) for c in range(5)]
    taken, take_apart = [], P.hours_of_days
    monkeypatch.setattr(P, "hours_of_days", lambda days, **keep: taken.append(days.count()) or take_apart(days, **keep))
    bronze = _bronze(spark, rows)
    assert S.hourly_backfill(bronze, S.Runs(T(2026, 3, 1, 12), 4)).count() == 5 * 6 * 24
    assert S.hourly_history(bronze).count() == 5 * 6 * 24
    assert taken == [5 * 6, 5 * 6]  # of 5 * 8 * 3 days in all forecasts
