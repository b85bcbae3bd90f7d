"""Backfills and the whole refresh, from raw tables to the checked mart.

The silver tables are kept at a fixed place (see :mod:`citylake.plans.silver_tables`): a backfill does
the daily runs that its table still lacks, several at once. :func:`replay_runs` does them one by one
on a versioned table.

:func:`refresh_all` runs every stage and commits each stage's output under a label naming
the inputs' present content and ``now``; a rerun skips committed stages, so a stop costs only the
unfinished stage and a rerun with the same ``now`` changes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.config import RunClock, lake_dir
from citylake.plans import bronze as B
from citylake.plans import marts as M
from citylake.plans import quality as Q
from citylake.plans import silver as S
from citylake.plans import staging as G
from citylake.plans.silver_tables import SilverTable
from citylake.sinks import VersionedTable, materialize, point_table
from citylake.sources import folder_lake, input_version, read_table

BACKFILLS = {
    "daily": (S.daily_backfill, "weather_raw"),
    "hourly": (S.hourly_backfill, "weather_raw"),
    "current": (S.current_backfill, "weather_raw"),
    "landmarks": (S.landmark_backfill, "landmark_raw"),
}


def replay_runs(kind: str, bronze: DataFrame, target: VersionedTable, quarantine: VersionedTable,
                runs: S.Runs) -> DataFrame:
    """Run the silver job once per day of ``runs`` on ``target``, skipping committed runs."""
    for k in range(runs.count):
        now_k = runs.first + dt.timedelta(days=k)
        if target.label_committed(f"{kind}@{now_k.isoformat()}"):
            continue
        S.run_silver(kind, bronze, target, quarantine, now_k, open_end=False)
    return target.read()


def _stage(table: VersionedTable, label: str, build) -> DataFrame:
    """Commit ``build()`` under ``label`` unless already committed; return the stored result."""
    version = table.version_of(label)
    if version is None:
        version = table.commit(build(), label)
    return table.read(version)


def _backfill_job(kind: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored silver table after the runs that it still lacks up to ``now``.

    A table that is already past ``now`` stays as it is, and its former state is worked out anew.
    """
    clock = RunClock.from_session(spark)
    build, name = BACKFILLS[kind]
    bronze, runs = read_table(spark, data_dir, name), S.Runs.span(clock)
    place = f"{folder_lake(spark, data_dir)}/runs-from-{clock.span_start:%Y%m%dT%H%M}"
    table = SilverTable(spark, f"{place}/silver_{kind}", kind)
    last = table.position()[0]
    return build(bronze, runs) if last is not None and last > clock.now else table.catch_up(bronze, runs)


def silver_daily_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver daily table after one run per day over the span, with range replacement."""
    return _backfill_job("daily", spark, data_dir)


def silver_hourly_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver hourly table after one run per day over the span, with range replacement."""
    return _backfill_job("hourly", spark, data_dir)


def silver_current_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated silver current table after one run per day over the span."""
    return _backfill_job("current", spark, data_dir)


def silver_landmarks_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated silver landmark table after one run per day over the span."""
    return _backfill_job("landmarks", spark, data_dir)


def refresh_all(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot loads, daily silver runs, six staging models, the mart and its checks.

    Returns the mart. Check results go to ``<root>/checks`` and the violating rows of each
    failed check to ``<root>/violations/<check>``.
    """
    clock = RunClock.from_session(spark)
    root = root or f"{lake_dir(spark)}/refresh"
    inputs = ["weather_raw", "landmark_raw", "restaurant_csv", "hotel_csv"]
    label = f"{input_version(spark, data_dir, inputs)}@{clock.now.isoformat()}"

    def table(name):
        return VersionedTable(spark, f"{root}/{name}")

    restaurants = _stage(table("bronze_restaurant_data"), label,
                         lambda: B.load_restaurants(read_table(spark, data_dir, "restaurant_csv"), clock.now))
    hotels = _stage(table("bronze_hotel_data"), label,
                    lambda: B.load_hotels(read_table(spark, data_dir, "hotel_csv"), clock.now))
    # The same stored tables as the backfill jobs leave: whichever runs first does the work.
    with ThreadPoolExecutor(len(BACKFILLS)) as side_by_side:
        silver = dict(zip(BACKFILLS, side_by_side.map(lambda kind: _backfill_job(kind, spark, data_dir), BACKFILLS), strict=True))
    return build_models(spark, root, label, silver, restaurants, hotels, clock.now)["profile"]


def build_models(spark: SparkSession, root: str, label: str, silver: dict[str, DataFrame], restaurants: DataFrame,
                 hotels: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """Commit the six staging models, the mart and its checks under ``label``; return the models."""

    def table(name):
        return VersionedTable(spark, f"{root}/{name}")

    stg = {
        "daily": ("stg_daily_weather_data", lambda: G.stg_daily_weather(silver["daily"])),
        "hourly": ("stg_hourly_weather_data", lambda: G.stg_hourly_weather(silver["hourly"])),
        "current": ("stg_current_weather_data", lambda: G.stg_current_weather(silver["current"])),
        "landmarks": ("stg_famous_landmark_data", lambda: G.stg_landmarks(silver["landmarks"])),
        "restaurants": ("stg_restaurant_data", lambda: G.stg_restaurants(restaurants)),
        "hotels": ("stg_hotel_data", lambda: G.stg_hotels(hotels)),
    }
    with ThreadPoolExecutor(len(stg)) as side_by_side:
        staged = side_by_side.map(lambda model: _stage(table(model[0]), label, model[1]), stg.values())
        models = dict(zip(stg, staged, strict=True))
    for stored, _ in stg.values():
        point_table(spark, "silver_layer", stored, _path_of(table(stored), label))
    mart = "mart_city_destination_profile"
    models["profile"] = _stage(table(mart), label, lambda: M.city_profile(
        models["daily"], models["current"], models["landmarks"], models["restaurants"], now))
    point_table(spark, "gold_layer", mart, _path_of(table(mart), label))
    checks = _stage(table("checks"), label, lambda: Q.run_checks(models))
    for row in checks.where(F.col("failures") > 0).collect():
        check = row["check_name"]
        _stage(table(f"violations/{check}"), label, lambda c=check: Q.violations(models, c))
    return models


def _path_of(table: VersionedTable, label: str) -> str:
    return table.path_of(table.version_of(label))


def refresh_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city profile after the whole refresh from the raw tables."""
    return refresh_all(spark, data_dir)


def quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 checks over the staging models and the mart built from full-history silver."""
    clock = RunClock.from_session(spark)
    weather = read_table(spark, data_dir, "weather_raw")
    models = {
        "daily": materialize(G.stg_daily_weather(S.daily_history(weather)), "silver_layer", "stg_daily_weather_data"),
        "hourly": materialize(G.stg_hourly_weather(S.hourly_history(weather)), "silver_layer",
                              "stg_hourly_weather_data"),
        "current": materialize(G.stg_current_weather(S.current_history(weather)), "silver_layer",
                               "stg_current_weather_data"),
        "landmarks": materialize(G.stg_landmarks(S.landmark_history(read_table(spark, data_dir, "landmark_raw"))),
                                 "silver_layer", "stg_famous_landmark_data"),
        "restaurants": materialize(G.stg_restaurants(G.bronze_restaurants(spark, data_dir)), "silver_layer",
                                   "stg_restaurant_data"),
        "hotels": materialize(G.stg_hotels(G.bronze_hotels(spark, data_dir)), "silver_layer", "stg_hotel_data"),
    }
    models["profile"] = materialize(M.city_profile(models["daily"], models["current"], models["landmarks"],
                                                   models["restaurants"], clock.now),
                                    "gold_layer", "mart_city_destination_profile")
    checks = materialize(Q.run_checks(models), "gold_layer", "quality_checks")
    for row in checks.where(F.col("failures") > 0).collect():
        materialize(Q.violations(models, row["check_name"]), "quality", row["check_name"])
    return checks
