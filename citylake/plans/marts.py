"""The destination mart: one profile row per city.

Cities come from the staged daily forecasts, landmarks and restaurants (trimmed, blank and
NULL dropped); a city seen only in current weather is left out. Matching is binary, so the
upper-cased landmark cities and Arabic or Latin spellings stay apart. All four sides are
reduced to one row per city before the joins, so every join is key-to-key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.config import RunClock
from citylake.functions import trim_spaces
from citylake.operators import keep_first
from citylake.plans import silver as S
from citylake.plans import staging as G
from citylake.sinks import materialize
from citylake.sources import read_table

PROFILE_COLUMNS = [
    "city", "daily_date", "daily_max_temp_c", "daily_min_temp_c", "max_wind_speed", "current_temp_c",
    "current_humidity_pct", "landmark_count", "restaurant_count", "profile_built_at",
]


def city_profile(daily: DataFrame, current: DataFrame, landmarks: DataFrame, restaurants: DataFrame,
                 now: dt.datetime | F.Column, by: list[str] | None = None) -> DataFrame:
    """Profile per city: furthest forecast day, current conditions, zero-filled counts.

    ``by`` adds grouping columns present on every input (e.g. a run number) so many
    profiles are built in one plan.
    """
    by = by or []
    key = by + ["city"]
    furthest = keep_first(
        daily.withColumn("city", trim_spaces(F.col("city"))), key,
        [F.col("daily_date").desc_nulls_first(), F.col("ingested_at").desc_nulls_last(), F.col("daily_id").desc(),
         *[F.col(c).desc() for c in ("_run", "bronze_id", "idx") if c in daily.columns]],
    )
    cur = current.withColumn("city", trim_spaces(F.col("city")))
    lc = landmarks.groupBy(*by, trim_spaces(F.col("city")).alias("city")).agg(F.count(F.lit(1)).alias("landmark_count"))
    rc = restaurants.groupBy(*by, trim_spaces(F.col("city")).alias("city")).agg(F.count(F.lit(1)).alias("restaurant_count"))
    built = now if isinstance(now, F.Column) else F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    return join_profile(furthest, cur, lc, rc, built, by)


def join_profile(furthest: DataFrame, current: DataFrame, landmarks: DataFrame, restaurants: DataFrame,
                 built: F.Column, by: list[str]) -> DataFrame:
    """Profiles from four sides that hold one row per ``by`` columns and city each."""
    key = by + ["city"]
    forecast = furthest.where(F.col("city") != "").select(
        *key, "daily_date",
        F.col("max_temp").alias("daily_max_temp_c"),
        F.col("min_temp").alias("daily_min_temp_c"),
        "max_wind_speed",
    )
    conditions = current.select(
        *key,
        F.col("temperature").alias("current_temp_c"),
        F.col("humidity").alias("current_humidity_pct"),
    )
    return (
        forecast.join(landmarks.where(F.col("city") != ""), key, "full")
        .join(restaurants.where(F.col("city") != ""), key, "full")
        .join(conditions, key, "left")
        .select(
            *by, *PROFILE_COLUMNS[:7],
            F.coalesce(F.col("landmark_count"), F.lit(0)).cast("long").alias("landmark_count"),
            F.coalesce(F.col("restaurant_count"), F.lit(0)).cast("long").alias("restaurant_count"),
            built.alias("profile_built_at"),
        )
    )


def staged_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four staging models the mart reads, over the full payload history.

    The mart never shows their ids, so they are left un-numbered and ties are broken by the
    order keys the ids would follow.
    """
    weather = read_table(spark, data_dir, "weather_raw")
    landmarks = read_table(spark, data_dir, "landmark_raw")
    return {
        "daily": G.stg_daily_weather(S.daily_history(weather, numbered=False)),
        "current": G.stg_current_weather(S.current_history(weather, numbered=False)),
        "landmarks": G.stg_landmarks(S.landmark_history(landmarks, numbered=False)),
        "restaurants": G.stg_restaurants(G.bronze_restaurants(spark, data_dir, numbered=False)),
    }


def city_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold_layer.mart_city_destination_profile from the staged models."""
    m = staged_models(spark, data_dir)
    profile = city_profile(m["daily"], m["current"], m["landmarks"], m["restaurants"], RunClock.from_session(spark).now)
    return materialize(profile, "gold_layer", "mart_city_destination_profile")
