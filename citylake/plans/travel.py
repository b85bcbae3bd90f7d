"""The week ahead in every forecast city, for travellers who choose between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.config import RunClock
from citylake.functions import trim_spaces
from citylake.plans import places, reports
from citylake.plans import silver as S
from citylake.plans import staging as G
from citylake.sinks import materialize
from citylake.sources import read_table

DAYS = 7


def destination_week(locations: DataFrame, daily: DataFrame, rain: DataFrame, landmarks: DataFrame,
                     hospitality: DataFrame, today: dt.date) -> DataFrame:
    """One row per location and each of the seven days from ``today`` on, also where nothing is known.

    ``daily``, ``landmarks`` are staged tables, ``rain`` and ``hospitality`` the reports of rainy hours
    and of restaurants and hotels. Weather is null without a forecast, counts are zero.
    """
    last = today + dt.timedelta(days=DAYS - 1)
    week = locations.select("city").distinct().withColumn("_name", trim_spaces(F.col("city"))).withColumn(
        "date", F.explode(F.sequence(F.lit(today), F.lit(last))))
    weather = daily.where(F.col("daily_date").between(today, last)).select(
        F.col("city").alias("_name"), F.col("daily_date").alias("date"), "max_temp", "min_temp", "max_wind_speed",
        F.col("ingested_at").alias("issued_at"))
    rainy = rain.where(F.col("day").between(today, last)).select(
        F.col("city").alias("_name"), F.col("day").alias("date"), "rain_hours")
    sights = landmarks.groupBy(F.col("city").alias("_upper")).agg(F.count(F.lit(1)).alias("landmarks"))
    offers = hospitality.select("city", "restaurants", "hotels", "best_hotel")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return week.join(weather, ["_name", "date"], "left").join(rainy, ["_name", "date"], "left").withColumn(
        "_upper", F.upper("_name")).join(sights, "_upper", "left").join(offers, "city", "left").select(
        "city", "date", "max_temp", "min_temp", "max_wind_speed", "issued_at", "rain_hours", count("landmarks"),
        count("restaurants"), count("hotels"), "best_hotel")


def destination_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold_layer.destination_week from the full forecast history and the snapshots."""
    weather = read_table(spark, data_dir, "weather_raw")
    week = destination_week(
        read_table(spark, data_dir, "locations"), G.stg_daily_weather(S.daily_history(weather, numbered=False)),
        reports.daily_rain_hours(G.stg_hourly_weather(S.hourly_history(weather, numbered=False))),
        G.stg_landmarks(S.landmark_history(read_table(spark, data_dir, "landmark_raw"), numbered=False)),
        places.city_hospitality_job(spark, data_dir), RunClock.from_session(spark).now.date())
    return materialize(week, "gold_layer", "destination_week")
