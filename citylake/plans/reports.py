"""Analytical reports over payloads, staged models and snapshots.

Payload reports read every stored payload (no lookback); copies of a bronze row are
removed on the narrow flattened rows, keyed by (bronze id, array index), never on the
wide payload text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.config import RunClock
from citylake.functions import is_number_text, price_residue, trim_spaces
from citylake.plans import payloads as P
from citylake.plans import staging as G
from citylake.plans import silver as S
from citylake.schemas import HOTEL_PRICE_COLUMNS
from citylake.sources import read_table

_KEEP = ("bronze_id", "city", "ingested_at")


def _bronze(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("bronze_id"), "city", "ingested_at", "raw_data")


def forecast_daily_rows(weather: DataFrame) -> DataFrame:
    """Every (usable payload, index) daily row, copies removed, with its lead in days."""
    parsed = P.parse_forecasts(_bronze(weather), ["daily"])
    valid = parsed.where(P.forecast_reason(["daily"]).isNull()).withColumn(
        "first_date", F.get(F.col("daily")["time"], 0).try_cast("date"))
    rows = P.daily_rows(valid, keep=_KEEP + ("first_date",))
    return rows.dropDuplicates(["bronze_id", "idx"]).withColumn(
        "lead", F.date_diff(F.col("date"), F.col("first_date")).cast("int"))


def poi_results(landmarks: DataFrame) -> DataFrame:
    """Every result of every usable POI payload, copies removed, with the trimmed name."""
    parsed = P.parse_pois(_bronze(landmarks))
    rows = P.poi_rows(parsed.where(P.poi_reason().isNull()), keep=_KEEP)
    return rows.dropDuplicates(["bronze_id", "pos"]).withColumn("name", trim_spaces(F.col("landmark_name")))


# ---------------------------------------------------------------- forecasts

def forecast_revisions(weather: DataFrame) -> DataFrame:
    """Per (city, date): how many forecasts, the first and last forecast maximum, and the spread."""
    rows = forecast_daily_rows(weather)
    order = F.struct(F.col("ingested_at"), F.col("bronze_id"))
    return rows.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.min_by("temp_max", order).alias("first_max"),
        F.max_by("temp_max", order).alias("last_max"),
        (F.max("temp_max") - F.min("temp_max")).alias("spread"),
    )


def forecast_error_by_lead(weather: DataFrame) -> DataFrame:
    """Mean absolute difference of earlier forecasts of the daily maximum from the same-day
    (lead 0) forecast, per city and lead of 1 to 6 days."""
    rows = forecast_daily_rows(weather)
    ref = (
        rows.where(F.col("lead") == 0)
        .groupBy("city", "date")
        .agg(F.max_by("temp_max", F.struct(F.col("ingested_at"), F.col("bronze_id"))).alias("reference"))
        .where(F.col("reference").isNotNull())
    )
    earlier = rows.where(F.col("lead").between(1, 6) & F.col("temp_max").isNotNull())
    return (
        earlier.join(ref, ["city", "date"])
        .groupBy("city", "lead")
        .agg(
            F.count(F.lit(1)).alias("compared"),
            F.avg(F.abs(F.col("temp_max") - F.col("reference"))).alias("mean_abs_error"),
        )
    )


def forecast_internal_consistency(weather: DataFrame) -> DataFrame:
    """Per payload and daily date: the daily maximum against the maximum of its own hourly
    temperatures on that date (payloads usable for both daily and hourly only)."""
    parsed = P.parse_forecasts(_bronze(weather), ["daily", "hourly"])
    valid = parsed.where(P.forecast_reason(["daily", "hourly"]).isNull())
    daily = (
        P.daily_rows(valid, keep=_KEEP)
        .dropDuplicates(["bronze_id", "date"])
        .select("bronze_id", "city", "date", F.col("temp_max").alias("daily_max"))
    )
    hourly = (
        P.hourly_rows(valid, keep=("bronze_id",))
        .groupBy("bronze_id", F.to_date("date").alias("date"))
        .agg(F.max("temp").alias("hourly_max"))
    )
    return (
        daily.join(hourly, ["bronze_id", "date"])
        .where(F.col("daily_max").isNotNull() & F.col("hourly_max").isNotNull())
        .select(F.col("bronze_id").alias("id"), "date", "city", "daily_max", "hourly_max",
                (F.col("daily_max") - F.col("hourly_max")).alias("gap"))
    )


def forecast_schema_drift(weather: DataFrame) -> DataFrame:
    """Which top-level and second-level keys stored forecasts carry, and in what share of them."""
    top = weather.select("id", F.from_json("raw_data", T.MapType(T.StringType(), T.StringType())).alias("m"))
    top = top.where(F.col("m").isNotNull())
    entries = top.select("id", F.explode("m").alias("k", "v"))
    nested = (
        entries.where(F.ltrim(F.col("v")).startswith("{"))
        .select("id", "k", F.explode(F.json_object_keys("v")).alias("child"))
        .select("id", F.concat(F.col("k"), F.lit("."), F.col("child")).alias("path"))
    )
    paths = entries.select("id", F.col("k").alias("path")).unionByName(nested).distinct()
    total = top.select("id").distinct().count()
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("payloads")).withColumn(
        "share", F.col("payloads").cast("double") / F.lit(float(total) if total else None))


def today_forecast(stg_daily: DataFrame, now: dt.datetime) -> DataFrame:
    """Each city's staged forecast for the run date."""
    return stg_daily.where(F.col("daily_date") == F.lit(now.date())).select(
        "city", "max_temp", "min_temp", "max_wind_speed", F.col("ingested_at").alias("issued_at"))


def city_weather_summary(stg_daily: DataFrame) -> DataFrame:
    """Per city: forecast days, date range, mean maximum and the hottest forecast day."""
    hottest = F.when(F.col("max_temp").isNotNull(),
                     F.struct(F.col("max_temp"), (-F.unix_date(F.col("daily_date"))).alias("earliest")))
    return stg_daily.groupBy("city").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("daily_date").alias("first_date"),
        F.max("daily_date").alias("last_date"),
        F.avg("max_temp").alias("mean_max_temp"),
        F.max_by("daily_date", hottest).alias("hottest_date"),
    )


def daily_rain_hours(stg_hourly: DataFrame) -> DataFrame:
    """Per city and day: staged hours, rainy hours and peak temperature."""
    return stg_hourly.groupBy("city", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.coalesce(F.col("rain"), F.lit(False))).alias("rain_hours"),
        F.max("temp").alias("peak_temp"),
    )


# ---------------------------------------------------------------- landmarks

def top_landmarks_per_city(landmarks: DataFrame, k: int = 5) -> DataFrame:
    """Each city's k landmarks with the highest mean search score (ties by name)."""
    groups = (
        poi_results(landmarks)
        .groupBy("city", F.col("name").alias("landmark_name"))
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("appearances"))
        .where(F.col("mean_score").isNotNull())
    )
    w = Window.partitionBy("city").orderBy(F.col("mean_score").desc(), F.col("landmark_name").asc())
    return (
        groups.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", "rank", "landmark_name", "mean_score", "appearances")
    )


def landmark_presence(landmarks: DataFrame) -> DataFrame:
    """When each landmark was first and last returned, on how many days and in how many payloads."""
    return (
        poi_results(landmarks)
        .groupBy("city", F.col("name").alias("landmark_name"))
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            F.count_distinct(F.to_date("ingested_at")).alias("days_seen"),
            F.count_distinct("bronze_id").alias("payloads"),
        )
    )


def approx_distinct_landmarks(landmarks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city, a HyperLogLog++ estimate of the distinct trimmed landmark names ever returned."""
    return poi_results(landmarks).groupBy("city").agg(
        F.approx_count_distinct("name", rsd=rsd).cast("long").alias("approx_landmarks"))


def landmark_category_counts(stg_landmarks: DataFrame) -> DataFrame:
    """Staged landmarks per city and category, with the category's rank-1 landmark."""
    counts = stg_landmarks.groupBy("city", "category").agg(F.count(F.lit(1)).alias("landmarks"))
    top = stg_landmarks.where(F.col("rank_in_category") == 1).select(
        F.col("city").alias("_city"), F.coalesce(F.col("category"), F.lit("")).alias("_cat"),
        F.col("landmark_name").alias("top_landmark"))
    return counts.join(
        top, (counts["city"] == top["_city"]) & (F.coalesce(counts["category"], F.lit("")) == top["_cat"]), "left"
    ).select("city", "category", "landmarks", "top_landmark")


def landmark_name_variants(landmark_history: DataFrame) -> DataFrame:
    """Landmarks whose stored names differ only by leading or trailing spaces."""
    return (
        landmark_history.groupBy(F.upper(trim_spaces(F.col("city"))).alias("city"),
                                 trim_spaces(F.col("landmark_name")).alias("landmark_name"))
        .agg(F.count_distinct("landmark_name").alias("variants"))
        .where(F.col("variants") > 1)
    )


# ---------------------------------------------------------------- restaurants and hotels

def restaurant_category_counts(stg_restaurants: DataFrame) -> DataFrame:
    """Staged restaurants per city and category (NULL is its own value)."""
    return stg_restaurants.groupBy("city", "category").agg(F.count(F.lit(1)).alias("restaurants"))


def restaurant_duplicate_groups(bronze_restaurants: DataFrame) -> DataFrame:
    """Source ids repeated within a city in the snapshot, and the row staging keeps."""
    return (
        bronze_restaurants.groupBy(F.col("resturantid").alias("restaurant_source_id"),
                                   trim_spaces(F.col("city")).alias("city"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("id").alias("kept_row_id"),
            F.count_distinct(trim_spaces(F.col("restaurant_name"))).alias("distinct_names"),
        )
        .where(F.col("rows") > 1)
    )


def unmatched_restaurant_cities(stg_restaurants: DataFrame, locations: DataFrame) -> DataFrame:
    """Restaurant cities that equal no forecast location (binary comparison)."""
    known = locations.select(trim_spaces(F.col("city")).alias("city"))
    return (
        stg_restaurants.where(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy("city").agg(F.count(F.lit(1)).alias("restaurants"))
        .join(known, "city", "left_anti")
    )


def hotel_leaderboard(stg_hotels: DataFrame, k: int = 100) -> DataFrame:
    """The k best staged hotels by weighted score (ties by hotel id)."""
    order = [F.col("weighted_score").desc(), F.col("hotel_id").asc()]
    top = stg_hotels.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "hotel_id", "hotel_name", "weighted_score", "final_price", "recommended_rank")


def hotel_listing_groups(listings: DataFrame) -> DataFrame:
    """Listings per staging key (lower trimmed name, latitude, longitude) and their price spread."""
    return listings.groupBy(F.lower(trim_spaces(F.col("hotel_name"))).alias("hotel_key"), "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("final_price").alias("min_final_price"),
        F.max("final_price").alias("max_final_price"),
        F.max("hotel_id").alias("kept_hotel_id"),
    )


def hotel_price_errors(bronze_hotels: DataFrame) -> DataFrame:
    """Price texts whose digits and dots do not form a number (staging would read them as 0)."""
    cells = bronze_hotels.select(
        F.col("id").alias("hotel_id"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                            for c in HOTEL_PRICE_COLUMNS])).alias("cell"),
    ).select("hotel_id", "cell.column_name", "cell.value")
    return cells.where(F.col("value").isNotNull() & ~is_number_text(price_residue(F.col("value"))))


def hotel_price_quantiles(stg_hotels: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile nightly price per hotel type (prices > 0)."""
    est = stg_hotels.where(F.col("final_price") > 0).groupBy("type").agg(
        F.percentile_approx("final_price", [float(q) for q in qs], accuracy).alias("prices"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return est.select("type", F.inline(F.arrays_zip(qcol.alias("q"), F.col("prices").alias("price"))))


# ---------------------------------------------------------------- jobs

def _weather(spark, d):
    return read_table(spark, d, "weather_raw")


def _landmarks(spark, d):
    return read_table(spark, d, "landmark_raw")


def forecast_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_revisions(_weather(spark, data_dir))


def forecast_error_by_lead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_error_by_lead(_weather(spark, data_dir))


def forecast_internal_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_internal_consistency(_weather(spark, data_dir))


def forecast_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_schema_drift(_weather(spark, data_dir))


def today_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = G.stg_daily_weather(S.daily_history(_weather(spark, data_dir)))
    return today_forecast(stg, RunClock.from_session(spark).now)


def city_weather_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_weather_summary(G.stg_daily_weather(S.daily_history(_weather(spark, data_dir))))


def daily_rain_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rain_hours(G.stg_hourly_weather(S.hourly_history(_weather(spark, data_dir))))


def top_landmarks_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_landmarks_per_city(_landmarks(spark, data_dir))


def landmark_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landmark_presence(_landmarks(spark, data_dir))


def approx_distinct_landmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_landmarks(_landmarks(spark, data_dir))


def landmark_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landmark_category_counts(G.stg_landmarks(S.landmark_history(_landmarks(spark, data_dir))))


def landmark_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landmark_name_variants(S.landmark_history(_landmarks(spark, data_dir)))


def restaurant_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_category_counts(G.stg_restaurants(G.bronze_restaurants(spark, data_dir)))


def restaurant_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restaurant_duplicate_groups(G.bronze_restaurants(spark, data_dir))


def unmatched_restaurant_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_restaurant_cities(G.stg_restaurants(G.bronze_restaurants(spark, data_dir)),
                                       read_table(spark, data_dir, "locations"))


def hotel_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_leaderboard(G.stg_hotels(G.bronze_hotels(spark, data_dir)))


def hotel_listing_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_listing_groups(G.hotel_listings(G.bronze_hotels(spark, data_dir)))


def hotel_price_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_price_errors(G.bronze_hotels(spark, data_dir))


def hotel_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_price_quantiles(G.stg_hotels(G.bronze_hotels(spark, data_dir)))
