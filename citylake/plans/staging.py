"""Staging models: cleaned, typed, one row per business key.

Each model is a DataFrame -> DataFrame function over a silver or bronze table; the
``*_job`` entry points build the input from the raw tables and materialize the model in
``silver_layer``. Ties are always broken by the surrogate id, so every model is
deterministic. Keep-latest steps are ``row_number() = 1`` filters (partial top-1 before
the shuffle); per-city averages are grouped aggregates joined back, not unbounded windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.config import RunClock
from citylake.functions import (
    clean_list_text,
    default_text,
    first_segment,
    midnight,
    parse_price,
    trim_spaces,
    weighted_score,
)
from citylake.operators import keep_first, number_rows
from citylake.plans import bronze as B
from citylake.plans import silver as S
from citylake.sinks import materialize
from citylake.sources import read_table


# Order-key columns that stand in for an id left un-numbered (see silver._numbered).
_ORDER_KEYS = ("_run", "bronze_id", "idx", "source_file", "line_no")


def _carry(df: DataFrame) -> list[str]:
    return [c for c in _ORDER_KEYS if c in df.columns]


def _by_id(df: DataFrame, id_col: str, ascending: bool = False) -> list:
    """Order by the id, then by the order key that an un-numbered id stands for."""
    cols = [id_col] + _carry(df)
    return [F.col(c).asc() if ascending else F.col(c).desc() for c in cols]


def stg_daily_weather(silver_daily: DataFrame) -> DataFrame:
    """One row per (trimmed city, date): latest ingestion, ties by greatest id."""
    df = silver_daily.select(
        F.col("id").alias("daily_id"),
        trim_spaces(F.col("city")).alias("city"),
        F.col("date").alias("daily_date"),
        F.col("temp_max").alias("max_temp"),
        F.col("temp_min").alias("min_temp"),
        F.col("wind_speed_max").alias("max_wind_speed"),
        "ingested_at", *_carry(silver_daily),
    )
    return keep_first(df, ["city", "daily_date"], [F.col("ingested_at").desc_nulls_last(), *_by_id(df, "daily_id")])


def stg_hourly_weather(silver_hourly: DataFrame) -> DataFrame:
    """One row per (trimmed city, hour): latest ingestion, ties by greatest id."""
    df = silver_hourly.select(
        F.col("id").alias("hourly_weather_id"),
        trim_spaces(F.col("city")).alias("city"),
        "date", "temp",
        F.col("humidity").cast("double").alias("humidity"),
        "rain", "showers", "snowfall", "ingested_at", *_carry(silver_hourly),
    )
    return keep_first(df, ["city", "date"], [F.col("ingested_at").desc_nulls_last(), *_by_id(df, "hourly_weather_id")])


def stg_current_weather(current_history: DataFrame) -> DataFrame:
    """Latest observation per trimmed city with the city's mean temperature and wind speed
    over its whole history (computed before the dedupe)."""
    hist = current_history.select(
        F.col("id").alias("current_weather_id"),
        trim_spaces(F.col("city")).alias("city"),
        F.col("date").alias("observed_at"),
        "temperature", "is_day", "rain", "snowfall", "showers", "wind_speed", "humidity",
        midnight(F.col("ingested_at")).alias("ingested_at"), *_carry(current_history),
    )
    means = hist.groupBy("city").agg(
        F.avg("temperature").alias("avg_temperature"), F.avg("wind_speed").alias("avg_wind_speed")
    )
    latest = keep_first(hist, ["city"], [F.col("ingested_at").desc_nulls_last(), *_by_id(hist, "current_weather_id")])
    return latest.join(means, latest["city"].eqNullSafe(means["city"])).drop(means["city"]).select(
        "current_weather_id", "city", "observed_at", "temperature", "is_day", "rain", "snowfall", "showers",
        "wind_speed", "humidity", "ingested_at", "avg_temperature", "avg_wind_speed", *_carry(hist),
    )


def stg_landmarks(silver_landmarks: DataFrame) -> DataFrame:
    """Upper-cased trimmed city, trimmed name; latest per (city, name); then ranked within
    (city, category or '') by landmark id."""
    df = silver_landmarks.select(
        F.col("id").alias("landmark_id"),
        trim_spaces(F.col("landmark_name")).alias("landmark_name"),
        F.upper(trim_spaces(F.col("city"))).alias("city"),
        "category", "address", "latitude", "longitude", "ingested_at", *_carry(silver_landmarks),
    )
    latest = keep_first(df, ["city", "landmark_name"], [F.col("ingested_at").desc_nulls_last(), *_by_id(df, "landmark_id")])
    w = Window.partitionBy("city", F.coalesce(F.col("category"), F.lit(""))).orderBy(
        *_by_id(latest, "landmark_id", ascending=True))
    return latest.withColumn("rank_in_category", F.row_number().over(w))


def stg_restaurants(bronze_restaurants: DataFrame) -> DataFrame:
    """Trimmed text; one row per (source id, city), the last snapshot row winning."""
    df = bronze_restaurants.select(
        F.col("id").alias("restaurant_row_id"),
        F.col("resturantid").alias("restaurant_source_id"),
        *[trim_spaces(F.col(c)).alias(c) for c in ("restaurant_name", "category", "city", "area")],
        "longitude", "latitude", "ingested_at", *_carry(bronze_restaurants),
    )
    return keep_first(df, ["restaurant_source_id", "city"],
                      [F.col("ingested_at").desc_nulls_last(), *_by_id(df, "restaurant_row_id")])


def hotel_listings(bronze_hotels: DataFrame) -> DataFrame:
    """Every hotel listing cleaned, priced and scored, before the ranking and dedupe."""
    final_price = parse_price(F.col("rate_per_night_lowest"))
    base_price = parse_price(F.col("rate_per_night_before_taxes_and_fees"))
    return bronze_hotels.select(
        F.col("id").alias("hotel_id"),
        trim_spaces(F.col("type")).alias("type"),
        trim_spaces(F.col("name")).alias("hotel_name"),
        default_text(F.col("link")).alias("link_for_the_hotel"),
        "latitude", "longitude",
        default_text(F.col("check_in_time")).alias("check_in_time"),
        default_text(F.col("check_out_time")).alias("check_out_time"),
        weighted_score(F.col("reviews"), F.col("overall_rating")).alias("weighted_score"),
        clean_list_text(F.col("amenities")).alias("amenities"),
        clean_list_text(F.col("excluded_amenities")).alias("excluded_amenities"),
        first_segment(F.col("nearby_places")).alias("nearby_places"),
        final_price.alias("final_price"),
        base_price.alias("base_price"),
        "ingested_at",
        (final_price - base_price).alias("total_taxes"),
    )


def stg_hotels(bronze_hotels: DataFrame) -> DataFrame:
    """Rank every listing by weighted score (desc), hotel id (asc), then keep one listing per
    (lower name, latitude, longitude): the greatest hotel id. Ranks keep their gaps."""
    ranked = number_rows(
        hotel_listings(bronze_hotels),
        [F.col("weighted_score").desc(), F.col("hotel_id").asc()],
        "recommended_rank",
    )
    return keep_first(
        ranked, [F.lower(F.col("hotel_name")), "latitude", "longitude"],
        [F.col("ingested_at").desc_nulls_last(), F.col("hotel_id").desc()],
    )


# ---------------------------------------------------------------- jobs

def _weather(spark, data_dir):
    return read_table(spark, data_dir, "weather_raw")


def stg_daily_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the full daily forecast history into silver_layer.stg_daily_weather_data."""
    model = stg_daily_weather(S.daily_history(_weather(spark, data_dir)))
    return materialize(model, "silver_layer", "stg_daily_weather_data")


def stg_hourly_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the full hourly forecast history into silver_layer.stg_hourly_weather_data."""
    model = stg_hourly_weather(S.hourly_history(_weather(spark, data_dir)))
    return materialize(model, "silver_layer", "stg_hourly_weather_data")


def stg_current_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage current conditions into silver_layer.stg_current_weather_data."""
    model = stg_current_weather(S.current_history(_weather(spark, data_dir)))
    return materialize(model, "silver_layer", "stg_current_weather_data")


def stg_landmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landmarks into silver_layer.stg_famous_landmark_data."""
    model = stg_landmarks(S.landmark_history(read_table(spark, data_dir, "landmark_raw")))
    return materialize(model, "silver_layer", "stg_famous_landmark_data")


def bronze_restaurants(spark: SparkSession, data_dir: str, numbered: bool = True) -> DataFrame:
    return B.load_restaurants(read_table(spark, data_dir, "restaurant_csv"), RunClock.from_session(spark).now,
                              numbered=numbered)


def bronze_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.load_hotels(read_table(spark, data_dir, "hotel_csv"), RunClock.from_session(spark).now)


def stg_restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage restaurants into silver_layer.stg_restaurant_data."""
    return materialize(stg_restaurants(bronze_restaurants(spark, data_dir)), "silver_layer", "stg_restaurant_data")


def stg_hotels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage hotels into silver_layer.stg_hotel_data and report price texts that are not numbers."""
    hotels = bronze_hotels(spark, data_dir)
    model = materialize(stg_hotels(hotels), "silver_layer", "stg_hotel_data")
    from citylake.plans.reports import hotel_price_errors
    materialize(hotel_price_errors(hotels), "silver_layer", "stg_hotel_price_errors")
    return model
