"""What lies around each hotel: its nearest landmark and its nearest restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators.nearest import nearest_in_rounds, on_globe
from citylake.plans import silver as S
from citylake.plans import staging as G
from citylake.sinks import materialize
from citylake.sources import read_table

# Kilometres searched around a hotel, one after the other; the last is the radius of the landmark search.
SEARCH_KM = (0.3, 2.0, 10.0, 40.0)


def hotel_surroundings(hotels: DataFrame, landmarks: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per staged hotel with a valid position, with names and distances of the nearest places.

    Places count across city borders, up to 40 km away; without any, the columns are null. Of places at
    one distance the smallest id wins.
    """
    placed = hotels.where(on_globe(F.col("latitude"), F.col("longitude"))).select(
        "hotel_id", "hotel_name", "latitude", "longitude")

    def nearest(places: DataFrame, key: str, name: str, km: str) -> DataFrame:
        named = places.select(F.struct(key, name).alias("city"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        return nearest_in_rounds(placed, ["hotel_id"], named, SEARCH_KM).select(
            "hotel_id", f"place.{key}", f"place.{name}", F.col("distance_km").alias(km))

    return placed.select("hotel_id", "hotel_name").join(
        nearest(landmarks, "landmark_id", "landmark_name", "landmark_km"), "hotel_id", "left").join(
        nearest(restaurants, "restaurant_row_id", "restaurant_name", "restaurant_km"), "hotel_id", "left")


def hotel_surroundings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold_layer.hotel_surroundings from the landmark history and the two snapshots."""
    around = hotel_surroundings(
        G.stg_hotels(G.bronze_hotels(spark, data_dir)),
        G.stg_landmarks(S.landmark_history(read_table(spark, data_dir, "landmark_raw"))),
        G.stg_restaurants(G.bronze_restaurants(spark, data_dir)))
    return materialize(around, "gold_layer", "hotel_surroundings")
