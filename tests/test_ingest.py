"""The once-a-day ingest and a new lake's first cycle, on made-up responses."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from citylake import schemas
from citylake.plans.bronze import ingest
from citylake.plans.first_run import first_run
from payload_builders import BRONZE, bronze_row, forecast, pois

T = dt.datetime
NOW = T(2026, 3, 5, 12)


def test_second_ingest_of_the_day_appends_nothing(spark):
    locations = spark.createDataFrame([(c, 1.0, 2.0) for c in "ABCD"], schemas.LOCATIONS)
    bronze = spark.createDataFrame([bronze_row(7, "A", T(2026, 3, 5, 1), "{}"), bronze_row(9, "B", T(2026, 3, 4), "{}")],
                                   BRONZE)
    at = [T(2026, 3, 5, hour) for hour in range(14)]
    log = [(n, "open-meteo", city, 1.0, 2.0, when, status, f"body {n}") for n, city, when, status in [
        (1, "A", at[2], 200), (2, "B", at[3], 500), (3, "B", at[5], 200), (4, "B", at[6], 200), (5, "C", at[4], 200),
        (5, "C", at[4], 200), (6, "D", at[13], 200), (7, "D", at[4], 404)]]
    responses = spark.createDataFrame(log, schemas.API_RESPONSES)
    base = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    for attempt in ("first", "second"):
        rows = ingest(spark, locations, bronze, responses, "open-meteo", NOW, f"{base}/rows", f"{base}/failed-{attempt}")
        assert sorted((r.id, r.city, r.raw_data) for r in rows.collect()) == [(10, "C", "body 5"), (11, "B", "body 3")]
        assert spark.read.parquet(f"{base}/rows").count() == 2
        failed = spark.read.parquet(f"{base}/failed-{attempt}").collect()
        assert sorted(r.attempt_id for r in failed) == [2, 7]


def test_new_log_rows_append_only_cities_without_a_row_today(spark):
    locations = spark.createDataFrame([(c, 1.0, 2.0) for c in "AB"], schemas.LOCATIONS)
    log = [(1, "open-meteo", "A", 1.0, 2.0, T(2026, 3, 5, 3), 200, "first"), (2, "open-meteo", "A", 1.0, 2.0, T(2026, 3, 5, 2), 200, "logged later"),
           (3, "open-meteo", "B", 1.0, 2.0, T(2026, 3, 5, 4), 200, "new city")]
    base = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    for count, stored in ((1, {"first"}), (2, {"first"}), (3, {"first", "new city"})):
        rows = ingest(spark, locations, spark.createDataFrame([], BRONZE), spark.createDataFrame(log[:count], schemas.API_RESPONSES),
                      "open-meteo", NOW, f"{base}/rows", f"{base}/failed-{count}")
        assert {r.raw_data for r in rows.collect()} == stored and rows.count() == len(stored)


def test_first_cycle_requests_only_what_is_missing(spark):
    locations = spark.createDataFrame([("A", 1.0, 2.0), ("B", 3.0, 4.0)], schemas.LOCATIONS)
    asked = []

    def answers(body, broken):
        def fetcher(due):
            asked.append(sorted(r.city for r in due.collect()))
            status = F.when(F.col("city").isin(broken), 503).otherwise(200)
            return due.select("city", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                              status.alias("status"), F.lit(body).alias("body"))
        return fetcher

    weather, places = forecast(dt.date(2026, 3, 5), [20.0, 21.0]), pois(["Museum", "Tower"])
    restaurants = spark.createDataFrame([("r.csv", 1, "1", "Cafe", "x", "A", "y", "2.0", "1.0")], schemas.RESTAURANT_CSV)
    hotels = spark.createDataFrame([], schemas.HOTEL_CSV)
    root = tempfile.mkdtemp(prefix="first-run-", dir="/tmp")

    def cycle(broken):
        profile = first_run(spark, locations, answers(weather, broken), answers(places, []), restaurants, hotels, NOW, root)
        return sorted((r.city, r.daily_max_temp_c, r.landmark_count, r.restaurant_count) for r in profile.collect())

    assert cycle(["B"]) == [("A", 21.0, 2, 1), ("B", None, 2, 0)]
    assert cycle([]) == [("A", 21.0, 2, 1), ("B", 21.0, 2, 0)]
    assert asked == [["A", "B"], ["A", "B"], ["B"], []]
