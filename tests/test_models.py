"""Staging models, the mart and the quality checks on hand-computed cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citylake.plans import marts as M
from citylake.plans import quality as Q
from citylake.plans import staging as G

T = dt.datetime
D = dt.date
NOW = T(2026, 3, 5, 12)

HOTEL_COLS = ("id long, type string, name string, link string, latitude double, longitude double, "
              "check_in_time string, check_out_time string, overall_rating double, reviews string, "
              "location_rating double, amenities string, excluded_amenities string, essential_info string, "
              "nearby_places string, ratings_breakdown string, reviews_breakdown string, "
              "rate_per_night_lowest string, rate_per_night_before_taxes_and_fees string, "
              "total_rate_lowest string, total_rate_before_taxes_and_fees string, ingested_at timestamp_ntz")


def _hotel(i, name, reviews, rating, lowest, before):
    return (i, "hotel", name, None, 30.0, 31.0, None, None, rating, reviews, None, "Pool, Wi-Fi", None, None,
            "Museum : 5 min: taxi", None, None, lowest, before, None, None, NOW)


def test_hotels_scored_ranked_then_deduplicated(spark):
    bronze = spark.createDataFrame([
        _hotel(1, "Nile View", "200", 4.5, "$120", "$100"),
        _hotel(2, "NILE VIEW", "100.0", 4.0, "EGP 1,250.50", None),
        _hotel(3, "Oasis", None, 5.0, None, "$80"),
        _hotel(4, "Dune", "10", 0.0, "$50", "$50"),
    ], HOTEL_COLS)
    out = {r.hotel_id: r for r in G.stg_hotels(bronze).collect()}
    assert sorted(out) == [2, 3, 4]
    assert (out[2].weighted_score, out[2].total_taxes, out[2].recommended_rank) == (400.0, 1250.5, 2)
    assert (out[3].weighted_score, out[3].total_taxes, out[3].recommended_rank) == (0.0, -80.0, 3)
    assert (out[4].weighted_score, out[4].total_taxes, out[4].recommended_rank) == (0.0, 0.0, 4)
    assert (out[2].amenities, out[2].nearby_places, out[2].link_for_the_hotel) == ("Pool- Wi-Fi", "Museum", "unknown")


def test_current_averages_cover_whole_history(spark):
    hist = spark.createDataFrame([
        (1, "A", T(2026, 3, 3, 2), 10.0, 5.0, D(2026, 3, 3)),
        (2, "A", T(2026, 3, 4, 2), None, 7.0, D(2026, 3, 4)),
        (3, "A", T(2026, 3, 5, 2), 20.0, None, D(2026, 3, 5)),
    ], "id long, city string, date timestamp_ntz, temperature double, wind_speed double, ingested_at date")
    for c in ["is_day", "rain", "snowfall", "showers"]:
        hist = hist.withColumn(c, F.lit(None).cast("boolean"))
    hist = hist.withColumn("humidity", F.lit(50.0))
    out = G.stg_current_weather(hist).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.temperature, r.avg_temperature, r.avg_wind_speed, r.ingested_at) == (20.0, 15.0, 6.0, T(2026, 3, 5))


def test_landmarks_deduplicated_before_ranking(spark):
    silver = spark.createDataFrame([
        (1, "Giza", "Sphinx", None, T(2026, 3, 3)),
        (2, "Giza", "Tomb", "", T(2026, 3, 4)),
        (3, "Giza ", " Sphinx", None, T(2026, 3, 5)),
    ], "id long, city string, landmark_name string, category string, ingested_at timestamp_ntz")
    silver = silver.select("*", F.lit(None).cast("string").alias("address"), F.lit(1.0).alias("latitude"),
                           F.lit(2.0).alias("longitude"))
    out = {r.landmark_name: (r.city, r.landmark_id, r.rank_in_category) for r in G.stg_landmarks(silver).collect()}
    assert out == {"Tomb": ("GIZA", 2, 1), "Sphinx": ("GIZA", 3, 2)}


def test_profile_keeps_spellings_apart(spark):
    daily = spark.createDataFrame([
        (1, "Cairo", D(2026, 3, 5), 20.0, 10.0, 5.0, T(2026, 3, 5)),
        (2, "Cairo", D(2026, 3, 11), 25.0, 12.0, 6.0, T(2026, 3, 5)),
    ], "daily_id long, city string, daily_date date, max_temp double, min_temp double, max_wind_speed double, "
       "ingested_at timestamp_ntz")
    current = spark.createDataFrame([("Aswan", 30.0, 20.0)], "city string, temperature double, humidity double")
    landmarks = spark.createDataFrame([("CAIRO", "a"), ("CAIRO", "b")], "city string, landmark_name string")
    restaurants = spark.createDataFrame([("Cairo",), ("  ",), (None,)], "city string")
    out = {r.city: r for r in M.city_profile(daily, current, landmarks, restaurants, NOW).collect()}
    assert sorted(out) == ["CAIRO", "Cairo"]
    c = out["Cairo"]
    assert (c.daily_date, c.daily_max_temp_c, c.landmark_count, c.restaurant_count, c.current_temp_c) == (
        D(2026, 3, 11), 25.0, 0, 1, None)
    u = out["CAIRO"]
    assert (u.daily_date, u.landmark_count, u.restaurant_count, u.profile_built_at) == (None, 2, 0, NOW)


def test_quality_checks_find_planted_violations(spark):
    def frame(cols, rows):
        return spark.createDataFrame(rows, cols)

    ts = T(2026, 3, 5)
    models = {
        "hotels": frame("hotel_id long, hotel_name string, latitude double, longitude double, ingested_at timestamp_ntz",
                        [(1, "Nile", 1.0, 2.0, ts), (2, " nile", 1.0, 2.0, ts), (3, None, None, 2.0, ts)]),
        "landmarks": frame("landmark_id long, city string, landmark_name string, ingested_at timestamp_ntz",
                           [(1, "A", "x", ts), (2, "A", "x ", ts)]),
        "current": frame("city string, ingested_at timestamp_ntz", [("A", ts), ("A", ts), (None, ts)]),
        "daily": frame("city string, daily_date date, ingested_at timestamp_ntz", [("A", D(2026, 3, 5), ts)]),
        "hourly": frame("city string, date timestamp_ntz, ingested_at timestamp_ntz",
                        [(None, None, ts), (None, None, ts)]),
        "restaurants": frame("restaurant_source_id long, city string, restaurant_name string, ingested_at timestamp_ntz",
                             [(1, "A", "r", None)]),
        "profile": frame("city string", [("A",)]),
    }
    got = {r.check_name: r.failures for r in Q.run_checks(models).collect()}
    assert len(got) == 29 and set(got) == set(Q.check_names())
    failing = {k: v for k, v in got.items() if v}
    assert failing == {
        "not_null_hotels_hotel_name": 1, "not_null_hotels_latitude": 1, "not_null_current_city": 1,
        "not_null_hourly_city": 2, "not_null_hourly_date": 2, "not_null_restaurants_ingested_at": 1,
        "unique_current_city": 2, "grain_hourly": 1, "grain_hotels": 1, "grain_landmarks": 1,
    }
    assert Q.violations(models, "grain_hotels").count() == 2
    assert Q.violations(models, "unique_current_city").count() == 2
