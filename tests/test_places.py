"""Restaurant spellings and hotels tied to forecast cities by name or position."""

from __future__ import annotations

import math
import random
from citylake.plans.surroundings import hotel_surroundings

LOCATIONS = "city string, lat double, lon double"


def _km(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    cosine = math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(math.radians(lon2 - lon1))
    return 6371.0 * math.acos(max(-1.0, min(1.0, cosine)))


def test_surroundings_equal_comparing_all_pairs(spark):
    rnd = random.Random(6)
    spot = lambda: (30 + rnd.choice((0, 0.001, 0.05, 0.3)) * rnd.uniform(-1, 1), 31 + rnd.choice((0, 0.01, 0.6)) * rnd.uniform(-1, 1))
    odd = [(None, 31.0), (30.0, 181.0), (-91.0, 31.0)]
    table = lambda n: [(i, f"n{i}" if i % 7 else None, *p) for i, p in enumerate([spot() for _ in range(n)] + odd)]
    hotels, landmarks, restaurants = table(80), table(30), table(50)
    hotels.append((99, "far", -40.0, 10.0))
    frame = lambda rows, key, name: spark.createDataFrame(rows, f"{key} long, {name} string, latitude double, longitude double")
    got = hotel_surroundings(frame(hotels, "hotel_id", "hotel_name"), frame(landmarks, "landmark_id", "landmark_name"),
                             frame(restaurants, "restaurant_row_id", "restaurant_name")).collect()

    def nearest(lat, lon, places):
        km, i, name = min((round(_km(lat, lon, a, b), 2), i, name) for i, name, a, b in places[:-3])
        return (i, name, km) if km <= 40 else (None, None, None)

    want = {h: (name, *nearest(lat, lon, landmarks), *nearest(lat, lon, restaurants))
            for h, name, lat, lon in hotels if h not in (80, 81, 82)}
    rounded = lambda km: None if km is None else round(km, 2)
    assert {r[0]: (r[1], r[2], r[3], rounded(r[4]), r[5], r[6], rounded(r[7])) for r in got} == want
