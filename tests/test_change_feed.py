"""Changes turn the state before the last run into the state after it, once and again; a traveller's week is whole."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from citylake.plans import silver as S
from citylake.plans.change_feed import apply_changes, publish_changes, read_copy
from citylake.plans.refresh import BACKFILLS
from citylake.plans.travel import destination_week
from citylake.schemas import PUBLISHED_NAMES
from test_silver import _random_bronze, _rows_without_id

D = dt.date
T = dt.datetime
FIRST = T(2026, 3, 1, 12)


def test_changes_bring_the_copy_up_to_date(spark, tmp_path):
    bronze = _random_bronze(spark, seed=4, days=6)
    for kind in ("hourly", "current", "landmarks"):
        payloads = bronze.where(f"source = '{'TomTom API' if kind == 'landmarks' else 'open-meteo'}'")
        states = [Counter(_rows_without_id(BACKFILLS[kind][0](payloads, S.Runs(FIRST, n)))) for n in (5, 6)]
        changes = publish_changes(kind, payloads, S.Runs(FIRST, 6), str(tmp_path))
        difference = sum(((states[1] - states[0]) + (states[0] - states[1])).values())
        assert sum(abs(r.after - r.before) for r in changes.collect()) == difference > 0
        copy = f"{tmp_path}/{PUBLISHED_NAMES[f'silver_{kind}']}"
        for _ in range(2):
            assert Counter(_rows_without_id(read_copy(spark, copy, kind).drop("day"))) == states[1], kind
            apply_changes(changes, copy, kind)


def test_destination_week_has_seven_days_for_every_city(spark):
    at = T(2026, 4, 1, 1)
    frame = spark.createDataFrame
    out = destination_week(
        frame([("cairo ", 30.0, 31.0), ("b", 1.0, 1.0)], "city string, lat double, lon double"),
        frame([("cairo", D(2026, 4, 2), 30.0, 20.0, 5.0, at), ("cairo", D(2026, 4, 8), 1.0, 1.0, 1.0, at)],
              "city string, daily_date date, max_temp double, min_temp double, max_wind_speed double, ingested_at timestamp_ntz"),
        frame([("cairo", D(2026, 4, 7), 3)], "city string, day date, rain_hours long"),
        frame([("CAIRO",), ("CAIRO",), ("B ",)], "city string"),
        frame([("cairo ", 4, 1, "Inn")], "city string, restaurants long, hotels long, best_hotel string"), D(2026, 4, 1)).collect()
    assert len(out) == 14 and {r.date for r in out} == {D(2026, 4, n) for n in range(1, 8)}
    rows = {(r.city, r.date.day): r for r in out}
    assert tuple(rows["cairo ", 2])[2:] == (30.0, 20.0, 5.0, at, None, 2, 4, 1, "Inn")
    assert (rows["cairo ", 7].rain_hours, rows["cairo ", 7].max_temp) == (3, None)
    assert tuple(rows["b", 1])[2:] == (None, None, None, None, None, 0, 0, 0, None)
