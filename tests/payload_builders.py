"""Builders of made-up forecast and POI payloads and bronze rows for tests."""

from __future__ import annotations

import datetime as dt
import json

BRONZE = "id long, city string, latitude double, longitude double, ingested_at timestamp_ntz, source string, raw_data string"


def forecast(first_day: dt.date, maxima, hours: int = 6, current_temp: float | None = 20.0,
             drop: tuple[str, str] | None = None, hourly_rain=None) -> str:
    """A forecast payload: daily from ``first_day`` with the given maxima, ``hours`` hourly items."""
    days = [(first_day + dt.timedelta(days=i)).isoformat() for i in range(len(maxima))]
    start = dt.datetime.combine(first_day, dt.time())
    times = [(start + dt.timedelta(hours=h)).isoformat(timespec="minutes") for h in range(hours)]
    doc = {
        "latitude": 30.0, "timezone": "Africa/Cairo",
        "current": {"time": times[0] if times else None, "interval": 900, "temperature_2m": current_temp,
                    "is_day": 1, "rain": 0.0, "snowfall": 0.0, "showers": 0.2, "weather_code": 3.0,
                    "wind_speed_10m": 10.0, "relative_humidity_2m": 55, "precipitation": 0.0},
        "hourly": {"time": times, "temperature_2m": [15.0 + h for h in range(hours)],
                   "relative_humidity_2m": [50.9] * hours,
                   "rain": hourly_rain if hourly_rain is not None else [0.0] * hours,
                   "showers": [0.0] * hours, "snowfall": [0.0] * hours, "visibility": [24140.9] * hours,
                   "wind_speed_10m": [5.0] * hours, "weather_code": [1] * hours},
        "daily": {"time": days, "weather_code": [2.7] * len(days), "temperature_2m_max": list(maxima),
                  "temperature_2m_min": [m - 10 if m is not None else None for m in maxima],
                  "wind_speed_10m_max": [20.0] * len(days), "sunset": days},
    }
    if drop:
        block, key = drop
        if key:
            del doc[block][key]
        else:
            del doc[block]
    return json.dumps(doc)


def pois(names, categories=None, scores=None) -> str:
    """A POI search payload with one result per name (None name: result without poi.name)."""
    results = []
    for i, n in enumerate(names):
        poi = {} if n is None else {"name": n}
        if categories is not None and categories[i] is not None:
            poi["categories"] = categories[i]
        r = {"type": "POI", "poi": poi, "address": {"freeformAddress": f"street {i}"},
             "position": {"lat": 30.0 + i, "lon": 31.0}, "dist": 100.0 * i}
        if scores is None or scores[i] is not None:
            r["score"] = (scores or [3.0 - 0.1 * k for k in range(len(names))])[i]
        results.append(r)
    return json.dumps({"summary": {"numResults": len(results)}, "results": results})


def bronze_row(id_, city, ts: dt.datetime, raw: str, source: str = "open-meteo"):
    return (id_, city, 30.0, 31.0, ts, source, raw)
