"""HTTP fetches of the two APIs, run on executors.

Locations are spread over ``partitions`` tasks (which bounds concurrent requests) and each
task sends one request per location through a ``transport`` callable, so tests and offline
runs inject their own. Only status and body are returned: the request URL and parameters,
which carry the API key, are never stored, and errors are reported by exception class only.
Each action on the result sends the requests again, so write it once before using it.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.sources.tables import read_table

RESPONSES = ("api string, city string, latitude double, longitude double, requested_at timestamp_ntz, "
             "status int, body string")

Transport = Callable[[str, dict, float], tuple[int, str]]


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params``; (status, body text)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def forecast_request(lat: float, lon: float) -> tuple[str, dict]:
    """Seven-day forecast request for one location, times in Cairo local time."""
    return "https://api.open-meteo.com/v1/forecast", {
        "latitude": lat, "longitude": lon, "timezone": "Africa/Cairo",
        "daily": ",".join(schemas.FORECAST_REQUEST["daily"]),
        "hourly": ",".join(schemas.FORECAST_REQUEST["hourly"]),
        "current": ",".join(schemas.FORECAST_REQUEST["current"]),
    }


def poi_request(api_key: str) -> Callable[[float, float], tuple[str, dict]]:
    """Tourist-attraction search around one location (40 km radius, Arabic, one page)."""
    if not api_key:
        raise ValueError("the POI API needs a non-empty key")

    def build(lat: float, lon: float) -> tuple[str, dict]:
        return "https://api.tomtom.com/search/2/search/Tourist%20Attraction.json", {
            "key": api_key, "lat": lat, "lon": lon, "radius": 40000, "language": "ar", "view": "Unified",
        }
    return build


def fetch(locations: DataFrame, api: str, request: Callable[[float, float], tuple[str, dict]],
          transport: Transport = urllib_transport, partitions: int = 8, timeout: float = 60.0) -> DataFrame:
    """One request per location row (city, lat, lon); returns one response row per request."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for city, lat, lon in zip(pdf["city"], pdf["lat"], pdf["lon"]):
                url, params = request(float(lat), float(lon))
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = transport(url, params, timeout)
                    if body and params.get("key"):  # an API may echo the request
                        body = body.replace(params["key"], "***")
                except Exception as exc:  # a failed request is a row, not a failed task
                    status, body = -1, type(exc).__name__
                out.append((api, city, float(lat), float(lon), at, int(status), body))
            yield pd.DataFrame(out, columns=["api", "city", "latitude", "longitude", "requested_at", "status", "body"])

    return locations.select("city", "lat", "lon").repartition(partitions).mapInPandas(run, RESPONSES)


def replay(locations: DataFrame, api: str, request: Callable[[float, float], tuple[str, dict]],
           recorded: DataFrame) -> DataFrame:
    """The answers that :func:`fetch` would get, from a table of recorded ones.

    ``recorded`` holds one answer for each api, city, latitude, longitude and request parameters
    (``name=value`` in name order, joined by ``&``, without key and coordinates). Status is null where
    the request timed out or was never recorded.
    """
    _, params = request(0.0, 0.0)
    fixed = "&".join(f"{k}={params[k]}" for k in sorted(params) if k not in ("key", "lat", "lon", "latitude", "longitude"))
    answers = recorded.where((F.col("api") == api) & (F.col("params") == fixed)).select(
        "city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "status", "body")
    return locations.select("city", "lat", "lon").join(answers, ["city", "lat", "lon"], "left").select(
        F.lit(api).alias("api"), "city", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "status", "body")


def replay_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and body of a seven-day forecast request for every location, from recorded answers."""
    return replay(read_table(spark, data_dir, "locations"), schemas.WEATHER_SOURCE, forecast_request,
                  read_table(spark, data_dir, "recorded_responses"))


def replay_pois_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and body of a tourist-attraction search around every location, from recorded answers."""
    return replay(read_table(spark, data_dir, "locations"), schemas.POI_SOURCE, poi_request("replayed"),
                  read_table(spark, data_dir, "recorded_responses"))
