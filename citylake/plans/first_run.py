"""Set up an empty lake and run the whole cycle once, from the API requests to the mart.

Nothing is emptied: tables that exist stay, and only locations without a stored payload of
the day are requested, so the same call also completes a first run that was stopped or
whose requests failed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.config import RunClock, fresh_dir, lake_dir
from citylake.operators import number_rows
from citylake.plans import bronze as B
from citylake.plans import publish as P
from citylake.plans import refresh as R
from citylake.plans import silver as S
from citylake.plans.silver_tables import SilverTable
from citylake.sinks import VersionedTable
from citylake.sources import input_version, read_table
from citylake.sources.fetch import forecast_request, poi_request, replay

# Sends one request per location row; returns city, latitude, longitude, status and body.
Fetcher = Callable[[DataFrame], DataFrame]


def fetch_due(spark: SparkSession, locations: DataFrame, fetcher: Fetcher, api: str, now: dt.datetime,
              path: str, answers_dir: str) -> DataFrame:
    """Request the due locations and append each answer with status 200 to the table at ``path``.

    All answers go to the new folder ``answers_dir`` first, so that no request is sent twice and
    failed ones can be looked up there. Returns the whole payload table.
    """
    stored = B.appended_rows(spark, path)
    fetcher(B.due_locations(locations, stored, now.date())).write.parquet(answers_dir)
    good = spark.read.parquet(answers_dir).where("status = 200").select(
        "city", "latitude", "longitude", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("ingested_at"),
        F.lit(api).alias("source"), F.col("body").alias("raw_data"))
    first_id = int(stored.agg(F.max("id")).first()[0] or 0) + 1
    B.append_payloads(number_rows(good, [F.col("city")], "id", start=first_id).select(
        *schemas.BRONZE_PAYLOAD.fieldNames()), path)
    return B.appended_rows(spark, path).drop("ingest_date")


def create_landing_tables(spark: SparkSession, root: str) -> dict[str, SilverTable | VersionedTable]:
    """The eight landing tables under ``root``: those that are absent are created empty, none is emptied.

    Returns the four silver tables and the two snapshots; the payload tables are plain folders.
    """
    for name in ("weather_raw", "landmark_raw"):
        B.appended_rows(spark, f"{root}/{name}")
    tables = {f"silver_{kind}": SilverTable(spark, f"{root}/silver_{kind}", kind) for kind in R.BACKFILLS}
    for name, layout, load in (("restaurant_data", schemas.RESTAURANT_CSV, B.load_restaurants),
                               ("hotel_data", schemas.HOTEL_CSV, B.load_hotels)):
        tables[name] = VersionedTable(spark, f"{root}/{name}")
        if tables[name].latest() is None:
            tables[name].commit(load(spark.createDataFrame([], layout), dt.datetime.min), "created")
    return tables


def first_run(spark: SparkSession, locations: DataFrame, forecasts: Fetcher, pois: Fetcher,
              restaurant_csv: DataFrame, hotel_csv: DataFrame, now: dt.datetime, root: str) -> DataFrame:
    """Fetch, load, flatten, publish, stage and profile under ``root``; returns the city profile."""
    run = f"{now.isoformat()}-{uuid.uuid4().hex[:8]}"

    tables = create_landing_tables(spark, root)
    weather = fetch_due(spark, locations, forecasts, schemas.WEATHER_SOURCE, now, f"{root}/weather_raw",
                        fresh_dir(spark, "forecast_answers"))
    landmarks = fetch_due(spark, locations, pois, schemas.POI_SOURCE, now, f"{root}/landmark_raw",
                          fresh_dir(spark, "poi_answers"))
    snapshots = {}
    for name, rows in (("restaurant_data", B.load_restaurants(restaurant_csv, now)),
                       ("hotel_data", B.load_hotels(hotel_csv, now))):
        tables[name].commit(rows, run)
        snapshots[name] = tables[name].read()
    silver = {}
    for kind in R.BACKFILLS:
        target, payloads = tables[f"silver_{kind}"], landmarks if kind == "landmarks" else weather
        target.quarantine(payloads, now)
        target.apply(payloads, S.Runs.single(now), run)
        silver[kind] = target.read()
    P.publish(spark, {"bronze_hotels": snapshots["hotel_data"], "bronze_restaurants": snapshots["restaurant_data"],
                      **{f"silver_{kind}": rows for kind, rows in silver.items()}})
    models = R.build_models(spark, f"{root}/models", run, silver, snapshots["restaurant_data"],
                            snapshots["hotel_data"], now)
    return models["profile"]


def first_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city profile after the first cycle of a new lake, its requests answered from recorded responses."""
    recorded = read_table(spark, data_dir, "recorded_responses")
    inputs = ["locations", "recorded_responses", "restaurant_csv", "hotel_csv"]
    return first_run(
        spark, read_table(spark, data_dir, "locations"),
        lambda due: replay(due, schemas.WEATHER_SOURCE, forecast_request, recorded),
        lambda due: replay(due, schemas.POI_SOURCE, poi_request("replayed"), recorded),
        read_table(spark, data_dir, "restaurant_csv"), read_table(spark, data_dir, "hotel_csv"),
        RunClock.from_session(spark).now,
        f"{lake_dir(spark)}/first_run/{input_version(spark, data_dir, inputs)}")
