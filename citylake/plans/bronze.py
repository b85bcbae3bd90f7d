"""Bronze jobs: snapshot loads of the two CSVs and the once-a-day payload ingest.

Snapshot loads type the text fields (NA tokens become NULL), number rows in file order and
replace the previous snapshot in full. The ingest keeps, per due city, the first successful
response of the run day from the fetch log and appends it to the bronze payload table,
partitioned by ingest date; a city that already has a bronze row today is skipped, so a
second run on the same day appends nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake import schemas
from citylake.config import RunClock, fresh_dir, lake_dir
from citylake.functions import digits_to_long, na_to_null, plain_decimal
from citylake.operators import keep_first, number_records, number_rows
from citylake.sinks import VersionedTable, create_if_absent
from citylake.sources import folder_lake, read_table, stored_columns


def _now_lit(now: dt.datetime):
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def validate_snapshot(found: T.StructType, schema: T.StructType) -> None:
    """Refuse a snapshot whose columns or their types differ from the expected text layout."""
    types, expected = ({f.name: f.dataType for f in s.fields} for s in (found, schema))
    missing, unknown = sorted(expected.keys() - types.keys()), sorted(types.keys() - expected.keys())
    retyped = sorted(c for c in types.keys() & expected.keys() if types[c] != expected[c])
    if missing or unknown or retyped:
        raise ValueError(f"snapshot layout mismatch: {missing=} {unknown=} {retyped=}")


def overlong_text(csv: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Fields with more characters than their warehouse column takes: source_file, line_no, field, length, limit."""
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.length(c).alias("length"), F.lit(n).alias("limit"))
                       for c, n in limits.items()))
    return csv.select("source_file", "line_no", F.inline(F.filter(fields, lambda f: f["length"] > f["limit"])))


# ---------------------------------------------------------------- restaurants

def load_restaurants(csv: DataFrame, now: dt.datetime, numbered: bool = True) -> DataFrame:
    """Typed restaurant snapshot: id in (source_file, line_no) order, NA tokens as NULL.

    With ``numbered=False`` the id is NULL and (source_file, line_no) stay as the order key.
    """
    validate_snapshot(csv.schema, schemas.RESTAURANT_CSV)
    typed = csv.select(
        "source_file", "line_no",
        digits_to_long(na_to_null(F.col("restaurant_id"))).alias("resturantid"),
        *[na_to_null(F.col(c)).alias(c) for c in ("restaurant_name", "category", "city", "area")],
        plain_decimal(na_to_null(F.col("longitude"))).alias("longitude"),
        plain_decimal(na_to_null(F.col("latitude"))).alias("latitude"),
        _now_lit(now).alias("ingested_at"),
    )
    cols = ["id", "resturantid", "restaurant_name", "category", "city", "area", "longitude", "latitude",
            "ingested_at"]
    if not numbered:
        return typed.withColumn("id", F.lit(None).cast("long")).select(*cols, "source_file", "line_no")
    return number_records(typed, "source_file", "line_no", "id").select(*cols)


def restaurant_conversion_report(csv: DataFrame) -> DataFrame:
    """Snapshot rows whose id or coordinates were present but did not convert."""
    text = {"restaurant_id": digits_to_long, "longitude": plain_decimal, "latitude": plain_decimal}
    both = csv.select(
        "source_file", "line_no", *[na_to_null(F.col(c)).alias(f"{c}_text") for c in text],
        *[convert(na_to_null(F.col(c))).alias("resturantid" if c == "restaurant_id" else c) for c, convert in text.items()])
    bad = (
        (F.col("restaurant_id_text").isNotNull() & F.col("resturantid").isNull())
        | (F.col("longitude_text").isNotNull() & F.col("longitude").isNull())
        | (F.col("latitude_text").isNotNull() & F.col("latitude").isNull())
    )
    return both.where(bad)


# ---------------------------------------------------------------- hotels

def load_hotels(csv: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed hotel snapshot: four numeric fields parsed, all other text kept as given."""
    validate_snapshot(csv.schema, schemas.HOTEL_CSV)
    cols = []
    for _, c in schemas.HOTEL_HEADERS:
        v = na_to_null(F.col(c))
        cols.append((plain_decimal(v) if c in schemas.HOTEL_NUMERIC else v).alias(c))
    typed = csv.select("source_file", "line_no", *cols, _now_lit(now).alias("ingested_at"))
    numbered = number_records(typed, "source_file", "line_no", "id")
    return numbered.select("id", *[c for _, c in schemas.HOTEL_HEADERS], "ingested_at")


def _replace_snapshot(spark: SparkSession, data_dir: str, source: str, layout: T.StructType, load,
                      name: str, limits: dict[str, int]) -> VersionedTable:
    """Load one snapshot in place of the last; one whose files have another layout leaves the last as it is."""
    now = RunClock.from_session(spark).now
    validate_snapshot(stored_columns(spark, data_dir, source), layout)
    csv, label = read_table(spark, data_dir, source), f"snapshot@{now.isoformat()}"
    table = VersionedTable(spark, f"{lake_dir(spark)}/bronze/{name}")
    VersionedTable(spark, table.path + "_overlong").commit(overlong_text(csv, limits), label)
    table.commit(load(csv, now), label)
    return table


def load_restaurants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the bronze restaurant snapshot with the typed CSV rows; report unconverted and over-long fields."""
    table = _replace_snapshot(spark, data_dir, "restaurant_csv", schemas.RESTAURANT_CSV, load_restaurants,
                              "restaurant_data", schemas.RESTAURANT_TEXT_LIMITS)
    VersionedTable(spark, table.path + "_unconverted").commit(
        restaurant_conversion_report(read_table(spark, data_dir, "restaurant_csv")), table.latest()[1])
    return table.read()


def load_hotels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the bronze hotel snapshot with the typed CSV rows; report over-long fields."""
    return _replace_snapshot(spark, data_dir, "hotel_csv", schemas.HOTEL_CSV, load_hotels, "hotel_data",
                             schemas.HOTEL_TEXT_LIMITS).read()


# ---------------------------------------------------------------- payload ingest

def due_locations(locations: DataFrame, bronze: DataFrame, today: dt.date) -> DataFrame:
    """Locations without a bronze row today (exact city match)."""
    today_rows = bronze.where(F.to_date("ingested_at") == F.lit(today)).select("city")
    return locations.join(today_rows, "city", "left_anti")


def first_success_today(responses: DataFrame, api: str, now: dt.datetime) -> DataFrame:
    """Per city, the earliest status-200 response of today up to ``now`` (ties: smallest attempt)."""
    today = responses.where(
        (F.col("api") == api) & (F.col("status") == 200)
        & (F.to_date("requested_at") == F.lit(now.date())) & (F.col("requested_at") <= _now_lit(now))
    )
    return keep_first(today, ["city"], [F.col("requested_at").asc(), F.col("attempt_id").asc()])


def ingest_rows(locations: DataFrame, bronze: DataFrame, responses: DataFrame, api: str,
                now: dt.datetime, first_id: int) -> DataFrame:
    """New bronze rows: one per due city with a successful response today, ids from ``first_id``."""
    due = due_locations(locations, bronze, now.date())
    first = first_success_today(responses, api, now).select("city", "attempt_id", "requested_at", "body")
    joined = due.join(first, "city")
    numbered = number_rows(joined, [F.col("requested_at"), F.col("attempt_id")], "id", start=first_id)
    return numbered.select(
        "id", "city", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.col("requested_at").alias("ingested_at"), F.lit(api).alias("source"), F.col("body").alias("raw_data"),
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Fetch attempts that did not succeed (status other than 200), each attempt once."""
    return (
        responses.where(F.col("status") != 200)
        .select("attempt_id", "api", "city", "requested_at", "status")
        .dropDuplicates(["attempt_id"])
    )


BRONZE_STORED = T.StructType(schemas.BRONZE_PAYLOAD.fields + [T.StructField("ingest_date", T.DateType())])


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """The payload rows appended under ``path``; an absent table is created empty."""
    create_if_absent(spark, BRONZE_STORED, path, "ingest_date")
    return spark.read.schema(BRONZE_STORED).parquet(path)


def append_payloads(rows: DataFrame, path: str) -> None:
    """Append payload rows to the table at ``path``, partitioned by ingest date."""
    rows.withColumn("ingest_date", F.to_date("ingested_at")).write.mode("append").partitionBy(
        "ingest_date").parquet(path)


def ingest(spark: SparkSession, locations: DataFrame, bronze: DataFrame, responses: DataFrame, api: str,
           now: dt.datetime, appended_dir: str, failed_dir: str) -> DataFrame:
    """Append today's new rows to the table at ``appended_dir`` and return all that it holds of today.

    A city is due when neither ``bronze`` nor the appended rows have it today, so a second run
    on the same day appends nothing and returns the same rows. Today's answers other than 200
    are written to the new folder ``failed_dir``.
    """
    appended = appended_rows(spark, appended_dir)
    known = bronze.select("id", "city", "ingested_at").unionByName(appended.select("id", "city", "ingested_at"))
    first_id = int(known.agg(F.max("id")).first()[0] or 0) + 1
    append_payloads(ingest_rows(locations, known, responses, api, now, first_id), appended_dir)
    failed_responses(responses.where((F.col("api") == api) & (F.to_date("requested_at") == F.lit(now.date())))
                     ).write.parquet(failed_dir)
    return appended_rows(spark, appended_dir).where(F.col("ingest_date") == F.lit(now.date())).drop("ingest_date")


def _ingest_job(spark: SparkSession, data_dir: str, table: str, api: str) -> DataFrame:
    clock = RunClock.from_session(spark)
    return ingest(
        spark,
        read_table(spark, data_dir, "locations"),
        read_table(spark, data_dir, table),
        read_table(spark, data_dir, "api_responses"),
        api,
        clock.now,
        f"{folder_lake(spark, data_dir)}/{table}",
        fresh_dir(spark, f"failed_fetches_{table}"),
    )


def ingest_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append today's first successful forecast per location not yet ingested today."""
    return _ingest_job(spark, data_dir, "weather_raw", schemas.WEATHER_SOURCE)


def ingest_landmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append today's first successful POI search per location not yet ingested today."""
    return _ingest_job(spark, data_dir, "landmark_raw", schemas.POI_SOURCE)
