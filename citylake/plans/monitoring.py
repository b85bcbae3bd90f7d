"""Monitoring of the ingest: fetch outcomes, due and stale locations, gaps, repeats and
late arrivals in the bronze payload tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake import schemas
from citylake.config import RunClock, ensure_checkpoint_dir
from citylake.plans.bronze import due_locations, failed_responses
from citylake.sources import read_table

BRONZE_TABLES = {"weather_raw": schemas.WEATHER_SOURCE, "landmark_raw": schemas.POI_SOURCE}


def _ts(t: dt.datetime):
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def cities_due_for_fetch(locations: DataFrame, bronze: dict[str, DataFrame], today: dt.date) -> DataFrame:
    """(api, city) pairs with no bronze row today in that API's table."""
    out = None
    for table, api in BRONZE_TABLES.items():
        part = due_locations(locations, bronze[table], today).select(F.lit(api).alias("api"), "city", "lat", "lon")
        out = part if out is None else out.unionByName(part)
    return out


def stale_locations(locations: DataFrame, bronze: dict[str, DataFrame], now: dt.datetime,
                    max_age: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """(api, city) pairs whose newest stored payload is older than ``max_age``, or absent."""
    out = None
    for table, api in BRONZE_TABLES.items():
        last = bronze[table].groupBy("city").agg(F.max("ingested_at").alias("last_ingested_at"))
        part = (
            locations.select("city").join(last, "city", "left")
            .where(F.col("last_ingested_at").isNull() | (F.col("last_ingested_at") < _ts(now - max_age)))
            .select(F.lit(api).alias("api"), "city", "last_ingested_at",
                    F.timestamp_diff("HOUR", F.col("last_ingested_at"), _ts(now)).cast("long").alias("hours_since"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def ingest_gaps(locations: DataFrame, bronze: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """(api, city, date) for every day in [first, last] without a stored payload."""
    out = None
    for table, api in BRONZE_TABLES.items():
        grid = locations.select("city", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("missing_date"))
        seen = bronze[table].select("city", F.to_date("ingested_at").alias("missing_date")).distinct()
        part = grid.join(seen, ["city", "missing_date"], "left_anti").select(
            F.lit(api).alias("api"), "city", "missing_date")
        out = part if out is None else out.unionByName(part)
    return out


def guard_violations(bronze: dict[str, DataFrame]) -> DataFrame:
    """Cities with more than one distinct stored payload on one ingest day."""
    out = None
    for table in BRONZE_TABLES:
        part = (
            bronze[table].select("id", "city", "ingested_at").dropDuplicates(["id"])
            .groupBy("city", F.to_date("ingested_at").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("payloads"), F.min("ingested_at").alias("first_at"),
                 F.max("ingested_at").alias("last_at"))
            .where(F.col("payloads") > 1)
            .select(F.lit(table).alias("table_name"), "city", "ingest_date", "payloads", "first_at", "last_at")
        )
        out = part if out is None else out.unionByName(part)
    return out


def repeated_bronze_rows(bronze: dict[str, DataFrame]) -> DataFrame:
    """Bronze ids stored on more than one row."""
    out = None
    for table in BRONZE_TABLES:
        part = (
            bronze[table].groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("city").alias("city"),
                 F.first("ingested_at").alias("ingested_at"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), "id", "copies", "city", "ingested_at")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _late_in(table: str, bronze: DataFrame, threshold: dt.timedelta) -> DataFrame:
    """Rows stored after a row fetched more than ``threshold`` later (by id order).

    The running maximum of ingested_at over smaller ids is a prefix scan in id order. Rows
    are range-partitioned by id and checkpointed (stable boundaries); each row's maximum is
    the larger of its partition's running maximum and the maximum of all earlier partitions.
    The per-partition maxima are one row per partition.
    """
    spark = bronze.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = bronze.select("id", "city", "ingested_at").dropDuplicates(["id"])
    frozen = rows.repartitionByRange(n, "id").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    tops = frozen.groupBy("_part").agg(F.max("ingested_at").alias("_top"))
    prior = tops.select("_part", F.max("_top").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    within = Window.partitionBy("_part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = frozen.withColumn("_run", F.max("ingested_at").over(within)).join(F.broadcast(prior), "_part")
    m = F.greatest(F.col("_run"), F.col("_prior"))
    return (
        scanned.where(m > F.col("ingested_at") + F.lit(threshold))
        .select(F.lit(table).alias("table_name"), "id", "city", "ingested_at",
                F.timestamp_diff("SECOND", F.col("ingested_at"), m).cast("long").alias("lateness_seconds"))
    )


def late_arrivals(bronze: dict[str, DataFrame], threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Bronze rows stored after rows fetched more than ``threshold`` later than they were."""
    return _late_in("weather_raw", bronze["weather_raw"], threshold).unionByName(
        _late_in("landmark_raw", bronze["landmark_raw"], threshold))


def fetch_success_rate(responses: DataFrame) -> DataFrame:
    """Attempts, successes and success rate per API and hour."""
    attempts = responses.select("attempt_id", "api", "requested_at", "status").dropDuplicates(["attempt_id"])
    return (
        attempts.groupBy("api", F.date_trunc("hour", F.col("requested_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == 200).alias("successes"))
        .withColumn("success_rate", F.col("successes").cast("double") / F.col("attempts"))
    )


def bronze_by_ingest_day(spark: SparkSession, bronze: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each bronze table once per id, partitioned by ingest date; rows and bytes per day."""
    reports = None
    for table in BRONZE_TABLES:
        stored = bronze[table].dropDuplicates(["id"]).withColumn("ingest_date", F.to_date("ingested_at"))
        stored.write.mode("overwrite").partitionBy("ingest_date").parquet(f"{out_dir}/{table}")
        written = spark.read.parquet(f"{out_dir}/{table}")
        part = written.groupBy("ingest_date").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("raw_data")).cast("long").alias("payload_bytes")
        ).select(F.lit(table).alias("table_name"), "ingest_date", "rows", "payload_bytes")
        reports = part if reports is None else reports.unionByName(part)
    return reports


# ---------------------------------------------------------------- jobs

def _bronze(spark, d):
    return {t: read_table(spark, d, t) for t in BRONZE_TABLES}


def fetch_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts that did not succeed, for retry and reporting."""
    return failed_responses(read_table(spark, data_dir, "api_responses"))


def fetch_success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_success_rate(read_table(spark, data_dir, "api_responses"))


def cities_due_for_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    now = RunClock.from_session(spark).now
    return cities_due_for_fetch(read_table(spark, data_dir, "locations"), _bronze(spark, data_dir), now.date())


def stale_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    now = RunClock.from_session(spark).now
    return stale_locations(read_table(spark, data_dir, "locations"), _bronze(spark, data_dir), now)


def ingest_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clock = RunClock.from_session(spark)
    return ingest_gaps(read_table(spark, data_dir, "locations"), _bronze(spark, data_dir),
                       clock.span_start.date(), clock.now.date() - dt.timedelta(days=1))


def guard_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return guard_violations(_bronze(spark, data_dir))


def repeated_bronze_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_bronze_rows(_bronze(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_bronze(spark, data_dir))


def bronze_by_ingest_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from citylake.config import fresh_dir
    return bronze_by_ingest_day(spark, _bronze(spark, data_dir), fresh_dir(spark, "bronze_by_day"))
