"""Keep the four silver tables current while payloads arrive as a stream.

The stream only signals new bronze files; each micro-batch re-reads the bronze lookback
(the recent-rows delete assumes the batch holds all recent rows) and runs the four silver
jobs as of the newest ingest time stored. They rewrite only the days that they touch. Every run is
noted with the micro-batch's number, and a micro-batch that is already noted is skipped, so a
replayed batch after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.config import fresh_dir
from citylake.plans import silver as S
from citylake.plans.silver_tables import SilverTable
from citylake.sources.tables import stream_table, table_path

KINDS = {"daily": "weather", "hourly": "weather", "current": "weather", "landmarks": "landmark"}


def refresh_batch(bronze: dict[str, DataFrame], targets: dict[str, SilverTable], now: dt.datetime,
                  batch_id: int) -> None:
    """Run the four silver jobs as of ``now`` unless they are noted for this micro-batch."""
    for kind, src in KINDS.items():
        target, label = targets[kind], str(batch_id)
        if not target.completed(label):
            target.quarantine(bronze[src], now)
            target.apply(bronze[src], S.Runs.single(now), label)


def start(spark: SparkSession, weather_source: str, landmark_source: str, base: str, available_now: bool = True):
    """Start the refresh stream; silver tables live under ``base``.

    New files of the two bronze tables trigger micro-batches. Each runs as of the newest ingest time
    seen so far, so late files neither move the clock back nor are passed over.
    """
    targets = {k: SilverTable(spark, f"{base}/silver_{k}", k) for k in KINDS}

    def bronze():
        return {
            "weather": spark.read.schema(schemas.BRONZE_PAYLOAD).parquet(weather_source),
            "landmark": spark.read.schema(schemas.BRONZE_PAYLOAD).parquet(landmark_source),
        }

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        tables = bronze()
        newest = tables["weather"].select("ingested_at").unionByName(tables["landmark"].select("ingested_at"))
        refresh_batch(tables, targets, newest.agg(F.max("ingested_at")).first()[0], batch_id)

    arrivals = stream_table(spark, weather_source, schemas.BRONZE_PAYLOAD).select("ingested_at").unionByName(
        stream_table(spark, landmark_source, schemas.BRONZE_PAYLOAD).select("ingested_at"))
    writer = arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 minutes")
    return writer.start(), targets


def silver_refresh_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh stream until caught up; return the silver daily table it keeps."""
    base = fresh_dir(spark, "silver_refresh")
    query, targets = start(spark, table_path(data_dir, "weather_raw"), table_path(data_dir, "landmark_raw"), base)
    query.awaitTermination()
    return targets["daily"].read()
