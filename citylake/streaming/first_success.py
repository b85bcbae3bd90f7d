"""Admit one successful fetch response per (api, city, day) from the fetch log as a stream.

Each micro-batch picks, per key, its earliest status-200 row (ties by smallest attempt id) and
appends it to the sink if the sink holds none for that key or only a later one: files may arrive out
of order. The sink's result is the earliest row per key, so it equals a batch run over the whole log
whatever the order, and a micro-batch that is replayed after a stop appends nothing. The sink is
partitioned by day; a micro-batch reads only the days that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.config import fresh_dir
from citylake.operators import keep_first
from citylake.sources.tables import stream_table, table_path

ADMITTED = "api string, city string, day date, attempt_id long, requested_at timestamp_ntz, body string"
_KEY = ["api", "city", "day"]


def _folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _earliest(rows: DataFrame) -> DataFrame:
    return keep_first(rows, _KEY, [F.col("requested_at").asc(), F.col("attempt_id").asc()])


def admit(batch: DataFrame, admitted: DataFrame | None) -> DataFrame:
    """Rows of one micro-batch that are the earliest known of their key."""
    ok = batch.where(F.col("status") == 200).withColumn("day", F.to_date("requested_at"))
    first = _earliest(ok).select(*_KEY, "attempt_id", "requested_at", "body")
    if admitted is None:
        return first
    stored = admitted.groupBy(*_KEY).agg(F.min(F.struct("requested_at", "attempt_id")).alias("_stored"))
    earlier = F.col("_stored").isNull() | (F.struct("requested_at", "attempt_id") < F.col("_stored"))
    return first.join(stored, _KEY, "left").where(earlier).drop("_stored")


def read_admitted(spark: SparkSession, sink: str) -> DataFrame:
    """One row per (api, city, day): the earliest that the sink holds."""
    return _earliest(spark.read.schema(ADMITTED).parquet(sink)).select(*[c.split()[0] for c in ADMITTED.split(", ")])


def start(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True,
          files_per_trigger: int | None = None):
    """Start the admission stream from the Parquet table ``source`` into Parquet at ``sink``."""
    stream = stream_table(spark, source, schemas.API_RESPONSES, files_per_trigger)

    # The sink exists once any batch (this run or an earlier one, see the checkpoint) wrote it.
    _written = [_folder_exists(spark, sink)]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        admitted = None
        if _written[0]:
            days = [r[0] for r in batch.select(F.to_date("requested_at")).distinct().collect()]
            admitted = spark.read.schema(ADMITTED).parquet(sink).where(F.col("day").isin(days))
        admit(batch, admitted).write.mode("append").partitionBy("day").parquet(sink)
        _written[0] = True

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 minutes")
    return writer.start()


def first_success_per_day_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the admission stream over the fetch log until caught up; return what the sink admits."""
    base = fresh_dir(spark, "first_success")
    query = start(spark, table_path(data_dir, "api_responses"), f"{base}/admitted", f"{base}/_checkpoint")
    query.awaitTermination()
    return read_admitted(spark, f"{base}/admitted")
