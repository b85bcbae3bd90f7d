"""CSV snapshot reading, snapshot typing and the admission stream."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from citylake.plans import bronze as B
from citylake.streaming import first_success, silver_refresh
from payload_builders import BRONZE, bronze_row, forecast, pois


def _admitted(spark, source, base, **options):
    for _ in range(2):  # the second run finds nothing new
        first_success.start(spark, source, f"{base}/sink", f"{base}/ck", **options).awaitTermination()
    return first_success.read_admitted(spark, f"{base}/sink")


def test_admission_equals_batch_for_any_file_layout_and_order(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01/api_responses.parquet"
    log = spark.read.parquet(source)
    want = first_success.admit(log, None)
    late = F.hour("requested_at") >= 6
    for part in (log.where(late), log.where(~late)):  # later hours arrive first
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "folder"))
        time.sleep(1.1)
    for name, path, options in (("a", source, {}), ("b", str(tmp_path / "folder"), {"files_per_trigger": 1})):
        got = _admitted(spark, path, str(tmp_path / name), **options)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_silver_refresh_takes_late_files_of_a_folder(spark, tmp_path):
    day = dt.datetime(2026, 3, 10, 1)
    source, places = str(tmp_path / "weather"), str(tmp_path / "places")
    spark.createDataFrame([bronze_row(1, "A", day, pois(["x"]), "TomTom API")], BRONZE).write.parquet(places)
    for n, city in enumerate(("A", "B")):  # the second file has no newer time than the first
        rows = [bronze_row(n + 1, city, day, forecast(day.date(), [20.0]))]
        spark.createDataFrame(rows, BRONZE).write.mode("append").parquet(source)
        query, targets = silver_refresh.start(spark, source, places, str(tmp_path / "silver"))
        query.awaitTermination()
    assert {r.city for r in targets["daily"].read().collect()} == {"A", "B"}
