"""Edge cases of numbers, timestamps and payload keys, on made-up values."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from citylake.functions import digits_to_long, plain_decimal, weighted_score
from citylake.functions.times import tolerant_timestamp
from citylake.plans import payloads as P
from payload_builders import BRONZE, bronze_row, forecast, pois

DAY = dt.datetime(2026, 3, 10, 1)


def test_only_plain_numbers_convert(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12d",), ("Infinity",), ("1e300",), (None,)], "t string")
    out = rows.select(digits_to_long(F.col("t")).alias("n"), plain_decimal(F.col("t")).alias("d"),
                      weighted_score(F.col("t"), F.lit(2.0)).alias("s"), tolerant_timestamp(F.col("t")).alias("at")).collect()
    assert [(r.n, r.d, r.s) for r in out] == [(12, 12.0, 24.0)] + [(None, None, 0.0)] * 5
    assert out[4].at is None
    huge = spark.createDataFrame([("9" * 38,), ("1e27",), ("-1e22",)], "t string").select(tolerant_timestamp(F.col("t")).alias("at"))
    assert [r.at for r in huge.collect()] == [None] * 3


def test_null_current_values_are_kept_and_absent_keys_refused(spark):
    null = json.loads(forecast(DAY.date(), [20.0]))
    null["current"]["rain"] = None
    texts = [json.dumps(null), forecast(DAY.date(), [20.0], drop=("current", "rain")), forecast(DAY.date(), [20.0]),
             forecast(DAY.date(), [20.0], drop=("current", None)), "{"]
    parsed = P.parse_forecasts(spark.createDataFrame([bronze_row(i, "A", DAY, t) for i, t in enumerate(texts)], BRONZE), ["current"])
    reasons = {r.id: r.reason for r in parsed.select("id", P.forecast_reason(["current"]).alias("reason")).collect()}
    assert reasons == {0: None, 1: "missing_key", 2: None, 3: "missing_key", 4: "bad_json"}


def test_a_place_name_must_be_text(spark):
    texts = [pois(["Nile", "123"]), pois([123]), pois([None]), pois([])]
    parsed = P.parse_pois(spark.createDataFrame([bronze_row(i, "A", DAY, t) for i, t in enumerate(texts)], BRONZE))
    reasons = {r.id: r.reason for r in parsed.select("id", P.poi_reason().alias("reason")).collect()}
    assert reasons == {0: None, 1: "missing_key", 2: "missing_key", 3: None}
    assert [r.landmark_name for r in P.poi_rows(parsed.where(P.poi_reason().isNull())).collect()] == ["Nile", "123"]
