"""Scalar helpers on hand-computed cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citylake import functions as C


def _one(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(col_fn(F.col("v"))).collect()]


def test_clean_list_text(spark):
    assert _one(spark, C.clean_list_text, ["Pool, Wi-Fi", None, ""]) == ["Pool- Wi-Fi", "unknown", ""]


def test_first_segment(spark):
    assert _one(spark, C.first_segment, ["Museum : 5 min: taxi", "Beach", None]) == ["Museum", "Beach", None]


def test_parse_price(spark):
    got = _one(spark, C.parse_price, ["Rs. 1200", "$80-$120", "free", "1.2.3", None, "EGP 1,250.50"])
    assert got == [0.12, 80120.0, 0.0, 0.0, 0.0, 1250.5]


def test_price_number_check(spark):
    got = _one(spark, lambda c: C.is_number_text(C.price_residue(c)), ["$120", "free", "1.2.3", "٣٤٥", ".5"])
    assert got == [True, False, False, False, True]


def test_epoch_nanos(spark):
    got = _one(spark, C.epoch_nanos_to_timestamp, [1772625600123456000], "long")
    assert got == [dt.datetime(2026, 3, 4, 12, 0, 0, 123456)]


def test_tolerant_timestamp(spark):
    got = _one(spark, C.tolerant_timestamp,
               ["2026-03-04T13:15", "1772625600123456000", "1.7726256006e18", "junk", None])
    assert got == [
        dt.datetime(2026, 3, 4, 13, 15),
        dt.datetime(2026, 3, 4, 12, 0, 0, 123456),
        dt.datetime(2026, 3, 4, 12, 0, 1),
        None,
        None,
    ]


def test_plain_decimal(spark):
    got = _one(spark, C.plain_decimal, ["31,2357", " 30.5 ", "\t30.5", "-1.5", "1e5", ".25", None])
    assert got == [None, 30.5, None, -1.5, None, 0.25, None]


def test_digits_to_long(spark):
    assert _one(spark, C.digits_to_long, [" 42", "4a", "", None, "007"]) == [42, None, None, None, 7]


def test_flags_and_ints(spark):
    assert _one(spark, C.nonzero_flag, ["0.0", "0.2", None]) == [False, True, None]
    assert _one(spark, C.truncate_to_int, ["24140.9", "3", None, "x"]) == [24140, 3, None, None]


def test_weighted_score(spark):
    df = spark.createDataFrame([("200", 4.5), ("100.0", 4.0), (None, 5.0), ("10", 0.0), ("many", 4.0)],
                               "reviews string, rating double")
    got = [r[0] for r in df.select(C.weighted_score(F.col("reviews"), F.col("rating"))).collect()]
    assert got == [900.0, 400.0, 0.0, 0.0, 0.0]


def test_na_tokens(spark):
    got = _one(spark, C.na_to_null, ["N/A", " N/A", "None", "", "nan", "Cairo", "-nan", "NAN"])
    assert got == [None, " N/A", None, None, None, "Cairo", None, "NAN"]


def test_trim_only_spaces(spark):
    assert _one(spark, C.trim_spaces, ["  Giza  ", "\tGiza ", "Gi  za"]) == ["Giza", "\tGiza", "Gi  za"]
