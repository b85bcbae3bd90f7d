"""Gap-free global numbering equals a brute-force single-partition row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from citylake.operators import number_records, number_rows


def test_number_rows_matches_brute_force(spark):
    rnd = random.Random(7)
    # Heavy ties on the leading key, NULLs included, one hot value holding a third of rows.
    rows = [(rnd.choice([None, 1.0, 2.0, 2.0, 2.0, 3.5]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "score double, hid long").repartition(7)
    order = [F.col("score").desc(), F.col("hid").asc()]
    got = {r["hid"]: r["rank"] for r in number_rows(df, order, "rank").collect()}
    want = {r["hid"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_number_rows_with_offset_and_empty_input(spark):
    df = spark.createDataFrame([(5,), (1,), (3,)], "k long")
    got = sorted((r["k"], r["n"]) for r in number_rows(df, [F.col("k")], "n", start=10).collect())
    assert got == [(1, 10), (3, 11), (5, 12)]
    empty = spark.createDataFrame([], "k long")
    assert number_rows(empty, [F.col("k")], "n").count() == 0


def test_records_are_numbered_in_file_order(spark):
    whole = [(f, n) for f, size in (("b.csv", 5), ("a.csv", 3), ("ä.csv", 1)) for n in range(1, size + 1)]
    gaps = [*whole, ("c.csv", 2), ("c.csv", 7)]
    for rows in (whole, gaps, [*whole, ("a.csv", 3)], [*gaps, (None, 1)], []):
        random.Random(1).shuffle(rows)
        out = number_records(spark.createDataFrame(rows, "file string, line long").repartition(3), "file", "line", "id")
        got = [(r.file, r.line) for r in out.orderBy("id").collect()]
        assert got == sorted(rows, key=lambda r: ((r[0] or "").encode(), r[1]))
        assert sorted(r.id for r in out.collect()) == list(range(1, len(rows) + 1))
