"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_rows, duck_cols):
    cols = spark_df.columns
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    want = rows_of([dict(zip(duck_cols, r)) for r in duck_rows], duck_cols)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"


def shuffle_files(spark) -> dict[str, int]:
    """Name and size of the shuffle files that the local session has on disk."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = [files.apply(i) for i in range(files.size())]
    return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_") and f.getName().endswith(".data")}
