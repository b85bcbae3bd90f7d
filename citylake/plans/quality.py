"""The lake's 29 data checks over the staging models and the mart.

Each check counts its violations: rows with a NULL in a required column, rows whose
non-NULL city repeats where it must be unique, or key groups holding more than one row
(NULL keys group together). Every model is scanned once for all its NULL checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions import trim_spaces

# Required columns per model, in check order.
NOT_NULL = {
    "hotels": ["hotel_id", "hotel_name", "latitude", "longitude", "ingested_at"],
    "landmarks": ["landmark_id", "city", "landmark_name", "ingested_at"],
    "current": ["city", "ingested_at"],
    "daily": ["city", "daily_date", "ingested_at"],
    "hourly": ["city", "date", "ingested_at"],
    "restaurants": ["restaurant_source_id", "city", "restaurant_name", "ingested_at"],
    "profile": ["city"],
}
UNIQUE_CITY = ["current", "profile"]
GRAIN_MODELS = ["daily", "hourly", "hotels", "landmarks", "restaurants"]


def grain_keys() -> dict[str, list[Column]]:
    """Business key of each staged model."""
    return {
        "daily": [F.col("city"), F.col("daily_date")],
        "hourly": [F.col("city"), F.col("date")],
        "hotels": [F.lower(trim_spaces(F.col("hotel_name"))), F.col("latitude"), F.col("longitude")],
        "landmarks": [F.col("city"), trim_spaces(F.col("landmark_name"))],
        "restaurants": [F.col("restaurant_source_id"), F.col("city")],
    }


def check_names() -> list[str]:
    names = [f"not_null_{m}_{c}" for m, cols in NOT_NULL.items() for c in cols]
    names += [f"unique_{m}_city" for m in UNIQUE_CITY]
    names += [f"grain_{m}" for m in GRAIN_MODELS]
    return names


def _counts(name_counts: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    row = df.agg(*[c.alias(f"c{i}") for i, (_, c) in enumerate(name_counts)])
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").cast("long").alias("failures"))
                      for i, (n, _) in enumerate(name_counts)])
    return row.select(F.inline(pairs))


def violations(models: dict[str, DataFrame], check: str) -> DataFrame:
    """The violating rows of one check (for inspection of a failed check)."""
    if check.startswith("not_null_"):
        for m, cols in NOT_NULL.items():
            for c in cols:
                if check == f"not_null_{m}_{c}":
                    return models[m].where(F.col(c).isNull())
    if check.startswith("unique_"):
        m = check[len("unique_"):-len("_city")]
        df = models[m].where(F.col("city").isNotNull())
        dup = df.groupBy("city").count().where(F.col("count") > 1).select("city")
        return df.join(dup, "city", "left_semi")
    m = check[len("grain_"):]
    keys = grain_keys()[m]
    names = [f"_k{i}" for i in range(len(keys))]
    df = models[m].select("*", *[k.alias(n) for k, n in zip(keys, names)])
    dup = df.groupBy(*names).count().where(F.col("count") > 1).drop("count")
    cond = None
    for n in names:
        c = df[n].eqNullSafe(dup[n])
        cond = c if cond is None else cond & c
    return df.join(dup, cond, "left_semi").drop(*names)


def run_checks(models: dict[str, DataFrame]) -> DataFrame:
    """One row per check: (check_name, failures); 0 is a pass."""
    parts = []
    for m, cols in NOT_NULL.items():
        parts.append(_counts([(f"not_null_{m}_{c}", F.count_if(F.col(c).isNull())) for c in cols], models[m]))
    for m in UNIQUE_CITY:
        dup = models[m].where(F.col("city").isNotNull()).groupBy("city").count().where(F.col("count") > 1)
        parts.append(_counts([(f"unique_{m}_city", F.coalesce(F.sum("count"), F.lit(0)))], dup))
    for m, keys in grain_keys().items():
        groups = models[m].groupBy(*keys).count().where(F.col("count") > 1)
        parts.append(_counts([(f"grain_{m}", F.count(F.lit(1)))], groups))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
