"""Publish what the last daily run changed in the silver tables, not the tables again.

A change says how often a row stood in the table before the run and how often after it. Applying it
sets that number, so the same changes can be applied again after a stop without harm, and only the
days that hold changed rows are rewritten in the published copy.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.config import RunClock, ensure_checkpoint_dir
from citylake.functions import midnight
from citylake.operators import range_lifetimes, recent_lifetimes
from citylake.plans import silver as S
from citylake.plans.refresh import BACKFILLS
from citylake.plans.silver_tables import RULES
from citylake.schemas import PUBLISHED_NAMES
from citylake.sinks import create_if_absent, overwrite_days
from citylake.sources import folder_lake, read_table


def row_counts(kind: str, bronze: DataFrame, runs: S.Runs) -> DataFrame:
    """Each different row (without its id) with ``day``, and how often it stands ``before`` and ``after`` the last run."""
    rules, last = RULES[kind], runs.count - 1
    ensure_checkpoint_dir(bronze.sparkSession)
    batches = rules.batch(bronze, runs).checkpoint()  # else every use parses the payloads again
    rows = range_lifetimes(batches, "date") if rules.time is None else recent_lifetimes(batches, rules.time(), runs.first)
    values = [c for c in rules.schema.fieldNames() if c != "id"]
    stays = F.col("until").isNull()
    before = (F.col("run") < last) & (stays | (F.col("until") == last))
    return rows.groupBy(*values).agg(F.count_if(before).alias("before"), F.count_if(stays).alias("after")).where(
        "before + after > 0").withColumn("day", rules.day())


def repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says."""
    return rows.where(F.col(times) > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(times)))).drop("_copy")


def apply_changes(changes: DataFrame, path: str, kind: str) -> None:
    """Bring the copy at ``path`` up to date; changes that it holds already alter nothing."""
    values = [c for c in changes.columns if c not in ("before", "after", "day")]
    days = [r.day for r in changes.select("day").distinct().collect()]
    if not days:
        return
    touched = F.col("day").isin(days) | (F.col("day").isNull() & F.lit(None in days))
    stored = read_copy(changes.sparkSession, path, kind).where(F.coalesce(touched, F.lit(False)))
    changed = changes.select(*[F.col(c).alias(f"_{c}") for c in values])
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values))
    kept = stored.join(changed, same, "left_anti")
    overwrite_days(kept.unionByName(repeated(changes, "after").select(*values, "day")), stored, path)


def _copy_schema(kind: str) -> T.StructType:
    fields = [f for f in RULES[kind].schema.fields if f.name != "id"]
    return T.StructType([*fields, T.StructField("day", T.DateType())])


def read_copy(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The published rows with their partition ``day``; an absent copy is created empty."""
    create_if_absent(spark, _copy_schema(kind), path, "day")
    return spark.read.schema(_copy_schema(kind)).parquet(path).where(F.col("city").isNotNull())


def publish_changes(kind: str, bronze: DataFrame, runs: S.Runs, root: str) -> DataFrame:
    """Write the changes of the last of ``runs`` under ``root``, apply them to the copy there and return them.

    A copy that doesn't exist yet is first published in full as it stood before that run.
    """
    spark, name = bronze.sparkSession, PUBLISHED_NAMES[f"silver_{kind}"]
    counts = row_counts(kind, bronze, runs).checkpoint()
    copy = f"{root}/{name}"
    if read_copy(spark, copy, kind).isEmpty():
        full = repeated(counts, "before").drop("before", "after")
        overwrite_days(full, full, copy)
    run = (runs.first + dt.timedelta(days=runs.count - 1)).strftime("%Y%m%dT%H%M%S")
    counts.where("before != after").write.mode("overwrite").parquet(f"{root}/changes/{name}/{run}")
    changes = spark.read.parquet(f"{root}/changes/{name}/{run}")
    apply_changes(changes, copy, kind)
    return changes


def publish_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the last daily run removed from or added to the four silver tables, one row per change."""
    runs, root = S.Runs.span(RunClock.from_session(spark)), f"{folder_lake(spark, data_dir)}/published"

    def feed(kind: str) -> DataFrame:
        changes = publish_changes(kind, read_table(spark, data_dir, BACKFILLS[kind][1]), runs, root)
        is_place = kind == "landmarks"
        difference = changes.withColumn("times", F.abs(F.col("after") - F.col("before")))
        return repeated(difference, "times").select(
            F.lit(PUBLISHED_NAMES[f"silver_{kind}"]).alias("table_name"),
            F.when(F.col("after") > F.col("before"), "insert").otherwise("delete").alias("change"), "city",
            (F.lit(None) if is_place else F.col("date")).cast("timestamp_ntz").alias("valid_at"),
            (F.col("landmark_name") if is_place else F.lit(None).cast("string")).alias("landmark_name"),
            (midnight(F.col("ingested_at")) if kind == "current" else F.col("ingested_at")).alias("ingested_at"))

    with ThreadPoolExecutor(len(BACKFILLS)) as side_by_side:
        return reduce(DataFrame.unionByName, side_by_side.map(feed, BACKFILLS))
