"""The city profile as it stood after each daily refresh run.

A silver row is visible from the run that wrote it up to the run that deletes it. The
profile needs only the best row (or the number of names) per city, so rows are reduced to
the runs where that changes before they are spread over the runs they stay valid for; the
work then grows with the payloads and with the profiles written, not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.config import RunClock
from citylake.functions import midnight, trim_spaces
from citylake.operators import range_lifetimes, recent_lifetimes
from citylake.operators.replace import run_time
from citylake.plans import marts as M
from citylake.plans import silver as S
from citylake.plans import staging as G
from citylake.sinks import create_if_absent
from citylake.sources import folder_lake, read_table

HISTORY_COLUMNS = ["run_date", *M.PROFILE_COLUMNS]


def _until_next(changes: DataFrame, runs: int) -> DataFrame:
    """Repeat each (city, run) row for the runs up to the city's next row."""
    following = F.lead("run", 1, runs).over(Window.partitionBy("city").orderBy("run"))
    return changes.withColumn("_end", following - 1).withColumn("run", F.explode(F.sequence("run", "_end"))).drop("_end")


def best_as_of(rows: DataFrame, order: list[Column], values: list[str], runs: int) -> DataFrame:
    """Per run and trimmed city, ``values`` of the greatest visible row by ``order``.

    ``rows`` has run, city and until. Rows that stay for good count by a running maximum,
    only the others are listed run by run.
    """
    best = rows.groupBy(trim_spaces(F.col("city")).alias("city"), "run", "until").agg(
        F.max(F.struct(F.struct(*order).alias("order"), F.struct(*values).alias("row"))).alias("best"))
    so_far = Window.partitionBy("city").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lasting = _until_next(
        best.where(F.col("until").isNull()).select("city", "run", F.max("best").over(so_far).alias("best")), runs)
    passing = best.where(F.col("until").isNotNull()).select(
        "city", F.explode(F.sequence(F.col("run"), F.col("until") - 1)).alias("run"), "best")
    return lasting.unionByName(passing).groupBy("run", "city").agg(F.max("best").alias("best")).select(
        "run", "city", "best.row.*")


def names_as_of(rows: DataFrame, runs: int) -> DataFrame:
    """Per run and upper-cased city, the number of distinct visible landmark names."""
    visible_for = F.sequence(F.col("run"), F.col("until") - 1)
    names = rows.groupBy(F.upper(trim_spaces(F.col("city"))).alias("city"),
                         trim_spaces(F.col("landmark_name")).alias("name")).agg(
        F.min(F.when(F.col("until").isNull(), F.col("run"))).alias("stays_from"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.col("until").isNotNull(), visible_for)))).alias("passing"),
    )
    before = F.filter("passing", lambda r: F.col("stays_from").isNull() | (r < F.col("stays_from")))
    changes = F.concat(
        F.when(F.col("stays_from").isNull(), F.expr("array()")).otherwise(
            F.array(F.struct(F.col("stays_from").alias("run"), F.lit(1).alias("change")))),
        F.transform(before, lambda r: F.struct(r.alias("run"), F.lit(1).alias("change"))),
        F.transform(before, lambda r: F.struct((r + 1).alias("run"), F.lit(-1).alias("change"))),
    )
    total = F.sum("change").over(Window.partitionBy("city").orderBy("run"))
    steps = names.select("city", F.inline(changes)).where(F.col("run") < runs).groupBy("city", "run").agg(
        F.sum("change").alias("change")).select("city", "run", total.alias("landmark_count"))
    return _until_next(steps, runs).where(F.col("landmark_count") > 0)


def profile_history(weather: DataFrame, landmarks: DataFrame, restaurants: DataFrame, runs: S.Runs,
                    first: int = 0) -> DataFrame:
    """The profiles after runs ``first`` and later of ``runs``, one row per (run_date, city).

    ``weather`` and ``landmarks`` are the bronze payload tables, ``restaurants`` the staged snapshot.
    """
    arrival = [F.col("run"), F.col("bronze_id"), F.col("idx")]
    daily = best_as_of(
        range_lifetimes(S.daily_batch(weather, runs), "date"),
        [F.col("date").isNull().alias("undated"), F.col("date"), F.col("ingested_at"), *arrival],
        ["date", "temp_max", "temp_min", "wind_speed_max"], runs.count)
    current = best_as_of(
        recent_lifetimes(S.current_batch(weather, runs), midnight(F.col("ingested_at")), runs.first),
        [F.col("ingested_at"), *arrival], ["temperature", "humidity"], runs.count)
    names = names_as_of(
        recent_lifetimes(S.landmark_batch(landmarks, runs), F.col("ingested_at"), runs.first), runs.count)
    eating = restaurants.groupBy("city").agg(F.count(F.lit(1)).alias("restaurant_count")).withColumn(
        "run", F.explode(F.sequence(F.lit(first), F.lit(runs.count - 1))))
    furthest = daily.withColumnsRenamed({
        "date": "daily_date", "temp_max": "max_temp", "temp_min": "min_temp", "wind_speed_max": "max_wind_speed"})
    now = run_time(F.col("run"), runs.first)
    profiles = M.join_profile(*[side.where(F.col("run") >= first) for side in (furthest, current, names, eating)],
                              now, ["run"])
    return profiles.withColumn("run_date", F.to_date("profile_built_at")).select(*HISTORY_COLUMNS)


def extend_history(weather: DataFrame, landmarks: DataFrame, restaurants: DataFrame, runs: S.Runs,
                   path: str) -> DataFrame:
    """Append the runs that the history table at ``path`` lacks, and return the whole table.

    The table is partitioned by run_date. One write adds all missing runs together, so a
    stopped job leaves the runs stored before and a restart goes on after them.
    """
    spark = weather.sparkSession
    schema = profile_history(weather, landmarks, restaurants, runs).schema
    create_if_absent(spark, schema, path, "run_date")
    last = spark.read.schema(schema).parquet(path).agg(F.max("run_date")).first()[0]
    first = 0 if last is None else (last - runs.first.date()).days + 1
    if first < runs.count:
        profile_history(weather, landmarks, restaurants, runs, first).repartition("run_date").write.mode(
            "append").partitionBy("run_date").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)


def city_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city's profile after each daily run of the span."""
    return extend_history(
        read_table(spark, data_dir, "weather_raw"), read_table(spark, data_dir, "landmark_raw"),
        G.stg_restaurants(G.bronze_restaurants(spark, data_dir, numbered=False)),
        S.Runs.span(RunClock.from_session(spark)),
        f"{folder_lake(spark, data_dir)}/city_profile_history")
