"""Publish the six landing tables to the warehouse: full copies with upper-cased column
names and INGESTED_AT as a timestamp. Rows copied are counted by the write itself (an
observed metric), not by a second scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citylake.config import RunClock
from citylake.plans import bronze as B
from citylake.plans import silver as S
from citylake.schemas import PUBLISHED_NAMES
from citylake.sinks import materialize
from citylake.sources import read_table


def upper_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name; INGESTED_AT becomes a zone-less timestamp."""
    out = df.toDF(*[c.upper() for c in df.columns])
    if "INGESTED_AT" in out.columns:
        out = out.withColumn("INGESTED_AT", F.col("INGESTED_AT").cast("timestamp_ntz"))
    return out


def publish(spark: SparkSession, sources: dict[str, DataFrame], layer: str = "warehouse") -> DataFrame:
    """Replace each published table in full; one (table_name, row_count) row per table."""
    counts = []
    for key, df in sources.items():
        name = PUBLISHED_NAMES[key]
        obs = Observation(name)
        materialize(upper_columns(df).observe(obs, F.count(F.lit(1)).alias("rows")), layer, name)
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def publish_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot loads and the four silver tables as of ``now``."""
    now = RunClock.from_session(spark).now
    weather = read_table(spark, data_dir, "weather_raw")
    landmarks = read_table(spark, data_dir, "landmark_raw")

    def silver(kind, bronze):
        # One run on an empty target leaves exactly the run's own rows.
        return S.silver_rows(kind, bronze, now)

    sources = {
        "bronze_hotels": B.load_hotels(read_table(spark, data_dir, "hotel_csv"), now),
        "bronze_restaurants": B.load_restaurants(read_table(spark, data_dir, "restaurant_csv"), now),
        "silver_landmarks": silver("landmarks", landmarks),
        "silver_current": silver("current", weather),
        "silver_daily": silver("daily", weather),
        "silver_hourly": silver("hourly", weather),
    }
    return publish(spark, sources)


def decode_published(df: DataFrame, nanos: list[str], texts: list[str]) -> DataFrame:
    """Decode published timestamps back to zone-less timestamps.

    ``nanos`` columns hold integer epoch nanoseconds; ``texts`` columns hold text that is
    either digits (nanoseconds), an ISO timestamp, or other numeric text (nanoseconds,
    rounded to the second). Each column ``c`` becomes ``from_c``.
    """
    from citylake.functions import epoch_nanos_to_timestamp, tolerant_timestamp

    keep = [c for c in df.columns if c not in nanos + texts]
    return df.select(
        *keep,
        *[epoch_nanos_to_timestamp(F.col(c)).alias(f"from_{c}") for c in nanos],
        *[tolerant_timestamp(F.col(c)).alias(f"from_{c}") for c in texts],
    )
