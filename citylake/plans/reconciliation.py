"""Compare the incrementally kept forecast tables with a full rebuild from bronze.

The daily runs delete by batch-wide ranges and read one day back, so late payloads and
cities missing from a batch can leave the kept tables without forecasts that bronze has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.plans import refresh as R
from citylake.plans import silver as S
from citylake.sources import read_table


def lost_forecasts(kept: DataFrame, rebuilt: DataFrame, table_name: str) -> DataFrame:
    """Rebuilt (city, date) keys that ``kept`` lacks ('missing') or holds otherwise ('different').

    All columns but the id are compared, two NULLs being equal. Rows without a date are left out.
    """
    values = [c for c in kept.columns if c not in ("id", "city", "date")]
    old = kept.where(F.col("date").isNotNull()).select(
        F.col("city").alias("_city"), F.col("date").alias("_date"), F.struct(*values).alias("_kept"))
    new = rebuilt.where(F.col("date").isNotNull()).select("city", "date", F.struct(*values).alias("_rebuilt"))
    return (
        new.join(old, F.col("city").eqNullSafe(F.col("_city")) & (F.col("date") == F.col("_date")), "left")
        .where(~F.col("_kept").eqNullSafe(F.col("_rebuilt")))
        .select(
            F.lit(table_name).alias("table_name"), "city", F.col("date").cast("timestamp_ntz").alias("valid_at"),
            F.when(F.col("_kept").isNull(), "missing").otherwise("different").alias("fault"),
            F.col("_kept.ingested_at").alias("kept_ingested_at"),
            F.col("_rebuilt.ingested_at").alias("rebuilt_ingested_at"),
        )
    )


def silver_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts that the daily runs lost or hold differently from a full rebuild."""
    weather = read_table(spark, data_dir, "weather_raw")
    daily = lost_forecasts(R.silver_daily_backfill_job(spark, data_dir),
                           S.daily_history(weather, numbered=False), "silver_daily")
    hourly = lost_forecasts(R.silver_hourly_backfill_job(spark, data_dir),
                            S.hourly_history(weather, numbered=False), "silver_hourly")
    return daily.unionByName(hourly)
