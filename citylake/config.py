"""Run clock and storage locations.

Every job runs "as of" one injected timestamp, ``now``. Batch jobs read it
from the session conf ``citylake.now`` (ISO text); the default pins the
replayed run day of the bundled lake so results are reproducible. The
backfill span starts at ``citylake.spanStart`` and has one run per day up to
``now``.

Written tables live under ``citylake.lake.dir``; when unset, under the
session's warehouse directory, which is shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Default run time and span of the replayed lake: one run per day at noon.
DEFAULT_NOW = "2026-04-01T12:00:00"
DEFAULT_SPAN_START = "2026-01-01T12:00:00"

NOW_CONF = "citylake.now"
SPAN_START_CONF = "citylake.spanStart"
LAKE_DIR_CONF = "citylake.lake.dir"


@dataclass(frozen=True)
class RunClock:
    """The injected run time and the daily backfill span ending at it."""

    now: dt.datetime
    span_start: dt.datetime

    @property
    def runs(self) -> int:
        """Number of daily runs from span_start to now, both included."""
        return (self.now - self.span_start) // dt.timedelta(days=1) + 1

    def run_time(self, k: int) -> dt.datetime:
        return self.span_start + dt.timedelta(days=k)

    @staticmethod
    def from_session(spark: SparkSession) -> "RunClock":
        now = dt.datetime.fromisoformat(spark.conf.get(NOW_CONF, DEFAULT_NOW))
        start = dt.datetime.fromisoformat(spark.conf.get(SPAN_START_CONF, DEFAULT_SPAN_START))
        return RunClock(now=now, span_start=start)


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the lake's written tables."""
    root = spark.conf.get(LAKE_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/citylake"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty location under the lake root for one job run."""
    return f"{lake_dir(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder; set one under the lake only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{lake_dir(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpoint_alone(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` whose shuffle files are removed at once, as nothing reads them any more.

    Otherwise they stay until the driver collects garbage, and add to those of the steps that follow.
    """
    spark, conf = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(conf)
    spark.conf.set(conf, True)
    try:
        return df.select("*").checkpoint()  # a query keeps the setting that it was made under
    finally:
        spark.conf.set(conf, before)
