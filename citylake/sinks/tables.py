"""Table writes on plain Parquet.

Parquet files cannot be updated in place, and overwriting a path that the same plan reads
deletes the input first. A :class:`VersionedTable` therefore writes every change as a new
version folder and then appends one row to its commit log; readers take the newest
committed version. A version whose commit row is missing (a stopped job) is invisible and
is written again to a folder of its own, so each run's delete and append become visible together and a
restarted job resumes after the last committed run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from citylake.config import lake_dir


class VersionedTable:
    """A Parquet table stored as committed versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list[tuple[int, str, str]] | None = None  # commit log as last read or written here

    @property
    def _log(self) -> str:
        return f"{self.path}/_commits"

    def _exists(self, path: str) -> bool:
        """Whether ``path`` exists on the table's file system (HDFS, object store or local)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def commits(self) -> DataFrame | None:
        if not self._exists(self._log):
            return None
        try:
            return self.spark.read.parquet(self._log)
        except AnalysisException:
            return None

    def _entries(self) -> list[tuple[int, str, str]]:
        """All (version, label, folder) commits; the log holds one small row per commit.

        Read once per handle; a handle's own commits keep it current (one writer per table).
        """
        if self._known is None:
            log = self.commits()
            self._known = [] if log is None else [
                (int(r["version"]), r["label"], r["folder"]) for r in log.select("version", "label", "folder").collect()]
        return self._known

    def latest(self) -> tuple[int, str] | None:
        """(version, label) of the newest commit, or None when nothing is committed."""
        entries = self._entries()
        return max(entries)[:2] if entries else None

    def version_of(self, label: str) -> int | None:
        """Newest version committed under ``label``."""
        versions = [v for v, lab, _ in self._entries() if lab == label]
        return max(versions) if versions else None

    def label_committed(self, label: str) -> bool:
        return self.version_of(label) is not None

    def read(self, version: int | None = None) -> DataFrame | None:
        """A committed version (default: the newest), or None for a never-written table."""
        if version is None:
            latest = self.latest()
            if latest is None:
                return None
            version = latest[0]
        return self.spark.read.parquet(self.path_of(version))

    def path_of(self, version: int) -> str:
        """Folder of a committed version."""
        return next(f"{self.path}/{folder}" for v, _, folder in self._entries() if v == version)

    def commit(self, df: DataFrame, label: str, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and make it visible; returns the version number."""
        latest = self.latest()
        version = 0 if latest is None else latest[0] + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{folder}")
        entry = self.spark.createDataFrame([(version, label, folder)], "version long, label string, folder string")
        entry.coalesce(1).write.mode("append").parquet(self._log)
        self._entries().append((version, label, folder))
        return version


def create_if_absent(spark: SparkSession, schema: StructType, path: str, *partition_by: str) -> None:
    """Create an empty table at ``path``; a table that is there already stays as it is."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(path)


def overwrite_days(rows: DataFrame, replaced: DataFrame, path: str) -> None:
    """Put ``rows`` in place of the partitions (``day``) that ``replaced`` stands in; all others stay.

    Spark overwrites only partitions that get a row, so each one gets an empty row too. Readers leave
    out rows that consist of nulls.
    """
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != "day"]
    marks = replaced.select("day").distinct().select(*empty, "day")
    rows.unionByName(marks).hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def materialize(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Rebuild ``layer.name`` in full and return it read back from the catalog.

    The data goes to a new folder under the lake, and the table is then pointed to it. Folders that
    no table points to any more can be removed once their last readers are done.
    """
    spark = df.sparkSession
    location = f"{lake_dir(spark)}/{layer}/{name}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    point_table(spark, layer, name, location)
    return spark.table(f"{layer}.{name}")


def point_table(spark: SparkSession, layer: str, name: str, location: str) -> None:
    """Let the catalog table ``layer.name`` read the Parquet files at ``location``.

    An existing table with the same columns only changes its location, so readers find it at any time.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    table = f"{layer}.{name}"
    columns = lambda df: [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(table):
        if columns(spark.table(table)) == columns(spark.read.parquet(location)):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=location, source="parquet")
