"""Typed scans of the lake's raw tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citylake import schemas
from citylake.config import lake_dir

_SCHEMAS = {
    "weather_raw": schemas.BRONZE_PAYLOAD,
    "landmark_raw": schemas.BRONZE_PAYLOAD,
    "locations": schemas.LOCATIONS,
    "api_responses": schemas.API_RESPONSES,
    "recorded_responses": schemas.RECORDED_RESPONSES,
    "restaurant_csv": schemas.RESTAURANT_CSV,
    "hotel_csv": schemas.HOTEL_CSV,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def folder_lake(spark: SparkSession, data_dir: str) -> str:
    """Where the tables kept for one folder of raw tables live, whatever is added to the folder."""
    folder = data_dir.rstrip("/")
    return f"{lake_dir(spark)}/{folder.rpartition('/')[2]}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """The columns that a table's files really have, over all of them; nothing but their footers is read."""
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name)).schema


def input_version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short name for the present content of some tables, by place, size, file count and change time.

    Results stored under it are found again by a rerun and left aside once an input changes.
    """
    parts = []
    for path in (table_path(data_dir, name) for name in names):
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size, status = fs.getContentSummary(p), fs.getFileStatus(p)
        parts.append(f"{path}:{size.getLength()}:{size.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def stream_table(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path`` as a stream of its files.

    A table is a folder of part files or one file; streams watch folders, so a single file is
    picked by its name out of the folder that holds it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    Projections and filters applied later reach the Parquet scan (column pruning,
    pushed filters), so callers select only what they use.
    """
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
