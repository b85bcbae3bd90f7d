"""Catalog tables stay readable while they are replaced; landing tables are created once and never emptied."""

from __future__ import annotations

import datetime as dt

import pytest

from citylake import schemas
from citylake.plans import bronze as B
from citylake.plans.first_run import create_landing_tables
from citylake.sinks import VersionedTable, materialize


def test_replaced_table_changes_its_location_only(spark):
    spark.sql("DROP TABLE IF EXISTS sink_tests.numbers")
    first = materialize(spark.range(3), "sink_tests", "numbers")
    statements, sql = [], spark.sql
    spark.sql = lambda text: statements.append(text) or sql(text)
    try:
        materialize(spark.range(5), "sink_tests", "numbers")
    finally:
        del spark.sql
    assert not [s for s in statements if s.startswith("DROP")]
    assert spark.table("sink_tests.numbers").count() == 5 and first.count() == 3
    assert materialize(spark.range(2).selectExpr("id", "id AS more"), "sink_tests", "numbers").columns == ["id", "more"]


def test_landing_tables_are_created_once(spark, tmp_path):
    tables = create_landing_tables(spark, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 8 and all(t.read().isEmpty() for t in tables.values())
    rows = spark.createDataFrame([("r.csv", 1, "1", "Cafe", "x", "A", "y", "2.0", "1.0")], schemas.RESTAURANT_CSV)
    tables["restaurant_data"].commit(B.load_restaurants(rows, dt.datetime(2026, 3, 1)), "load")
    assert create_landing_tables(spark, str(tmp_path))["restaurant_data"].read().count() == 1


def test_bad_snapshot_is_refused_and_the_last_one_stays(spark, tmp_path):
    # Made-up restaurant records; one name is longer than its warehouse column.
    rows = spark.createDataFrame([("r.csv", 1, "1", "n" * 101, "x", "A", "y", "2.0", "1.0")], schemas.RESTAURANT_CSV)
    rows.write.parquet(str(tmp_path / "good" / "restaurant_csv.parquet"))
    loaded = B.load_restaurants_job(spark, str(tmp_path / "good"))
    assert loaded.count() == 1
    place = loaded.inputFiles()[0].rsplit("/", 2)[0].removeprefix("file:")
    long = VersionedTable(spark, f"{place}_overlong").read().collect()
    assert [(r.line_no, r.field, r.length, r.limit) for r in long] == [(1, "restaurant_name", 101, 100)]
    for name, bad in (("missing", rows.drop("area")), ("unknown", rows.withColumn("phone", rows.area)),
                      ("retyped", rows.withColumn("latitude", rows.latitude.cast("double")))):
        bad.write.parquet(str(tmp_path / name / "restaurant_csv.parquet"))
        with pytest.raises(ValueError, match=name):
            B.load_restaurants_job(spark, str(tmp_path / name))
        assert VersionedTable(spark, place).read().inputFiles() == loaded.inputFiles()
