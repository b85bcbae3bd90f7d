"""Samples by hash keep their size for tables of any size."""

from __future__ import annotations

from citylake.llm.sampling import in_share


def test_tiny_shares_still_choose_rows(spark):
    rows = spark.range(400_000)
    assert rows.where(in_share(1.0, "id")).count() == 400_000 and rows.where(in_share(0.0, "id")).count() == 0
    assert 1800 < rows.where(in_share(0.005, "id")).count() < 2200
    assert 5 < spark.range(200_000_000).where(in_share(1e-7, "id")).count() < 50
