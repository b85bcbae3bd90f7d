"""Archives are read back as written, also where payloads hold record boundaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from citylake.llm.warc_archive import read_archive, write_archive

FAKE = ("\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Type: application/http\r\n"
        "Content-Length: 4\r\n\r\nfake")


@pytest.mark.parametrize("split", ["128m", "700b", "311b", "64b"])
def test_round_trip(spark, tmp_path, split):
    r = random.Random(2)
    pages = [None, "", "\r\n\r\n", "é" * 60, f"start{FAKE}", f"{FAKE}{FAKE}end{FAKE}", "x\r\n\r\nWARC/1.1\r\n", "plain" * 500,
             "x\r\n\r\nWARC/1.1", "x\r\n\r\nWARC/1.1\r\nWARC/1.1\r\ny", "x\r\n\r\nWARC/1.1WARC/1.1\r\n", "WARC/1.1\r\n",
             "plain" * 500, "short", "short", "a" * 99 + "\r\n\r\n\r\n"]
    pages += ["".join(r.choices(["text ", FAKE, "\r\n", "é", "WARC/1.1", "\r\n\r\nWARC/1.1"], k=r.randrange(40))) for _ in range(40)]
    rows = [(i, f"http://host/{i}\r\nX: y" if i % 3 else None, p) for i, p in enumerate(pages)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), str(tmp_path / "a"))
        records = read_archive(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(records) == len(pages)
    first = {}
    for i, p in enumerate(pages):
        first.setdefault(p, i)
    for record in records:
        i = int(record.record_id[10:-1])
        payload = (pages[i] or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        assert (record.declared_digest, record.declared_bytes) == (f"sha256:{digest}", len(payload))
        if len(payload) >= 100 and first[pages[i]] != i:
            assert (record.record_type, record.refers_to) == ("revisit", f"<urn:page:{first[pages[i]]}>")
        else:
            assert (record.record_type, record.payload_digest, record.payload_bytes) == ("response", digest, len(payload))


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archive(spark, str(tmp_path / "a")).count() == 0
