"""Write pages as WARC archives and read them back by verified record boundaries.

Writing: each page is one record. Spark's text writer puts the record terminator behind each row, so
its part files are valid uncompressed WARC files, written in parallel with Spark's own commit.

Reading: archives are split at every record magic. A payload can hold it too, so these are only
candidates. Each candidate's header gives the offset of its successor; starting at the beginning of
the file, pointer jumping keeps the records that can be reached, and all others are parts of a
payload. Most candidates point at the next one, so such runs are contracted to one node first and
the jumps run over few nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir

MIN_SHARED = 100  # bytes of the smallest payload that is stored once for all equal ones
MAX_SENT = 100_000  # repeated payloads whose digests are sent to all tasks, 10 MB
_END = "\r\n\r\n"
# Begins every record. Its first character stands in it only once: of longer separators that repeat their own
# beginning, as the blank line before a record does, the text reader loses some that lie across two splits.
_MAGIC = "WARC/1.1\r\n"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks would end it and become percent codes."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one WARC record for each page into new files under ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a response
    and the others are revisit records that refer to it and hold no payload. A null payload is empty.
    Rows that repeat the smallest id are all responses; a page without an id is a response whose
    record has no page number.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha2(F.col("payload").cast("binary"), 256)).withColumn("bytes", F.octet_length("payload"))
    firsts = own.where((F.col("bytes") >= MIN_SHARED) & F.col("page_id").isNotNull()).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "first")
    ensure_checkpoint_dir(pages.sparkSession)
    firsts = firsts.checkpoint()
    if firsts.count() <= MAX_SENT:
        firsts = F.broadcast(firsts)  # else the payloads themselves are shuffled by digest
    joined = own.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    headers = F.concat(
        F.lit(_MAGIC), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END))
    joined.select(F.concat(headers, block).alias("value")).write.option("lineSep", _END).text(path)


def _header(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two magics: file, row, body. The same files give the same rows.

    A file's first stretch is what stands before its first magic, so it is empty.
    """
    return spark.read.option("lineSep", _MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("body"))


def _parsed(stretches: DataFrame) -> DataFrame:
    """Replace ``body`` by its size and what its record header and payload say."""
    head = F.when(F.col("body").contains(_END), F.substring_index("body", _END, 1))
    split = stretches.withColumn("head", head).withColumn("head_bytes", F.octet_length("head") + len(_END))
    split = split.withColumn("length", _header(F.col("head"), "Content-Length").try_cast("long"))
    block = F.substring(F.col("body").cast("binary"), F.col("head_bytes") + 1, F.col("length").cast("int"))
    split = split.withColumn("block", block)
    http = F.when(_header(F.col("head"), "Content-Type").startswith("application/http"),
                  F.substring_index(F.col("block").cast("string"), _END, 1))
    http_bytes = F.coalesce(F.octet_length(http) + len(_END), F.lit(0))
    payload = F.substring(F.col("block"), http_bytes + 1, F.octet_length("block"))
    return split.select(
        *[c for c in stretches.columns if c != "body"], F.octet_length("body").cast("long").alias("size"),
        "head_bytes", "length", _header(F.col("head"), "WARC-Type").alias("record_type"),
        _header(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _header(F.col("head"), "WARC-Target-URI").alias("target_uri"),
        _header(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        _header(F.col("head"), "WARC-Payload-Digest").alias("declared_digest"),
        _header(http, "Content-Length").try_cast("long").alias("declared_bytes"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))


def _reached(runs: DataFrame) -> DataFrame:
    """Runs on the chain from each file's start, with the offset where the chain enters them.

    ``runs``: file, run, at, next, one row for each candidate. Each round doubles the number of runs
    a pointer spans, so the rounds follow the logarithm of the number of false boundaries in a file.
    """
    ends = runs.groupBy("file", "run").agg(F.max("next").alias("next"))
    landing = runs.select("file", F.col("at").alias("next"), F.col("run").alias("to_run"))
    jumps = ends.join(landing, ["file", "next"]).select("file", "run", "to_run", F.col("next").alias("to_at")).checkpoint()
    reached = runs.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    known, count = -1, 0
    while jumps.count():
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("to_run").alias("run"), F.col("to_at").alias("entry"))
        reached = reached.unionByName(further).distinct().checkpoint()
        known, count = count, reached.count()
        if count == known:
            break
        second = jumps.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("run2"), F.col("to_at").alias("at2"))
        jumps = jumps.join(second, ["file", "to_run"]).select(
            "file", "run", F.col("run2").alias("to_run"), F.col("at2").alias("to_at")).checkpoint()
    return reached


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the uncompressed WARC 1.1 files under ``path``.

    Columns: file, at (offset), record_type, record_id, target_uri, refers_to, declared_digest,
    declared_bytes (of the full payload, from the HTTP header), payload_bytes and payload_digest
    (SHA-256 of the bytes that the archive holds). Record magic inside a payload makes no record. A
    file is read up to its first damaged header. Only header fields, sizes and digests are shuffled;
    payloads are read a second time where a false boundary had split them.
    """
    ensure_checkpoint_dir(spark)
    order = Window.partitionBy("file").orderBy("row")
    # A stretch's record begins at the magic before it, and offsets are running sums.
    before = F.sum(F.col("size") + len(_MAGIC)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = _parsed(_stretches(spark, path)).withColumn("at", F.coalesce(before, F.lit(0)) - len(_MAGIC))
    placed = placed.withColumn(
        "next", F.col("at") + len(_MAGIC) + F.col("head_bytes") + F.col("length") + len(_END))
    breaks = F.coalesce((F.lag("next").over(order) != F.col("at")).cast("int"), F.lit(1))
    runs = placed.withColumn("breaks", breaks).withColumn("run", F.sum("breaks").over(order)).drop("breaks").checkpoint()

    on_chain = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)) & F.col("record_type").isNotNull()
    marked = runs.join(_reached(runs), ["file", "run"], "left").withColumn("owner", F.when(on_chain, F.col("at")))
    records = marked.where("owner is not null")
    split = records.where(F.col("size") < F.col("head_bytes") + F.col("length"))
    fields = ["file", "at", "record_type", "record_id", "target_uri", "refers_to", "declared_digest", "declared_bytes",
              "payload_bytes", "payload_digest"]
    if split.isEmpty():
        return records.select(*fields)
    last = F.last("owner", ignorenulls=True).over(order)
    parts = marked.withColumn("owner", last).join(
        split.select("file", F.col("at").alias("owner")), ["file", "owner"], "left_semi").select("file", "row", "owner")
    bodies = _stretches(spark, path).join(parts, ["file", "row"]).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("row", "body"))).alias("parts"))
    joined = _parsed(bodies.select("file", F.col("owner").alias("at"), F.array_join("parts.body", _MAGIC).alias("body")))
    whole = records.where(F.col("size") >= F.col("head_bytes") + F.col("length"))
    return whole.select(*fields).unionByName(joined.select(*fields))
