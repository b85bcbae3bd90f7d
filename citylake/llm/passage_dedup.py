"""Remove passages that stand in several documents, by hashing their lines.

Each line is a unit; lines are also cut at the ends of sentences, and long sentences behind words
chosen by their hash, so a passage is found wherever it was pasted. Units are normalised (case,
punctuation and white space don't count) and hashed. Of equal units the earliest ranked one stays and
all others are repeats. Runs of successive repeats are anchors: each is compared word by word with the
text around the occurrence that stays, as a passage may begin and end inside a sentence. What then has
at least ``min_words`` words is removed; of shorter repeats, only whole lines of 20 words or more are.
A text that repeats one word has no places to cut and is only found as a whole.
"""

from __future__ import annotations

import re
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.config import checkpoint_alone

MIN_WORDS = 40  # words of the shortest run that is removed although it begins or ends inside a line
LINE_WORDS = 20  # words of the shortest repeat of whole lines that is removed; unrelated texts share shorter ones
ANCHOR_WORDS = 8  # words in whole units of a run; shorter ones recur by chance
EDGE_WORDS = 4  # words of a unit that tells where the run was copied from
LONG_SENTENCE = 16  # words of the longest sentence that is one unit
REACH = 64  # words by which a run can grow on each side

_UNIT = re.compile(r"[^\n.!?]+[.!?]*")
# ASCII letters and digits and all other characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_UNITS = "array<struct<start:int,end:int,words:int,high:long,low:long>>"
_UNIT_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()),
                                 ("high", pa.int64()), ("low", pa.int64())]))
_BESIDE_TYPE = pa.list_(pa.struct([("at", pa.int32()), ("left", pa.bool_()), ("words", pa.binary())]))
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("run", pa.int32())]))


def _cuts(words: list[bytes]) -> list[int]:
    """Bounds of a long sentence's parts; they depend on the words beside them alone."""
    marks = [crc32(w) & 7 == 0 for w in words]
    return [0, *(i + 1 for i in range(1, len(words) - 1) if marks[i] and not marks[i - 1]), len(words)]


def _units(text: str) -> list[tuple[int, int, int, bytes]]:
    units = []
    for m in _UNIT.finditer(text):
        words = m[0].encode().translate(_WORD_BYTES).split()
        if len(words) > LONG_SENTENCE:
            ends = [w.end() for w in _WORD.finditer(text, m.start(), m.end())]
            for first, last in pairwise(_cuts(words)):
                units.append((ends[first - 1] if first else m.start(), ends[last - 1] if last < len(words) else m.end(),
                              last - first, xxhash.xxh3_128_digest(b" ".join(words[first:last]))))
        elif words:
            units.append((m.start(), m.end(), len(words), xxhash.xxh3_128_digest(b" ".join(words))))
    return units


def _cut_units(texts: pa.Array) -> pa.Array:
    found = [_units(t.as_py() or "") for t in texts]
    flat = [u for units in found for u in units]
    start, end, words, digests = zip(*flat) if flat else ((), (), (), ())
    halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
    columns = [pa.array(c, pa.int32()) for c in (start, end, words)] + [pa.array(halves[:, i]) for i in (0, 1)]
    bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=list(_UNIT_TYPE.value_type)))


def _beside(text: str, at: int, left: bool) -> list[tuple[int, int]]:
    """Hash and far end of each of the ``REACH`` words before or behind an offset, the nearest first."""
    size = 16 * REACH
    while True:
        low, high = (max(0, at - size), at) if left else (at, min(len(text), at + size))
        words = list(_WORD.finditer(text, low, high))
        if len(words) > REACH or high - low < size:  # else the last word may be a part of one
            break
        size *= 4
    words = (words[::-1] if left else words)[:REACH]
    return [(crc32(w[0].encode().translate(_WORD_BYTES)), w.start() if left else w.end()) for w in words]


def _words_beside(texts: pa.Array, places: pa.Array) -> pa.Array:
    out = []
    for text, wanted in zip(texts, places, strict=True):
        text = text.as_py()
        out.append([{**p, "words": np.array([h for h, _ in _beside(text, p["at"], p["left"])], dtype="<u4").tobytes()}
                    for p in wanted.as_py()])
    return pa.array(out, _BESIDE_TYPE)


def _whole_lines(text: str, start: int, end: int) -> tuple[int, int]:
    """The part of a span that consists of whole lines; it may be empty."""
    if _WORD.search(text, text.rfind("\n", 0, start) + 1, start):
        start = text.find("\n", start, end) + 1 or end
    stop = text.find("\n", end)
    if _WORD.search(text, end, len(text) if stop < 0 else stop):
        end = max(start, text.rfind("\n", start, end))
    return start, end


def _grown(text: str, runs: list[dict], min_words: int) -> list[dict]:
    """Spans to remove: runs with the words around them that equal those around the kept occurrence."""
    spans: list[dict] = []
    for n, run in enumerate(runs):
        bounds = {True: run["start"], False: run["end"]}
        for edge in run["edges"]:
            left, kept = edge["left"], np.frombuffer(edge["words"], dtype="<u4").tolist()
            for (own, far), other in zip(_beside(text, edge["pos"], left), kept):
                if own != other:
                    break
                bounds[left] = (min if left else max)(bounds[left], far)
        if spans and bounds[True] < spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], bounds[False])
        else:
            spans.append({"start": bounds[True], "end": bounds[False], "run": n})
    words = lambda start, end: sum(1 for _ in _WORD.finditer(text, start, end))
    removed = []
    for s in spans:
        least = min_words
        if words(s["start"], s["end"]) < min_words:
            least = min(LINE_WORDS, min_words)
            s["start"], s["end"] = _whole_lines(text, s["start"], s["end"])
        s["words"] = words(s["start"], s["end"])
        if s["words"] >= least:
            removed.append(s)
    return removed


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with the struct ``_key`` (id and a hash of the text) and ``_text`` in place of id and text."""
    key = F.struct(F.col(doc_id).alias("doc_id"), F.hash(text).alias("version"))
    return docs.select(key.alias("_key"), F.col(text).alias("_text"), *[c for c in docs.columns if c not in (doc_id, text)])


def _repeated_runs(keyed: DataFrame) -> DataFrame:
    """Runs of successive repeated units: _key, run, start, end, first_doc_id and edges.

    An edge is a place (``pos``) in the run and the same place (``at``) in the text that it was copied
    from. Units are counted before they are shuffled, and only repeated ones are joined back.
    """
    cut = F.arrow_udf(_cut_units, _UNITS)
    units = keyed.select("_key", F.posexplode(cut("_text")).alias("unit", "u")).select("_key", "unit", "u.*")
    firsts = units.groupBy("high", "low").agg(
        F.min(F.struct("_key", "unit", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # The third condition makes Spark shuffle both sides for the join, so it can split a very common unit.
    mixed = lambda side: F.col(f"{side}.high").bitwiseXOR(F.col(f"{side}.low"))
    same = (F.col("u.high") == F.col("f.high")) & (F.col("u.low") == F.col("f.low")) & (mixed("u") == mixed("f"))
    repeats = units.alias("u").join(firsts.alias("f"), same).where(
        F.struct("u._key", "u.unit") != F.struct("first._key", "first.unit")).select("u._key", "u.unit", "u.start", "u.end", "words", "first")
    # Successive units of one run differ from their rank among the document's repeats by a constant.
    run = F.col("unit") - F.dense_rank().over(Window.partitionBy("_key").orderBy("unit"))

    def edge(pos: str, left: bool) -> Column:
        source = F.struct("unit", F.lit(left).alias("left"), F.col(pos).alias("pos"), F.col("first._key").alias("source"),
                          F.col(f"first.{pos}").alias("at"))
        return (F.min if left else F.max)(F.when(F.col("words") >= EDGE_WORDS, source))

    return repeats.withColumn("run", run).dropDuplicates(["_key", "unit"]).groupBy("_key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
        F.min_by("first._key.doc_id", F.struct(-F.col("words"), "unit")).alias("first_doc_id"),
        F.array_compact(F.array(edge("start", True), edge("end", False))).alias("edges")).where(
        F.col("words") >= ANCHOR_WORDS).drop("words")


def _with_passages(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """``_keyed`` documents and their ``_passages``, null or an array of start, end, words and first_doc_id."""
    keyed = _keyed(docs, doc_id, text)
    runs = checkpoint_alone(_repeated_runs(keyed.select("_key", "_text")))
    edges = runs.select("_key", "run", F.explode("edges").alias("e")).select("_key", "run", "e.*")
    # A document is asked once for each place, however many copies there are.
    places = edges.select("source", "at", "left").distinct().groupBy(F.col("source").alias("_key")).agg(
        F.collect_list(F.struct("at", "left")).alias("places"))
    beside = F.arrow_udf(_words_beside, "array<struct<at:int,left:boolean,words:binary>>")
    kept = keyed.select("_key", "_text").join(places, "_key").select(
        F.col("_key").alias("source"), F.inline(beside("_text", "places"))).dropDuplicates(["source", "at", "left"])
    compared = edges.join(kept, ["source", "at", "left"]).groupBy("_key", "run").agg(
        F.collect_list(F.struct("left", "pos", "words")).alias("edges"))
    none = F.array().cast("array<struct<left:boolean,pos:int,words:binary>>")
    found = runs.drop("edges").join(compared, ["_key", "run"], "left").groupBy("_key").agg(F.array_sort(F.collect_list(
        F.struct("start", "end", F.coalesce("edges", none).alias("edges"), "first_doc_id"))).alias("_runs"))

    def grow(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([r.as_py() and _grown(t.as_py(), r.as_py(), min_words) for t, r in zip(texts, runs, strict=True)],
                        _SPAN_TYPE)

    grown = F.arrow_udf(grow, "array<struct<start:int,end:int,words:int,run:int>>")
    bare = F.transform("_runs", lambda r: F.struct(r["start"], r["end"], r["edges"]))
    joined = keyed.join(found, "_key", "left").withColumn("_spans", grown("_text", bare))
    passage = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["words"].alias("words"),
                                 F.get("_runs.first_doc_id", s["run"]).alias("first_doc_id"))
    return joined.withColumn("_passages", F.transform("_spans", passage)).drop("_runs", "_spans")


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per passage to remove: ``doc_id``, ``start``, ``end`` (characters), ``words``, ``first_doc_id``.

    Documents rank by id, units by their place in the document; ``first_doc_id`` holds the kept
    occurrence of the passage's longest unit. Documents without repeats, null and empty texts have no
    row. Rows that share id and text count as one document, rows that share only the id as several.
    Documents without an id rank before all others.
    """
    found = _with_passages(docs.select(doc_id, text), doc_id, text, min_words)
    return found.select("_key", F.inline("_passages")).distinct().select(
        "_key.doc_id", "start", "end", "words", "first_doc_id")


def _without(docs: DataFrame, text: str, cut: Column) -> DataFrame:
    """Cut sorted spans from the text and add ``kept_spans``."""
    whole = F.col(text)
    cut = F.coalesce(cut, F.array().cast("array<struct<start:int,end:int>>"))
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda s: s["end"]))
    ends = F.concat(F.transform(cut, lambda s: s["start"]), F.array(F.length(whole)))
    kept = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: s["start"] < s["end"])
    pieces = F.transform(kept, lambda s: F.substring(whole, s["start"] + 1, s["end"] - s["start"]))
    return docs.withColumn("kept_spans", F.when(whole.isNotNull(), kept)).withColumn(
        text, F.when(F.size(cut) > 0, F.array_join(pieces, "")).otherwise(whole))


def remove_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without ``passages``; ``kept_spans`` holds the original offsets of what remains.

    All documents and columns stay. A text without passages stays as it is, with one span; a null
    text keeps a null and no spans. Ids must tell texts apart, as passages name them by id alone.
    """
    spans = passages.groupBy(F.col("doc_id").alias(doc_id)).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    return _without(docs.drop("kept_spans").join(spans, doc_id, "left"), text, F.col("_cut")).drop("_cut")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``remove_passages`` of all ``repeated_passages`` of ``docs``, in one go and for any ids."""
    found = _with_passages(docs.drop("kept_spans"), doc_id, text, min_words)
    cut = F.transform("_passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))
    named = found.withColumn(doc_id, F.col("_key.doc_id")).withColumnRenamed("_text", text)
    return _without(named, text, cut).select(*[c for c in docs.columns if c != "kept_spans"], "kept_spans")
