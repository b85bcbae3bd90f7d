"""Rank all documents for each query item by weighted term matches, on a length-stratified index.

Documents enter a score only through the terms they hold and the normaliser m of their length. Each
shard of the index therefore groups its documents by equal m, and within such a stratum its postings
by term and term frequency: the impact of a term is computed once for each frequency, not for each
document. The highest impacts of a stratum bound the score of all its documents. A query visits strata
from the highest bound down and stops when no further one can reach its best documents.

All arithmetic is on integers, so results don't depend on how the documents are dealt to shards.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir
from citylake.llm.text_batches import in_slices

BEST = 10
LENGTH_WEIGHT = 75  # share of a document's length in its normaliser, in percent
SHARD_DOCUMENTS = 50_000
ITEMS_AT_ONCE = 20_000  # items sent to all tasks; more are searched in several passes

# Lower-cases A-Z and turns every ASCII character that can't stand in a term into a space.
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_COUNTED = pa.struct([("n", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary())])


def _terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text; white space at its ends leaves empty items."""
    clean = pa.array([t.as_py().translate(_TERM_BYTES) for t in texts.cast(pa.binary())], pa.binary())
    return pc.ascii_split_whitespace(clean.cast(pa.string()))


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Per text: its number of terms, and which terms of ``vocabulary`` it holds how often (32-bit numbers)."""
    lists = _terms(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    is_term = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[index]
    known = pc.fill_null(pc.index_in(coded.dictionary, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)[index]
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), sizes)
    total = np.bincount(text[is_term], minlength=len(texts))
    held, counts = np.unique(text[known >= 0] << 32 | known[known >= 0], return_counts=True)
    bounds = np.searchsorted(held >> 32, np.arange(len(texts) + 1)).tolist()
    term, counts = (held & 0xFFFFFFFF).astype("<i4"), counts.astype("<i4")
    rows = [{"n": n, "terms": term[a:b].tobytes(), "counts": counts[a:b].tobytes()}
            for n, a, b in zip(total.tolist(), bounds, bounds[1:], strict=False)]
    return pa.array(rows, _COUNTED)


@dataclass(frozen=True)
class Queries:
    """Items as (terms, repeats of each), numbered, and the weight of each term."""

    items: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray


class Shard:
    """Postings of some documents, by term, stratum and term frequency."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray,
                 weights: np.ndarray):
        self.ids = ids
        normalisers, stratum = np.unique(m, return_inverse=True)
        self.strata = len(normalisers)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order].astype(np.int64)
        at = stratum[self.doc]
        # One impact for each term, stratum and frequency.
        new_pair = np.append(True, (term[1:] != term[:-1]) | (at[1:] != at[:-1]))[:len(term)]
        group = np.flatnonzero(new_pair | np.append(True, tf[1:] != tf[:-1])[:len(term)])
        impact = weights[term[group]] * (1_000_000_000 * tf[group] // (1000 * tf[group] + 8 * normalisers[at[group]]))
        self.impact = np.repeat(impact, np.diff(np.append(group, len(term)))).astype(np.float64)  # below 2**53: exact
        # Impacts don't fall with the frequency, so the last one of a term and stratum is their highest.
        self.first = np.flatnonzero(new_pair)
        self.last = np.append(self.first[1:], len(term)) if len(term) else self.first
        self.stratum, self.highest = at[self.first], self.impact[self.last - 1]
        self.of_term = np.searchsorted(term[self.first], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, repeats: np.ndarray, least: float, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that can be among the ``best``; ``least`` is the score to reach so far."""
        start, stop = self.of_term[terms], self.of_term[terms + 1]
        pairs = _ranges(start, stop)
        times = np.repeat(repeats, stop - start).astype(np.float64)
        bound = np.bincount(self.stratum[pairs], weights=self.highest[pairs] * times, minlength=self.strata)
        order = np.argsort(-bound, kind="stable")
        scores, ids, done, step = np.zeros(0), np.zeros(0, dtype=np.int64), 0, 8
        while done < len(order) and bound[order[done]] >= max(least, 1):
            visited = np.zeros(self.strata, dtype=bool)
            visited[order[done:done + step]] = True
            chosen = visited[self.stratum[pairs]]
            first, last = self.first[pairs[chosen]], self.last[pairs[chosen]]
            postings = _ranges(first, last)
            total = np.bincount(self.doc[postings], weights=self.impact[postings] * np.repeat(times[chosen], last - first))
            found = np.flatnonzero(total >= max(least, 1))
            scores, ids = keep_best(np.append(scores, total[found]), np.append(ids, self.ids[found]), best)
            if len(scores) == best:
                least = max(least, scores[-1])
            done, step = done + step, 2 * step
        return scores, ids


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start`` to ``stop``, one range after the other."""
    size = stop - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def keep_best(scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` highest scores with their ids, equal scores by ascending id."""
    order = np.lexsort((ids, -scores))[:best]
    return scores[order], ids[order]


def _search_pass(docs: DataFrame, items: list[tuple], best: int, shard_documents: int) -> DataFrame:
    """Best documents of each of ``items`` (id, text): item, doc_id, score, as each task finds them."""
    spark = docs.sparkSession
    lists = _terms(pa.array([text or "" for _, text in items], pa.string())).to_pylist()
    counted = [Counter(filter(None, terms)) for terms in lists]
    vocabulary = sorted(set().union(*counted))
    number = {t: i for i, t in enumerate(vocabulary)}
    sent = spark.sparkContext.broadcast(pa.array(vocabulary, pa.string()))

    count = F.arrow_udf(lambda texts: in_slices(lambda part: count_terms(part, sent.value), texts),
                        "struct<n:long,terms:binary,counts:binary>")
    index = docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*").where("n > 0").checkpoint()

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(sent.value), dtype=np.int64)
        for batch in batches:
            for terms in batch.column(0):
                found[np.frombuffer(terms.as_py(), dtype="<i4")] += 1
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(held), pa.array(found[held])], names=["term", "df"])

    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    for row in index.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        frequency[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()],
                       dtype=np.int64)
    queries = spark.sparkContext.broadcast(Queries(
        [(np.array([number[t] for t in c], dtype=np.int64), np.array(list(c.values()))) for c in counted], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = queries.value.items, queries.value.weights
        top = [(np.zeros(0), np.zeros(0, dtype=np.int64))] * len(items)
        for part in _shards(batches, shard_documents):
            ids, n = (part.column(c).to_numpy() for c in ("doc_id", "n"))
            terms, counts = (part.column(c).to_pylist() for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(ids)), [len(t) // 4 for t in terms])
            m = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * documents // length
            shard = Shard(ids, m, doc, np.frombuffer(b"".join(terms), dtype="<i4"),
                          np.frombuffer(b"".join(counts), dtype="<i4"), weights)
            for i, (terms, repeats) in enumerate(items):
                scores, found = top[i]
                least = scores[-1] if len(scores) == best else 0
                more, further = shard.search(terms, repeats, least, best)
                top[i] = keep_best(np.append(scores, more), np.append(found, further), best)
        item = np.repeat(np.arange(len(top)), [len(s) for s, _ in top])
        yield pa.record_batch([pa.array(item), pa.array(np.concatenate([i for _, i in top])),
                               pa.array(np.concatenate([s for s, _ in top]).astype(np.int64))],
                              names=["item", "doc_id", "score"])

    return index.where("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")


def _shards(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.Table]:
    """Runs of batches with about ``documents`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= documents:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def rank_documents(
    docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", doc_id: str = "doc_id",
    text: str = "text", best: int = BEST, shard_documents: int = SHARD_DOCUMENTS, items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """Per item its ``best`` documents: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z
    lower-cased. A term weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))`` among N documents with terms,
    of which df hold it; with ``tf`` occurrences it adds the weight times
    ``1000000000 tf div (1000 tf + 8 m)`` for each time it stands in the item, where m is 25 plus 75
    times the document's length over the mean length. Equal scores rank by ascending id.

    Items that share no term with any document, and null or empty ones, have no row. Repeated rows of
    either side count and rank each; documents without an id count but are not returned. Ids of
    documents are whole numbers. The items are sent to all tasks, in passes of ``items_at_once``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    passes = max(1, -(-queries.count() // items_at_once))
    results = []
    for number in range(passes):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number
        rows = [tuple(r) for r in queries.where(mine).collect()]
        if not rows:
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = _search_pass(named, rows, best, shard_documents).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = docs.sparkSession.createDataFrame(
            [(i, row[0]) for i, row in enumerate(rows)], f"item long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        results.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return queries.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                       F.lit(0).cast("long").alias("score"))
    found = results[0]
    for further in results[1:]:
        found = found.unionByName(further)
    return found
