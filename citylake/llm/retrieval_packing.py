"""Pack documents into training sequences next to related ones.

Documents are tokenised once. Whole windows of long documents are sequences of their own; what is
left of each document is shorter than a window and is packed by lexical retrieval: an inverted index
with BM25 weights, in shards of a bounded number of documents, gives for each seed document the most
similar unused ones, and these fill its window greedily. Shards follow content: a tree of two-way
splits, learned from a sample, leads documents of similar words to the same shard or to the next one. The document that overflows a window is cut
and its rest seeds the next one, so only the last window of a shard stays open; it is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citylake.config import ensure_checkpoint_dir
from citylake.llm.text_batches import in_slices, utf8_bytes

WINDOW = 4096  # tokens in a sequence
END_ID = 2  # closes each document
SHARD_DOCUMENTS = 1000  # documents in one shard of the index
SHARD_SAMPLE = 64  # documents for each shard that the tree is learned from
MAX_SAMPLE = 200_000  # documents in the whole sample, 51 MB of sketches
SKETCH = 64  # dimensions of a document's sketch
K1, B = 1.2, 0.75  # BM25: saturation of term counts, weight of the document length
_CACHED_WORDS = 300_000  # words whose ids a task's process keeps, and as many that it used before them

_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªºµ")  # their lower case is one letter too
_ONLY_LETTERS = f"^[{_LETTERS}]+$"

_PIECES = pa.list_(pa.struct([("doc_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                              ("ids_crc32", pa.int64()), ("ids", pa.binary())]))
_PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class _WordTokenizer:
    """Token ids of texts, from the ids of their words.

    White space always ends a token of this vocabulary, and so do ASCII marks behind a letter. Each word
    is therefore encoded once, in lower case and without its closing marks, and kept while it is in use.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def _learn(self, letters: list[str], others: list[str]) -> None:
        """Add the ids of words; those of lower-case letters go in groups, told apart by their closing token."""
        groups = [letters[i:i + 256] for i in range(0, len(letters), 256)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, e in zip(groups, encoded, strict=True):
            ids = np.array(e.ids, dtype="<u4")
            ends = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            self.ids.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for word, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.ids[word] = np.array(e.ids, dtype="<u4").tobytes()

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        stem = pc.utf8_rtrim(distinct, string.punctuation)
        plain = pc.match_substring_regex(stem, _ONLY_LETTERS)
        marks = pc.if_else(plain, pc.utf8_ltrim(distinct, _LETTERS), "")
        stem = pc.if_else(plain, pc.utf8_lower(stem), distinct)
        # Each distinct word is a stem and closing marks, which may be empty.
        parts = pa.concat_arrays([stem, marks]).dictionary_encode()
        ids = self._ids_of(parts.dictionary)
        joined = pc.binary_join_element_wise(
            ids.take(parts.indices[:len(distinct)]), ids.take(parts.indices[len(distinct):]), pa.scalar(b"", ids.type))
        data, bounds = utf8_bytes(joined.take(coded.indices))
        ends = bounds[np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))].tolist()
        return [data[a:b].view("<u4") for a, b in zip([0, *ends], ends)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, as bytes."""
        strings = lambda array: array.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        names = strings(words)
        if len(self.ids) > _CACHED_WORDS:
            self.ids, self.older = {}, self.ids
        found = list(map(self.ids.get, names))
        for i in [i for i, known in enumerate(found) if known is None]:
            found[i] = self.older.get(names[i])
            if found[i] is not None:
                self.ids[names[i]] = found[i]
        missing = [i for i, known in enumerate(found) if known is None]
        new = words.take(pa.array(missing, pa.int64()))
        letters = pc.match_substring_regex(new, _ONLY_LETTERS)
        self._learn(strings(new.filter(letters)), strings(new.filter(pc.invert(letters))))
        for i in missing:
            found[i] = self.ids[names[i]]
        return pa.array(found, pa.large_binary())


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> _WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    return _WordTokenizer(path)


def _pieces(data: bytes, window: int) -> list[dict]:
    """Whole windows of a document, then its rest; only the rest needs its ids later."""
    size, pieces = len(data) // 4, []
    for start in range(0, size, window):
        part = data[4 * start:4 * (start + window)]
        full = len(part) == 4 * window
        pieces.append({"doc_tokens": size, "start": start, "length": len(part) // 4, "ids_crc32": zlib.crc32(part),
                       "ids": None if full else part})
    return pieces


def _terms(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, term) pairs of ``ids``, with their counts, ordered by document."""
    doc = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    keys, counts = np.unique(doc << 32 | np.concatenate(ids).astype(np.int64), return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def document_frequencies(pieces: DataFrame) -> tuple[np.ndarray, int, float]:
    """Documents that hold each term, number of documents and their mean length, over all ``pieces``.

    The result has one number for each token of the vocabulary, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, tokens = np.zeros(1 << 16, dtype=np.int64), 0, 0
        for batch in batches:
            for x in batch.column(0):
                ids = np.frombuffer(x.as_py(), dtype="<u4")
                if ids.max() >= len(found):
                    found = np.append(found, np.zeros(int(ids.max()) + 1, dtype=np.int64))
                found[ids] += 1  # once for each distinct id
                documents += 1
                tokens += len(ids)
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(held, [-1, -2])), pa.array(np.append(found[held], [documents, tokens]))],
                              names=["term", "n"])

    counts = pieces.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r.term: r.n for r in counts.collect()}
    documents, tokens = totals.pop(-1, 0), totals.pop(-2, 0)
    frequency = np.zeros(max(totals, default=0) + 1, dtype=np.int64)
    frequency[list(totals)] = list(totals.values())
    return frequency, documents, tokens / max(documents, 1)


@lru_cache(maxsize=1)
def _directions(terms: int) -> np.ndarray:
    """A fixed random direction for each term."""
    return np.random.default_rng(1).standard_normal((terms, SKETCH), dtype=np.float32)


def _sketches(ids: pa.Array, frequency: np.ndarray, documents: int) -> np.ndarray:
    """Sum of the directions of each document's terms, of length one; rare and repeated terms weigh more."""
    directions = _directions(len(frequency))
    idf = np.log((documents + 1) / (frequency + 1)).astype(np.float32)
    out = np.zeros((len(ids), SKETCH), dtype=np.float32)
    for row, x in zip(out, ids, strict=True):
        term, count = np.unique(np.frombuffer(x.as_py(), dtype="<u4"), return_counts=True)
        row += (idf[term] * (count * (K1 + 1) / (count + K1)).astype(np.float32)) @ directions[term]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)


class _ContentTree:
    """Two-way splits of sketches; the leaves, from left to right, hold successive shares of all documents."""

    def __init__(self, sample: np.ndarray, leaf_documents: int):
        self.normals, self.limits, self.children = [], [], []
        self.first, self.share = [], []  # by node: documents left of it, and in it, as shares of the sample
        todo = [(np.arange(len(sample)), 0, None)]
        while todo:
            members, before, parent = todo.pop()
            node = len(self.normals)
            if parent is not None:
                self.children[parent[0]][parent[1]] = node
            normal, limit = self._split(sample[members]) if len(members) > leaf_documents else (None, 0.0)
            self.normals.append(np.zeros(SKETCH, dtype=np.float32) if normal is None else normal)
            self.limits.append(limit)
            self.children.append([node, node])  # a leaf leads to itself
            self.first.append(before / max(1, len(sample)))
            self.share.append(len(members) / max(1, len(sample)))
            if normal is not None:
                right = sample[members] @ normal > limit
                todo += [(members[right], before + np.count_nonzero(~right), (node, 1)), (members[~right], before, (node, 0))]
        self.normals, self.limits, self.children, self.first, self.share = map(
            np.array, (self.normals, self.limits, self.children, self.first, self.share))

    @staticmethod
    def _split(points: np.ndarray) -> tuple[np.ndarray | None, float]:
        """The plane between two clusters, found from the direction in which the points differ most."""
        centred = points - points.mean(axis=0)
        right = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1] > 0
        normal, limit = None, 0.0
        for _ in range(8):
            if right.all() or not right.any():
                break
            a, b = points[~right].mean(axis=0), points[right].mean(axis=0)
            normal, limit = b - a, float((b @ b - a @ a) / 2)
            right = points @ normal > limit
        return (None, 0.0) if right.all() or not right.any() else (normal, limit)

    def places(self, sketches: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Place of each document in the order of the leaves, from 0 to 1; ``chance`` spreads those of one leaf."""
        node = np.zeros(len(sketches), dtype=np.int64)
        while True:
            right = np.einsum("ij,ij->i", sketches, self.normals[node]) > self.limits[node]
            after = self.children[node, right.astype(np.int64)]
            if (after == node).all():
                return self.first[node] + chance * self.share[node]
            node = after


def _by_content(rests: DataFrame, frequency: np.ndarray, documents: int, shards: int) -> DataFrame:
    """Add ``shard``; a leaf with more documents than a shard holds is spread over several."""
    if shards == 1:
        return rests.withColumn("shard", F.lit(0).cast("long"))
    context = rests.sparkSession.sparkContext
    counts = context.broadcast((frequency, documents))
    sketch = lambda ids: pa.array([row.tobytes() for row in _sketches(ids, *counts.value)], pa.binary())
    wanted = min(MAX_SAMPLE, SHARD_SAMPLE * shards) / documents
    chance = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / (1 << 30)
    sample = rests.where(chance < wanted).select("row", F.arrow_udf(sketch, "binary")("ids").alias("sketch")).toArrow()
    points = np.frombuffer(b"".join(sample.sort_by("row").column("sketch").to_pylist()), dtype=np.float32)
    points = points.reshape(-1, SKETCH)
    tree = context.broadcast(_ContentTree(points, max(4, len(points) // (4 * shards))))

    def place(ids: pa.Array, chance: pa.Array) -> pa.Array:
        at = tree.value.places(_sketches(ids, *counts.value), chance.to_numpy(zero_copy_only=False))
        return pa.array(np.minimum((at * shards).astype(np.int64), shards - 1))

    # The sample was chosen by ``chance``, so leaves are spread by another hash.
    spread = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    return rests.withColumn("shard", F.arrow_udf(place, "long")("ids", spread))


class _Index:
    """BM25 postings of one shard, by term."""

    def __init__(self, ids: list[np.ndarray], frequency: np.ndarray, documents: int, mean_length: float):
        doc, term, count = _terms(ids)
        size = np.array([len(i) for i in ids])
        idf = np.log1p((documents - frequency[term] + 0.5) / (frequency[term] + 0.5))
        weight = idf * count * (K1 + 1) / (count + K1 * (1 - B + B * size[doc] / mean_length))
        self.own = np.searchsorted(doc, np.arange(len(ids) + 1))  # each document's terms
        distinct, term = np.unique(term, return_inverse=True)
        self.terms = term
        by_term = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[by_term], weight[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(len(distinct) + 1))
        self.count = len(ids)

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document of the shard for the seed's distinct terms."""
        terms = self.terms[self.own[seed]:self.own[seed + 1]]
        start, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.docs[at], weights=self.weights[at], minlength=self.count)


def _in_powers_of_two(window: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut an open window into sequences whose lengths are powers of two, the longest first."""
    left, parts = sum(end - start for _, start, end in window), []
    while left:
        take = 1 << (left.bit_length() - 1)
        left -= take
        part = []
        while take:
            doc, start, end = window[0]
            cut = min(end, start + take)
            part.append((doc, start, cut))
            take -= cut - start
            window = [(doc, cut, end), *window[1:]] if cut < end else window[1:]
        parts.append(part)
    return parts


def pack_shard(ids: list[np.ndarray], index: _Index, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, from, to) that hold every token once; each document is shorter than a window.

    A window's seed is the document that was cut at the end of the one before, or else the longest
    unused one. The unused documents follow by their score for the seed.
    """
    sizes = [len(i) for i in ids]
    unused = np.ones(len(ids), dtype=bool)
    longest_first = iter(np.argsort(-np.array(sizes), kind="stable").tolist())
    sequences, rest = [], None
    while True:
        if rest is None:
            seed = next((d for d in longest_first if unused[d]), None)
            if seed is None:
                return sequences
            rest = (seed, 0)
            unused[seed] = False
        score = np.where(unused, index.scores(rest[0]), -1.0)
        ranked = np.argsort(-score, kind="stable")[:np.count_nonzero(unused)]
        now, room = [], window
        for doc, start in chain([rest], ((d, 0) for d in ranked.tolist())):
            unused[doc] = False
            end = min(sizes[doc], start + room)
            now.append((doc, start, end))
            room -= end - start
            if not room:
                rest = (doc, end) if end < sizes[doc] else None
                break
        if room:  # all documents are used
            return sequences + _in_powers_of_two(now)
        sequences.append(now)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
    end_id: int = END_ID, shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence). Every token of every document lies in one
    piece. Null and empty texts consist of ``end_id`` alone; repeated rows are packed each. Sequences
    hold ``window`` tokens (a power of two) or a smaller power of two, so none needs padding.

    ``tokenizer_path`` is a vocabulary file that every executor can open, in which white space
    separates tokens.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two")
    ensure_checkpoint_dir(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def tokenise(texts: pa.Array) -> pa.Array:
        ids = _tokenizer(tokenizer_path)(texts)
        return pa.array([_pieces(i.tobytes() + end, window) for i in ids], _PIECES)

    udf = F.arrow_udf(lambda texts: in_slices(tokenise, texts),
                      "array<struct<doc_tokens:long,start:long,length:long,ids_crc32:long,ids:binary>>")
    pieces = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.inline(udf(F.col(text)))).checkpoint()
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    full = pieces.where("ids is null").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.lit(1 << 62) + F.col("row")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    rests = pieces.where("ids is not null").drop("ids_crc32", "length")
    frequency, documents, mean_length = document_frequencies(rests)
    statistics = docs.sparkSession.sparkContext.broadcast((frequency, documents, mean_length))
    shards = max(1, -(-documents // shard_documents))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        ids = [np.frombuffer(x.as_py(), dtype="<u4") for x in group.column("ids")]
        doc, before, total = (group.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))
        shard, rows = group.column("shard")[0].as_py(), []
        for n, sequence in enumerate(pack_shard(ids, _Index(ids, *statistics.value), window)):
            at = 0
            for d, start, stop in sequence:
                crc = zlib.crc32(ids[d][start:stop].tobytes())
                rows.append((doc[d], before[d] + start, stop - start, crc, total[d], shard << 32 | n, at))
                at += stop - start
        names = [c.split()[0] for c in _PACKED.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    sharded = _by_content(rests, frequency, documents, shards)
    return full.unionByName(sharded.groupBy("shard").applyInArrow(pack, _PACKED))
