"""Mine phrases that stand together more often than their parts, per language.

Phrases grow by one word a round. A round counts how often each frequent unit (a word, then a frequent
pair, then a frequent triple) is followed by each word. Units and words are ranked by frequency: the
tile of the most frequent ones is a dense array whose cells are counted by address; all other pairs
are sorted and counted as coordinates. Spark adds the counts of all tasks, and the frequent pairs are
the ranked units of the next round. A phrase is only counted where both its ends, without the last and
without the first word, are frequent; a filter of fixed size tells that, and its rare errors only
count phrases that turn out to be infrequent.

Words and phrases are 64-bit hashes, in which the language takes part, until the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir
from citylake.llm.shingles import mixed, multipliers

LONGEST = 4  # words of the longest phrase
MIN_COUNT = 30
COVERED = 80  # a longer phrase with this share of the uses, in percent, replaces the shorter one
BEST = 2000  # phrases of each language
TILE_SIDE = 2048  # units and words of the dense tile
FILTER_BITS = 27  # the filter of frequent units takes 2**27 bits, 16 MB
PENDING = 4_000_000  # pairs that a task counts at once
SLICE_BYTES = 4 << 20

_LEFT, _RIGHT = multipliers(2, 14)
_BREAK = "."  # stands for all signs that end a piece
# Lower-cases A-Z, and turns ends of pieces into _BREAK and tabs into spaces.
_BYTES = bytes(range(256)).lower().translate(bytes.maketrans(b",;:!?\n\v\f\r\t", _BREAK.encode() * 9 + b" "))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each phrase from the hashes of its beginning and its last word."""
    return np.maximum(mixed(left * _LEFT + right * _RIGHT), 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """(language, words) of texts of one language; the word ``_BREAK`` stands between two pieces."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            if text.is_valid:
                texts.setdefault(lang, []).append(text.as_buffer().to_pybytes())
                sizes[lang] += len(texts[lang][-1])
                if sizes[lang] > SLICE_BYTES:
                    yield lang, _words(texts.pop(lang))
                    sizes[lang] = 0
        for lang, own in texts.items():
            yield lang, _words(own)


def _words(texts: list[bytes]) -> pa.Array:
    mark = _BREAK.encode()
    spaced = mark.join(texts).translate(_BYTES).replace(mark, b" %b " % mark)
    words = pc.ascii_split_whitespace(pa.array([spaced], pa.large_binary()).cast(pa.large_string())).flatten()
    return words.filter(pc.not_equal(words, ""))


def _hashes(lang: str, words: list[str]) -> np.ndarray:
    """Hashes of words of one language; zero for the end of a piece."""
    own = np.uint64(xxhash.xxh64_intdigest(lang, 1))
    hashes = np.maximum(mixed(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) ^ own), 1)
    return np.where(np.array([w == _BREAK for w in words], dtype=bool), np.uint64(0), hashes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _slices(batches):
        coded = words.dictionary_encode()
        hashes = _hashes(lang, coded.dictionary.to_pylist())
        counts = np.bincount(coded.indices.to_numpy(), minlength=len(hashes))
        yield pa.record_batch(
            [pa.array(hashes.view(np.int64)), pa.array([lang] * len(hashes), pa.string()),
             coded.dictionary.cast(pa.string()), pa.array(counts)], names=["id", "lang", "word", "n"]).filter(pa.array(hashes != 0))


@dataclass(frozen=True)
class _Units:
    """The frequent units of a round: a filter of all, and the most frequent ones, sorted by hash."""

    bits: np.ndarray
    top: np.ndarray

    def holds(self, ids: np.ndarray) -> np.ndarray:
        at = ids >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool) & (ids != 0)

    def rank(self, ids: np.ndarray) -> np.ndarray:
        """Place of each id among the most frequent units, or -1."""
        if not len(self.top):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.top, ids), len(self.top) - 1)
        return np.where(self.top[at] == ids, at, -1)


def _frequent_units(units: DataFrame) -> Broadcast:
    """``units`` (id, n) in the form that tasks look them up in; its size is fixed."""
    at = F.shiftrightunsigned("id", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    words = units.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    top = units.orderBy(F.desc("n"), "id").limit(TILE_SIDE).select("id").toArrow().column("id").to_numpy()
    return units.sparkSession.sparkContext.broadcast(_Units(bits.view(np.uint64), np.sort(top.view(np.uint64))))


class _PairCounts:
    """Counts of pairs (unit, next word): dense for the most frequent of both, by sorted coordinates else."""

    def __init__(self, units: _Units, words: _Units):
        self.units, self.words = units, words
        self.dense = np.zeros((TILE_SIDE, TILE_SIDE), dtype=np.int64)
        self.pending: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        row, column = self.units.rank(left), self.words.rank(right)
        inside = (row >= 0) & (column >= 0)
        self.dense += np.bincount(row[inside] * TILE_SIDE + column[inside], minlength=TILE_SIDE**2).reshape(self.dense.shape)
        self.pending.append((left[~inside], right[~inside]))
        self.size += len(self.pending[-1][0])

    def sparse(self) -> pa.RecordBatch:
        left, right = (np.concatenate([p[i] for p in self.pending] or [np.zeros(0, np.uint64)]) for i in (0, 1))
        self.pending, self.size = [], 0
        _, first, counts = np.unique(joined(left, right), return_index=True, return_counts=True)
        return _pairs(left[first], right[first], counts)

    def tile(self) -> pa.RecordBatch:
        row, column = np.nonzero(self.dense)
        return _pairs(self.units.top[row], self.words.top[column], self.dense[row, column])


def _pairs(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(counts)],
                           names=["unit", "word", "n"])


def _longer(docs: DataFrame, length: int, units: Broadcast, words: Broadcast, min_count: int) -> DataFrame:
    """Frequent phrases of ``length`` words as (id, unit, word, n), from the frequent units one word shorter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _PairCounts(units.value, words.value)
        for lang, tokens in _slices(batches):
            coded = tokens.dictionary_encode()
            hashes = _hashes(lang, coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            unit, whole = hashes, hashes != 0
            for i in range(1, length - 1):
                whole = whole[:-1] & (hashes[i:] != 0)
                unit = joined(unit[:-1], hashes[i:])
            frequent = units.value.holds(unit) & whole
            both = frequent[:-1] & frequent[1:]
            counts.add(unit[:-1][both], hashes[length - 1:][both])
            if counts.size > PENDING:
                yield counts.sparse()
        yield counts.sparse()
        yield counts.tile()

    name = F.arrow_udf(lambda unit, word: pa.array(joined(*(
        c.to_numpy(zero_copy_only=False).view(np.uint64) for c in (unit, word))).view(np.int64)), "long")
    pairs = docs.mapInArrow(count, "unit long, word long, n long").groupBy("unit", "word").agg(F.sum("n").alias("n"))
    return pairs.where(F.col("n") >= min_count).select(name("unit", "word").alias("id"), "unit", "word", "n").checkpoint()


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its uses), ``l`` and ``r`` (uses of the
    two parts at the cut with the lowest score, the earliest of equal ones), ``n`` (words of the
    language) and ``score``, ``2000000 a div (l + r)``. Phrases don't reach over ``. , ; : ! ?`` or line
    ends, and A-Z are lower-cased. Phrases of under ``min_count`` uses don't count, nor those with 80 % or
    more of their uses inside one longer such phrase. Equal scores rank by more uses, then by text.

    A null ``lang`` is ``und``; a null text has no words. Repeated rows count each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    named = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = named.mapInArrow(_count_words, "id long, lang string, word string, n long").groupBy("id").agg(
        F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = words.where(F.col("n") >= min_count)

    sent = first = _frequent_units(common.select("id", "n"))
    # Per phrase its hash, uses and parts: (hash, number of the first word, number of words).
    part = lambda id_, start, size: F.struct(id_.alias("id"), F.lit(start).alias("start"), F.lit(size).alias("size"))
    known = common.select("id", "n", F.array(part(F.col("id"), 0, 1)).alias("parts"))
    uses, phrases = [common.select("id", "n")], []
    for length in range(2, LONGEST + 1):
        found = _longer(named, length, sent, first, min_count)
        sent = _frequent_units(found)
        uses.append(found.select("id", "n"))
        known = _with_parts(found, known, length).checkpoint()
        phrases.append(known.withColumn("length", F.lit(length)))
    every = phrases[0]
    for further in phrases[1:]:
        every = every.unionByName(further)
    counts = uses[0]
    for further in uses[1:]:
        counts = counts.unionByName(further)
    return _ranked(every, counts, common, totals, best)


def _with_parts(found: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """(id, n, parts) of phrases: the parts of their beginning, and those that end with the last word."""

    def ending(parts: pa.Array, word: pa.Array) -> pa.Array:
        last = word.to_numpy(zero_copy_only=False).view(np.uint64)
        single = pc.list_flatten(parts).to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(last), length - 1)
        ids = [last]
        for start in range(length - 2, -1, -1):
            unit = single[:, start]
            for i in range(start + 1, length - 1):
                unit = joined(unit, single[:, i])
            ids.append(joined(unit, last))
        return pa.FixedSizeListArray.from_arrays(pa.array(np.stack(ids, axis=1).ravel().view(np.int64)), length).cast(
            pa.list_(pa.int64()))

    words = F.transform(F.array_sort(F.filter("parts", lambda p: p["size"] == 1), lambda a, b: a["start"] - b["start"]),
                        lambda p: p["id"])
    joined_up = found.join(shorter.select(F.col("id").alias("unit"), "parts"), "unit").withColumn(
        "ends", F.arrow_udf(ending, "array<long>")(words, F.col("word")))
    new = F.transform("ends", lambda id_, i: F.struct(
        id_.alias("id"), (F.lit(length - 1) - i).alias("start"), (i + 1).alias("size")))
    return joined_up.select("id", "n", F.concat("parts", new).alias("parts"))


def _ranked(phrases: DataFrame, uses: DataFrame, words: DataFrame, totals: DataFrame, best: int) -> DataFrame:
    inner = phrases.select(F.col("id").alias("phrase_id"), F.col("n").alias("a"), "length", F.inline("parts")).join(
        uses, "id")
    inside = inner.where("size > 1 and size < length").groupBy("id").agg(F.max("a").alias("longer"))

    cut = F.when(F.col("start") == 0, F.col("size")).when(
        F.col("start") + F.col("size") == F.col("length"), F.col("start"))  # the words before the cut
    sides = inner.where(F.col("size") < F.col("length")).withColumn("cut", cut).where("cut is not null").groupBy(
        "phrase_id", "a", "cut").agg(F.max(F.when(F.col("start") == 0, F.col("n"))).alias("l"),
                                     F.max(F.when(F.col("start") > 0, F.col("n"))).alias("r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    scored = sides.groupBy("phrase_id", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    left = scored.withColumnRenamed("phrase_id", "id").join(inside, "id", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a")))

    text = inner.where("size = 1").join(words.select("id", "lang", "word"), "id").groupBy("phrase_id").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("start", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    ranked = left.join(text.withColumnRenamed("phrase_id", "id"), "id").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", F.col("total").alias("n"), "low.score")
