"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, all other words are
lower-cased. Every window of ``window`` successive template tokens is hashed and joined with the
windows of the benchmark. Matches that lie on one diagonal (the same distance between place in the
document and place in the question) form one passage. Its slots must be consistent: each value of
the question stands for one value in the document. Two values may become the same one.

A window that is mostly slots says little as a template, so it is hashed with its values. So is a
question shorter than a window, as a whole: both are found where they are copied word for word.

Documents only emit windows whose hash occurs in the benchmark. That set of hashes goes to the tasks
while it has at most ``max_sent`` entries of eight bytes; a larger benchmark is joined with all
windows in a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # template tokens in a window
MIN_SHARE = 0.5  # share of a question's windows that a document must hold
MAX_SENT = 4_000_000  # hashes sent to the tasks, 32 MB

# Units that count as one when they follow a number.
UNITS = frozenset("""% $ € £ km m cm mm mi miles mile meters metres kilometers feet ft inches inch kg g mg lb pounds
tons l ml liters litres gallons s sec seconds minutes min hours hour h days day weeks week months years year dollars
cents euros percent degrees mph kmh""".split())

# Words, numbers, signs of units, and marks behind which a capital letter begins a sentence.
_TOKEN = re.compile(r"[^\W\d_][^\W_]*|\d+(?:[.,]\d+)*|[%$€£]|[.!?:\n\"“»„(]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD, _NUMBER, _CAPITAL, _MARK, _UNIT, _SIGN = map(np.uint64, range(6))  # kinds of tokens
_KIND = np.uint64(7)  # the lowest bits of a token's code hold its kind


def _hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode()) & ~int(_KIND)


_SLOTS = {kind: np.uint64(_hash(name)) for kind, name in ((_NUMBER, "<number>"), (_CAPITAL, "<name>"), (_SIGN, "<unit>"))}


class _Codes(dict):
    """Code of each token: the hash of its lower-case form, and its kind."""

    def __missing__(self, token: str) -> int:
        word = token.lower()
        if token[0].isdigit():
            kind = _NUMBER
        elif token in "%$€£":
            kind = _SIGN
        elif not token[0].isalpha():
            kind = _MARK
        elif word in UNITS:
            kind = _UNIT
        else:
            kind = _CAPITAL if token[0].isupper() and len(token) > 1 else _WORD
        if len(self) > 300_000:
            self.clear()
        code = self[token] = _hash(word) | int(kind)
        return code


_CODES = _Codes()


def _template(text: str, before: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each token but marks: hash in the template, hash of the word, whether it is a slot, and its number.

    ``before`` is the kind of the token in front of the text.
    """
    tokens = _TOKEN.findall(text)
    codes = np.fromiter(map(_CODES.__getitem__, tokens), np.uint64, len(tokens))
    kind = codes & _KIND
    words = codes ^ kind
    hashes = words.copy()
    before = np.append(before, kind[:-1])
    name = (kind == _CAPITAL) & (before != _MARK)
    unit = (kind == _SIGN) | (kind == _UNIT) & (before == _NUMBER)
    number = kind == _NUMBER
    for mask, slot in ((number, _NUMBER), (name, _CAPITAL), (unit, _SIGN)):
        hashes[mask] = _SLOTS[slot]
    real = np.flatnonzero(kind != _MARK)
    return hashes[real], words[real], (number | name | unit)[real], real


def _rolled(hashes: np.ndarray, size: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of each ``size`` successive tokens, or only of those that begin ``at`` some places."""
    count = len(hashes) - size + 1 if at is None else len(at)
    rolled = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        rolled = (rolled ^ (hashes[i:i + count] if at is None else hashes[at + i])) * _FACTOR
        rolled ^= rolled >> np.uint64(29)
    return rolled


def _windows(
    text: str, size: int, wanted: np.ndarray | None, short: tuple[int, ...] = (), before: np.uint64 = _MARK
) -> list[dict]:
    """Windows of ``size`` tokens, and of each ``short`` size; only ``wanted`` hashes if given."""
    if wanted is not None and not len(wanted):
        return []
    hashes, words, is_slot, number = _template(text, before)
    found = []  # hash, place, size and whether the values are part of the hash

    def keep(rolled: np.ndarray, at: np.ndarray, size: int, literal: bool) -> None:
        if wanted is not None:
            known = wanted[np.minimum(np.searchsorted(wanted, rolled), len(wanted) - 1)] == rolled
            rolled, at = rolled[known], at[known]
        found.extend((w, p, size, literal) for w, p in zip(rolled.view(np.int64).tolist(), at.tolist(), strict=True))

    if len(hashes) >= size:
        slots = np.append(0, np.cumsum(is_slot))
        mostly_slots = 2 * (slots[size:] - slots[:-size]) >= size
        at = np.flatnonzero(~mostly_slots)
        keep(_rolled(hashes, size)[at], at, size, False)
        if len(at) < len(mostly_slots):
            at = np.flatnonzero(mostly_slots)
            keep(_rolled(words, size, at), at, size, True)
    for n in short:
        if len(words) >= n:
            keep(_rolled(words, n), np.arange(len(words) - n + 1), n, True)
    if not found:
        return []
    places = [(m.start(), m[0]) for m in _TOKEN.finditer(text)]
    return [{"window": w, "place": p, "start": places[number[p]][0], "literal": literal, "tokens": n,
             "slots": [] if literal else [places[number[q]][1] for q in range(p, p + n) if is_slot[q]]}
            for w, p, n, literal in found]


def _question_windows(text: str, size: int) -> list[dict]:
    """All windows of a question; one that is shorter than a window is a window of its own.

    What stands before the question decides whether its first token is a name or unit, so the first
    window has a form for each case.
    """
    tokens = sum(t[0].isalnum() or t in "%$€£" for t in _TOKEN.findall(text))
    if tokens < size:
        return _windows(text, size, None, (tokens,)) if tokens else []
    others = (w for before in (_WORD, _NUMBER) for w in _windows(text, size, None, before=before) if not w["place"])
    return [*_windows(text, size, None), *others]


_TYPE = pa.list_(pa.struct([("window", pa.int64()), ("place", pa.int32()), ("start", pa.int32()),
                            ("literal", pa.bool_()), ("tokens", pa.int32()), ("slots", pa.list_(pa.string()))]))
_DDL = "array<struct<window:long,place:int,start:int,literal:boolean,tokens:int,slots:array<string>>>"


def _window_rows(df: DataFrame, key: str, text: str, windows: Callable[[str], list[dict]]) -> DataFrame:
    """A row for each of the ``windows`` of a text: key, window, place, start, literal, tokens, slots."""
    cut = lambda texts: pa.array([windows(t.as_py() or "") for t in texts], _TYPE)
    return df.select(key, F.inline(F.arrow_udf(cut, _DDL)(F.col(text))))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, min_share: float = MIN_SHARE, max_sent: int = MAX_SENT,
) -> DataFrame:
    """One row per question found in a document.

    Columns: ``doc_id``, ``item_id``, ``start`` (character where the match begins), ``share`` (of the
    question's windows that the document holds) and ``changed`` (whether a number, name or unit
    differs). Documents without a leak have no row. Null and empty texts match nothing; repeated rows
    give one result. A question of fewer than ``window`` tokens is found wherever its words follow each
    other. The share is that of all windows or, where it is higher and at least half of the windows
    are templates, that of the templates: few words between many names are no question. Only the benchmark's hashes reach the driver, and only up to ``max_sent``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    questions = _window_rows(items, "item_id", "text", lambda t: _question_windows(t, window)).distinct()
    hashes = questions.select("window").distinct().limit(max_sent + 1)
    known = hashes.toArrow().column("window").to_numpy()
    small = len(known) <= max_sent
    wanted = spark.sparkContext.broadcast(np.sort(known.view(np.uint64))) if small else None
    short = tuple(r.tokens for r in questions.where(F.col("tokens") < window).select("tokens").distinct().collect())
    template = lambda place: F.when(~F.col("literal"), F.col(place))
    sizes = questions.groupBy("item_id").agg(
        F.count_distinct("place").alias("windows"), F.count_distinct(template("place")).alias("templates"))
    questions = questions.select("window", "item_id", F.col("place").alias("item_place"), F.col("slots").alias("asked"))

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    cut = lambda t: _windows(t, window, None if wanted is None else wanted.value, short)
    found = _window_rows(named, "doc_id", "text", cut).join(questions, "window")
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("asked").alias("q"), F.col("slots").alias("d")))))
    passages = found.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("diagonal")).agg(
        F.min("start").alias("start"), F.collect_set("item_place").alias("held"),
        F.collect_set(template("item_place")).alias("held_templates"), pairs.alias("pairs"))
    consistent = F.size(F.array_distinct("pairs.q")) == F.size("pairs")
    # Words added or left out move the rest of a question to another diagonal. A window of the question
    # counts once, however often the document repeats it.
    distinct = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places)))).alias(places)
    whole = passages.where(consistent).groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"), distinct("held"), distinct("held_templates"),
        F.max(F.exists("pairs", lambda p: p["q"] != p["d"])).alias("changed"))
    of_all = F.col("held") / F.col("windows")
    share = F.when(2 * F.col("templates") >= F.col("windows"),
                   F.greatest(of_all, F.col("held_templates") / F.col("templates"))).otherwise(of_all)
    return whole.join(sizes, "item_id").withColumn("share", share).where(F.col("share") >= min_share).select(
        "doc_id", "item_id", "start", "share", "changed")
