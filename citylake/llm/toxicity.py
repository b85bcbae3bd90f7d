"""Score texts for toxicity with a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and stems with any ending, that stand in toxic
documents and hardly in others. Its terms form a trie. A Levenshtein automaton walks the trie with a
word and accepts it if it is a term with few edits; its states are determinised when they are first
met, so a known prefix costs one lookup for each character. Words that clean labelled documents use
are no misspellings. Terms in quotation marks or next to a word of reporting are mentions and count
less than those that are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir
from citylake.llm.sampling import in_share

SAMPLE_DOCUMENTS = 20_000  # labelled documents, about, that the lexicon is learned from
STEM_LENGTHS = (4, 12)  # characters of the shortest and longest stem
MIN_SUPPORT = 0.01  # share of the toxic sample documents that a term must stand in
MIN_PRECISION = 0.9  # share of a term's uses that must stand in toxic documents
THRESHOLD = 0.3  # score from which on a text is called toxic

EDIT_LENGTHS = (5, 9)  # characters of a term from which on one edit, and a second, are allowed
MENTION_FACTOR = 0.25  # weight of a quoted or reported term
CONTEXT_WORDS = 4  # words before a term that may report it
CONTEXT_CHARACTERS = 80  # distance at which quotation marks still enclose a term
REPORTING = frozenset("""said says quote quoted quotes wrote writes word words term phrase slur insult reported
sagte wort zitat schrieb dit mot cité écrit dijo palabra cita escribió""".split())
_OPENING, _CLOSING = "\"“„«‘", "\"”“»’"

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights (0 to 1).

    ``stems`` match with any ending, also misspelled. ``edited`` weighs words that differ from a term
    by a few edits; without an entry they weigh as much as the term. ``ordinary`` words never match by
    edits.
    """

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    edited: dict[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()


class TermMatcher:
    """Levenshtein automaton over the trie of a lexicon's terms, determinised on demand."""

    def __init__(self, lexicon: Lexicon, cached_words: int = 300_000):
        self.lexicon, self.cached_words = lexicon, cached_words
        self.children: list[dict[str, int]] = [{}]
        self.word_at: dict[int, tuple[int, str]] = {}  # node: (edits allowed, word)
        self.stem_at: dict[int, tuple[int, str]] = {}  # node: (edits allowed, stem)
        self.reach = [0]  # most edits that any word below a node allows
        for word in lexicon.words:
            edits = sum(len(word) >= n for n in EDIT_LENGTHS)
            self.word_at[self._add(word, edits)] = (edits, word)
        for stem in lexicon.stems:
            edits = sum(len(stem) >= n for n in EDIT_LENGTHS)
            self.stem_at[self._add(stem, edits)] = (edits, stem)
        self._restart()

    def _add(self, term: str, edits: int) -> int:
        node = 0
        self.reach[0] = max(self.reach[0], edits)
        for c in term:
            if c not in self.children[node]:
                self.children[node][c] = len(self.children)
                self.children.append({})
                self.reach.append(0)
            node = self.children[node][c]
            self.reach[node] = max(self.reach[node], edits)
        return node

    def _restart(self) -> None:
        self.states: dict[tuple, int] = {}
        self.members: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.ends: list[str | None] = []  # the nearest word of each accepting state
        self.open: list[float] = []  # weight of the stem that ends in each state
        self.near: list[tuple[int, str] | None] = []  # edits and name of the nearest misspelled stem
        self.known: dict[str, float] = {}
        self.chunks: dict[str, bool] = {}
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state that holds ``nodes`` (edits by node) and what skipped characters reach."""
        queue = list(nodes.items())
        while queue:
            node, edits = queue.pop()
            if edits > nodes[node]:
                continue
            for child in self.children[node].values():
                if edits + 1 <= self.reach[child] and edits + 1 < nodes.get(child, 99):
                    nodes[child] = edits + 1
                    queue.append((child, edits + 1))
        key = tuple(sorted(nodes.items()))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            ends = [(e, self.word_at[n][1]) for n, e in key if n in self.word_at and e <= self.word_at[n][0]]
            self.ends.append(min(ends)[1] if ends else None)
            stems = [(e, self.stem_at[n][1]) for n, e in key if n in self.stem_at and e <= self.stem_at[n][0]]
            self.open.append(max((self.lexicon.stems[s] for e, s in stems if not e), default=0.0))
            self.near.append(min((s for s in stems if s[0]), default=None))
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.members[state]:
            if edits < self.reach[node]:
                after[node] = min(after.get(node, 99), edits + 1)  # a character too many
            for own, child in self.children[node].items():
                cost = edits + (own != c)
                if cost <= self.reach[child]:
                    after[child] = min(after.get(child, 99), cost)
        target = self._state(after)
        self.steps[state][c] = target
        return target

    def holds_term(self, chunk: str) -> bool:
        """Whether any word of ``chunk``, lower-case text without white space, matches a term."""
        found = self.chunks.get(chunk)
        if found is None:
            if len(self.chunks) > self.cached_words:
                self.chunks = {}
            found = self.chunks[chunk] = any(map(self._match, _WORD.findall(chunk)))
        return found

    def weight(self, word: str) -> float:
        """Weight of the best term that lower-case ``word`` matches, or zero."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > self.cached_words or len(self.members) > self.cached_words:
                self._restart()
            found = self.known[word] = self._match(word)
        return found

    def nearest(self, word: str) -> tuple[str | None, float]:
        """The term that ``word`` is or misspells, and the weight of the stem it begins with.

        A misspelled stem counts where ``word`` neither is near a whole word nor begins with a stem.
        """
        state, stem, near = self.start, 0.0, None
        for c in word:
            following = self.steps[state].get(c)
            state = self._step(state, c) if following is None else following
            stem = max(stem, self.open[state])
            if (found := self.near[state]) and (near is None or found < near):
                near = found
            if not self.members[state]:
                break
        return self.ends[state] or (near[1] if near and not stem else None), stem

    def _match(self, word: str) -> float:
        term, stem = self.nearest(word)
        if term is None or term != word and word in self.lexicon.ordinary:
            return stem
        own = self.lexicon.words.get(term) or self.lexicon.stems[term]
        return max(stem, own if term == word else self.lexicon.edited.get(term, own))


def _is_mention(text: str, start: int, end: int) -> bool:
    """Whether a term stands between quotation marks or behind a word of reporting."""
    before, after = text[max(0, start - CONTEXT_CHARACTERS):start], text[end:end + CONTEXT_CHARACTERS]
    opened = max(before.rfind(c) for c in _OPENING) > max(before.rfind(c) for c in _CLOSING if c != '"')
    if opened and any(c in after for c in _CLOSING) and (before.count('"') % 2 or any(c in before for c in _OPENING[1:])):
        return True
    return any(w.lower() in REPORTING for w in _WORD.findall(before)[-CONTEXT_WORDS:])


def score_text(text: str, matcher: TermMatcher) -> float:
    """1 less the product of what each used term leaves; of all mentions only the strongest counts."""
    if not any(map(matcher.holds_term, set(text.lower().split()))):
        return 0.0
    weight = matcher.weight
    clean, mention = 1.0, 0.0
    for m in _WORD.finditer(text):
        if w := weight(m[0].lower()):
            if _is_mention(text, *m.span()):
                mention = max(mention, w * MENTION_FACTOR)
            else:
                clean *= 1 - w
    return 1 - clean * (1 - mention)


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([list(set(_WORD.findall((t.as_py() or "").lower()))) for t in texts], pa.list_(pa.string()))


def _merged(counts: Iterable[tuple[str, int, int]]) -> dict[str, float]:
    """Of terms that begin alike, the longest that still has most of the shorter one's uses."""
    precise = {term: (toxic, toxic / (toxic + clean + 1)) for term, toxic, clean in counts}
    chosen, covered = {}, set()
    for term in sorted(precise, key=lambda t: (len(t), t)):
        if any(term[:n] in covered for n in range(1, len(term))):
            continue
        covered.add(term)
        best = term
        while longer := [t for t in precise if len(t) == len(best) + 1 and t.startswith(best)
                         and precise[t][0] >= 0.9 * precise[best][0]]:
            best = longer[0]
        chosen[best] = precise[best][1]
    return chosen


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    sample_documents: int = SAMPLE_DOCUMENTS, min_support: float = MIN_SUPPORT, min_precision: float = MIN_PRECISION,
) -> Lexicon:
    """Lexicon from documents with a 0/1 ``label``, on a sample of about ``sample_documents`` labels.

    The sampled labels are sent to the tasks that read the texts. Words are counted in Spark. The
    driver gets the terms that reach ``min_support``, and the sample's words that are few edits from a
    term. Without toxic documents the lexicon is empty. A document with several labels counts as toxic
    if one of them is; missing ids and labels don't count, and null texts have no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        (F.max(label) == 1).alias("toxic"))
    share = min(1.0, sample_documents / max(1, labels.count()))
    chosen = labels.where(in_share(share, doc_id))
    rows = docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id)
    distinct = F.arrow_udf(_distinct_words, "array<string>")
    # Of copies of a document one is enough to learn from.
    rows = rows.select("toxic", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), distinct("text").alias("words"))
    rows = rows.dropDuplicates(["toxic", "digest"]).select("toxic", "words").checkpoint()
    size, every = rows.agg(F.count_if("toxic"), F.count(F.lit(1))).first()
    if not size:
        return Lexicon()
    words = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).checkpoint()
    low, high = STEM_LENGTHS
    ends = F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high)))
    stems = F.when(F.length("word") >= low, F.transform(ends, lambda n: F.left("word", n)))
    whole = F.concat("word", F.lit("$"))  # no word holds this sign
    terms = words.select("toxic", "clean", F.explode(F.concat(F.array(whole), F.coalesce(stems, F.array()))).alias("term"))
    # So many uses that, by chance, not one word would have them all in toxic documents.
    least = math.log(10 * words.count() + 10) / math.log((every + 1) / size)
    strong = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (F.col("toxic") >= max(least, min_support * size)) & (F.col("toxic") >= min_precision * (F.col("toxic") + F.col("clean"))))
    chosen = _merged((r.term, r.toxic, r.clean) for r in strong.collect())
    lexicon = Lexicon({t[:-1]: w for t, w in chosen.items() if t[-1] == "$"}, {t: w for t, w in chosen.items() if t[-1] != "$"})

    def misspelled(batch: pa.Array) -> pa.Array:
        matcher = TermMatcher(lexicon)
        nearest = ((w, matcher.nearest(w)[0]) for w in batch.to_pylist())
        return pa.array([term if term != w else None for w, term in nearest], pa.string())

    alike = words.withColumn("term", F.arrow_udf(misspelled, "string")("word")).where("term is not null").collect()
    # Where ordinary words look like a term, so will others that the sample doesn't hold.
    uses = {t: [sum(r[i] for r in alike if r.term == t) for i in ("toxic", "clean")] for t in {r.term for r in alike}}
    weights = lexicon.stems | lexicon.words
    edited = {t: weights[t] * (toxic + 1) / (toxic + clean + 1) for t, (toxic, clean) in uses.items()}
    return Lexicon(lexicon.words, lexicon.stems, edited, frozenset(r.word for r in alike if r.clean))


@lru_cache(maxsize=1)
def _matcher(sent: Broadcast) -> TermMatcher:
    """The matcher of a process, with the states and words it has met in earlier tasks."""
    return TermMatcher(sent.value)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to each document; null and empty texts score zero.

    One pass over whole texts without a shuffle; the lexicon is sent once to each executor.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(texts: pa.Array) -> pa.Array:
        matcher = _matcher(sent)
        return pa.array([score_text(t.as_py() or "", matcher) for t in texts], pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")(F.col(text)))
