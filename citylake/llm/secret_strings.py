"""Find secrets in texts with patterns and character Markov models, in SQL functions only.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Beyond these, two
first-order Markov models over characters, one of random strings and one of ordinary identifiers,
score every long token: a token is a secret if the random model makes it more likely by a set margin
per character. The models are counted from labelled samples and held as one array of the
log-likelihood ratio of each character pair, bounded by the alphabet.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"  # tokens that the models score
# Numbers of records and rows of few characters look random pair by pair, but hide nothing.
RECORD_ID = r"(^|[^0-9A-Za-z])[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
MIN_DIFFERENT = 8  # different characters in a token that the models may call a secret
KINDS = ("assign", "access", "hex", "random")  # their order breaks ties of spans that start together
MIN_ASSIGNED = 12  # characters of an assigned value
MARGIN = 0.5  # mean log-likelihood ratio of a character pair from which on a token is a secret

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_STATES = len(ALPHABET) + 1  # the first state stands for any other character
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans (start, kind, end) of all matches, leftmost first; ``keep`` tests a whole match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        spans = F.concat(state["spans"], F.array(span))
        if keep is not None:
            spans = F.when(keep(pair["match"]), spans).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    found = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns, ordered by start and kind."""
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= MIN_ASSIGNED
    return F.array_sort(F.concat(
        _spans(text, ASSIGN, "assign", long_value), _spans(text, ACCESS, "access"), _spans(text, HEX, "hex")))


def fit_models(samples: DataFrame, backoff: float = 5.0) -> list[float]:
    """Log-likelihood ratio of each character pair from labelled samples (``token``, ``is_secret``).

    The chance of a character after another is counted, with ``backoff`` further counts spread like
    the label's characters overall, so that rare contexts fall back to these. The pairs are counted
    in Spark; the driver gets one number for each pair of the alphabet and label. Null tokens, null
    labels and tokens of one character add nothing; without any sample each ratio is zero.
    """
    token = F.col("token")
    at = F.explode(F.sequence(F.lit(1), F.length(token) - 1))
    state = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, 1))
    usable = samples.where((F.length(token) > 1) & F.col("is_secret").isNotNull())
    counts = usable.select("token", "is_secret", at.alias("i")).groupBy(
        "is_secret", state(F.col("i")).alias("a"), state(F.col("i") + 1).alias("b")).count()
    seen = np.zeros((2, _STATES, _STATES))
    for row in counts.collect():
        seen[int(row[0]), row[1], row[2]] = row[3]
    overall = (seen.sum(axis=1) + 0.5) / (seen.sum(axis=(1, 2)) + 0.5 * _STATES)[:, None]
    chance = (seen + backoff * overall[:, None, :]) / (seen.sum(axis=2) + backoff)[:, :, None]
    return np.log(chance[1] / chance[0]).round(5).ravel().tolist()


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs; zero for a single character."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")  # folded to one literal
    states = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with(states, F.slice(states, 2, F.length(token)), lambda a, b: F.get(table, a * _STATES + b))
    total = F.aggregate(pairs, F.lit(0.0), lambda sum_, x: sum_ + F.coalesce(x, F.lit(0.0)))
    return total / F.greatest(F.length(token) - 1, F.lit(1))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", margin: float = MARGIN) -> DataFrame:
    """Add ``secrets``: spans (start, kind, end) in characters, ordered by start and kind.

    ``kind`` indexes KINDS. All pattern spans stay; tokens that the models find are added where they
    overlap none of these, unless they are UUIDs or repeat a few characters. A null text counts as empty. One pass over whole texts without a shuffle.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    varied = lambda match: F.size(F.array_distinct(F.split(match, ""))) >= MIN_DIFFERENT
    random = _spans(whole, TOKEN, "random", lambda match: (
        randomness(match, ratios) > margin) & varied(match) & ~match.rlike(RECORD_ID))
    found = docs.withColumn("_known", pattern_spans(whole)).withColumn("_random", random)
    apart = F.filter("_random", lambda r: ~F.exists(
        "_known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    merged = F.array_sort(F.concat("_known", apart))
    return found.withColumn("secrets", merged).drop("_known", "_random")


def redact(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``placeholder``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        longer = F.concat(state["text"], gap, F.lit(placeholder))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], longer).otherwise(state["text"]).alias("text"))

    done = F.aggregate(spans, start, cut,
                       lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def harvest_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples from documents: matches of the patterns as secrets, plain words as identifiers.

    The patterns label a value that follows a secret's name, an access key or a hexadecimal string.
    Ordinary identifiers are the longer runs of letters, and names as people give them to files and
    versions: two successive words of a text, joined with a date or a number that their hash gives.
    """
    value = F.transform(F.regexp_extract_all(F.col(text), F.lit(ASSIGN), F.lit(0)),
                        lambda match: F.regexp_extract(match, ASSIGN, 1))
    secrets = F.concat(F.filter(value, lambda v: F.length(v) >= MIN_ASSIGNED),
                       F.regexp_extract_all(F.col(text), F.lit(ACCESS), F.lit(0)))
    words = F.regexp_extract_all(F.col(text), F.lit(r"\b[A-Za-z_-]{6,}\b"), F.lit(0))

    def dated(word: Column, after: Column) -> Column:
        chance = F.pmod(F.xxhash64(word, after), F.lit(7200))
        mark = F.when(chance % 2 == 0, "_").otherwise("-")
        day = F.date_format(F.date_add(F.lit("2008-01-01").cast("date"), chance.cast("int")), "yyyy-MM-dd")
        number = F.when(chance % 3 == 0, day).when(chance % 3 == 1, F.replace(day, F.lit("-"))).otherwise(
            F.concat(F.lit("v"), (chance % 100).cast("string")))
        return F.concat(word, mark, number, mark, F.coalesce(after, F.lit("")))

    names = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), dated)
    return docs.select(F.explode(secrets).alias("token"), F.lit(True).alias("is_secret")).unionByName(
        docs.select(F.explode(F.concat(words, names)).alias("token"), F.lit(False).alias("is_secret")))
