"""Quality rules on repetition inside a document.

A suffix array over a document's words, with the longest common prefix of its neighbours, finds
every maximal repeated word sequence. The longest sequence that starts at a word and occurs again
is the larger of the two prefixes its suffix shares with its neighbours, so the union of these
spans is the union over all longest-common-prefix intervals. A document is rejected when such
repeats cover too much of it or when one of them is too long.

All documents of a slice share one array: a word's symbol carries its document, and each document
ends in a symbol of its own, so no repeat crosses a boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.text_batches import count_flagged, in_slices, utf8_bytes

WINDOW = 3  # words of the short window whose repeats are counted as n_repeat_words
MIN_REPEAT = 15  # shorter repeats, such as a slogan or a signature, don't count against a document
MAX_SHARE = 0.3  # largest share of a document's words that repeats may cover
MAX_REPEAT = 150  # longest repeat, in words

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_WORD_CHARACTER = ((_BYTES & 0xC0) != 0x80) & ~_SPACE  # counts a character at its first byte
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))

_RESULT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("repeat_share", pa.float64()), ("longest_repeat", pa.int64()),
    ("repeated_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_share double, "
        "longest_repeat long, repeated_spans array<struct<start:int,end:int>>")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest sequence that starts there and occurs elsewhere too.

    Prefix doubling orders the suffixes; only suffixes still tied with another are sorted again.
    The last symbol, and the last of each document, must be unique.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(heads, n))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(heads, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    ranks, length = [rank.astype(np.int32)], 1
    while len(tied):
        group = rank[tied]
        keys = group * n + rank[tied + length]
        resort = np.argsort(keys, kind="stable")
        tied, keys, group = tied[resort], keys[resort], group[resort]
        index = np.arange(len(tied))
        first_of_group = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), index, 0))
        new_head = np.append(True, keys[1:] != keys[:-1])
        first_of_key = np.maximum.accumulate(np.where(new_head, index, 0))
        order[group + index - first_of_group] = tied
        rank[tied] = group + first_of_key - first_of_group
        ranks.append(rank.astype(np.int32))
        sizes = np.diff(np.append(np.flatnonzero(new_head), len(tied)))
        tied = tied[np.repeat(sizes > 1, sizes)]
        length *= 2
    a, b = order[:-1], order[1:]
    alike = np.flatnonzero(symbols[a] == symbols[b])
    a, b = a[alike], b[alike]
    common = np.zeros(len(alike), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        common += (ranks[level][a + common] == ranks[level][b + common]).astype(np.int64) << level
    repeats = np.zeros(n, dtype=np.int64)
    repeats[a] = common
    repeats[b] = np.maximum(repeats[b], common)
    return repeats


def _covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Positions inside a repeat of at least ``least`` words."""
    starts = np.flatnonzero(repeats >= least)
    change = np.zeros(len(repeats) + 1, dtype=np.int64)
    change[starts] += 1
    np.add.at(change, starts + repeats[starts], -1)
    return np.cumsum(change[:-1]) > 0


def _encoded(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _measure(texts: pa.Array, min_repeat: int) -> pa.Array:
    n = len(texts)
    data, bounds = utf8_bytes(texts)

    lines = pc.split_pattern(texts, "\n")
    line_doc = np.repeat(np.arange(n), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    lines = lines.flatten()
    with_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy(zero_copy_only=False) > 0
    line_doc, line_id = line_doc[with_word], _encoded(lines)[with_word]
    distinct = np.unique(line_doc * (len(lines) + 1) + line_id) // (len(lines) + 1)
    dup_lines = np.bincount(line_doc, minlength=n) - np.bincount(distinct, minlength=n)

    words = pc.ascii_split_whitespace(texts)
    word_doc = np.repeat(np.arange(n), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    words = words.flatten()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # outer white space leaves empty ones
    word_doc, word_id = word_doc[real], _encoded(words)[real]
    n_words = np.bincount(word_doc, minlength=n)
    ends = np.cumsum(n_words + 1) - 1  # position of the symbol that ends each document
    starts = ends - n_words
    symbols = np.empty(len(word_doc) + n, dtype=np.int64)
    symbols[np.arange(len(word_doc)) + word_doc] = word_doc * (len(words) + 1) + word_id
    symbols[ends] = n * (len(words) + 1) + np.arange(n)

    repeats = longest_repeats(symbols)
    edges = np.append(starts, len(symbols))
    covered = _covered(repeats, min_repeat)
    change = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    span_start, span_end = change[::2], change[1::2]
    span_doc = np.searchsorted(ends, span_start)
    spans = pa.StructArray.from_arrays(
        [pa.array((x - starts[span_doc]).astype(np.int32)) for x in (span_start, span_end)], names=["start", "end"])
    span_bounds = np.concatenate([[0], np.cumsum(np.bincount(span_doc, minlength=n))]).astype(np.int32)
    columns = [
        n_words, count_flagged(_WORD_CHARACTER[data], bounds), count_flagged(_SYMBOL[data], bounds), dup_lines,
        count_flagged(_covered(repeats, WINDOW), edges), count_flagged(covered, edges) / np.maximum(n_words, 1),
        np.maximum.reduceat(repeats, starts) if n else np.zeros(0, dtype=np.int64),
    ]
    arrays = [pa.array(c, type=f.type) for c, f in zip(columns, _RESULT, strict=False)]
    return pa.StructArray.from_arrays([*arrays, pa.ListArray.from_arrays(pa.array(span_bounds), spans)],
                                      fields=list(_RESULT))


def measure_repetition(texts: pa.Array, min_repeat: int = MIN_REPEAT) -> pa.Array:
    """Counts and repeated spans (in words, end exclusive) of each text; a null counts as empty."""
    return in_slices(lambda part: _measure(part, min_repeat), texts)


def judge_repetition(
    docs: DataFrame, text: str = "text", min_repeat: int = MIN_REPEAT, max_share: float = MAX_SHARE,
    max_repeat: int = MAX_REPEAT,
) -> DataFrame:
    """Add word, symbol, line and repetition counts and the verdict ``kept`` to each document.

    ``base_failed`` marks documents of under 50 words, and those with over half of their words in
    repeated three-word windows. ``kept`` is false for these, and for documents whose repeats of at
    least ``min_repeat`` words cover more than ``max_share`` of the words or exceed ``max_repeat``
    words. A null or empty text has no words and isn't kept; repeated rows are judged alike. One
    pass over the texts without a shuffle.
    """
    measure = F.arrow_udf(lambda texts: measure_repetition(texts, min_repeat), _DDL)
    measured = docs.withColumn("_measured", measure(F.col(text)))
    out = measured.withColumns({f.name: F.col(f"_measured.{f.name}") for f in _RESULT}).drop("_measured")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fits = (F.col("repeat_share") <= max_share) & (F.col("longest_repeat") <= max_repeat)
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fits)
