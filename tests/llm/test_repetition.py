"""Suffix-array repetition against counting by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from citylake.llm.repetition import judge_repetition, longest_repeats


def _longest_by_pairs(symbols):
    n, best = len(symbols), [0] * len(symbols)
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and symbols[i + k] == symbols[j + k]:
                k += 1
            best[i] = max(best[i], k)
    return best


@pytest.mark.parametrize("seed", range(8))
def test_longest_repeats_equal_all_pairs(seed):
    r = random.Random(seed)
    symbols = [r.randrange(1 + seed) for _ in range(60)] + [99]
    assert longest_repeats(np.array(symbols)).tolist() == _longest_by_pairs(symbols)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_of_odd_texts(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    passage = " ".join(f"again{i}" for i in range(40))
    texts = [None, "", " \n\t ", "a", "a a a a", "é b \x1c c\n\nx\n x\nx|<>\n", prose, prose, f"{prose} {passage} {passage}",
             f"{passage}\n{prose}\n{passage}\n{prose} {prose}", "ab " * 30_000, "日本 語\r\n日本 語\r\n𝒳𝒳 # 𝒳𝒳 #"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    out = judge_repetition(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in out] == [
        _counts(t) for t in texts]
    assert [r.doc_id for r in out if r.kept] == [6, 7]
    assert [tuple(s) for s in out[8].repeated_spans] == [(80, 160)] and out[8].longest_repeat == 40


def test_empty_table(spark):
    assert judge_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
