"""Phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from citylake.llm.collocations import mine_phrases


def _phrases(rows, least, best):
    uses, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own = uses.setdefault(lang, Counter())
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in uses.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def _rows():
    r = random.Random(9)
    words = ["the", "The", "of", "and", "new", "york", "City", "é", "É", "a-b", "x\x00y", " ", "_"]
    sets = ["new york city", "as well as the", "New\tYork", "la ville de paris", "\x0bof the", "the the the the"]
    rows = [(None, None), ("en", None), ("en", ""), ("en", " \n"), ("und", "new york"), ("", "as well"), ("de", "a b " * 40)]
    for _ in range(160):
        parts = [r.choice(sets if r.random() < 0.4 else words) + r.choice(["", "", "", "", ",", ". ", "!", "\r\n"]) for _ in range(r.randrange(30))]
        rows.append((r.choice(["en", "en", "fr", None]), " ".join(parts)))
    return rows


def test_phrases_equal_counting_all(spark):
    rows = _rows()
    df = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    for least, best in ((30, 2000), (5, 20)):
        assert sorted(tuple(row) for row in mine_phrases(df, min_count=least, best=best).collect()) == _phrases(rows, least, best)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
