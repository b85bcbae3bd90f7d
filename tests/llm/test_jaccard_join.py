"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from citylake.llm import jaccard_join
from citylake.llm.jaccard_join import join_similar, link_sets


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def _components(rows):
    sets = [(i, _shingles(t)) for i, t in rows]
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and least[j] < least[i] and 100 * len(a & b) >= 85 * len(a | b):
                    least[i], changed = least[j], True
    return {i: (len(s), least[i]) for i, s in sets}


def _texts():
    r = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \t\n", "One", "one ", "one two three", "É b c d", "é b c d", "É b\x0bc\td"]
    for length in (8, 12, 30, 200, 200, 900):
        base = r.choices(words, k=length)
        for _ in range(14):
            other = list(base)
            for _ in range(r.randrange(0, 2 + length // 40)):
                other[r.randrange(len(other))] = r.choice(words)
            other += r.choices(words, k=r.randrange(0, 1 + length // 12))
            texts.append(" ".join(other))
    passage = " ".join(r.choices(words, k=60))
    texts += [f"{' '.join(r.choices(words, k=60))} {passage}" for _ in range(20)]
    return texts


@pytest.mark.parametrize("tile", [4_000_000, 2_000])
def test_components_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    rows = [(i * 7 % 211, t) for i, t in enumerate(_texts())]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, node string, n_shingles int")
    out = join_similar(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == _components(rows) and len(out) == len(rows)


def test_link_sets_reach_all_similar_sets():
    r = random.Random(3)
    base = r.sample(range(1 << 60), 300)
    sets = [np.array(sorted({*base[:k], *r.sample(range(1 << 60), 300 - k)}), dtype=np.uint64) for k in range(240, 301, 4)]
    sets += [np.array(sorted(r.sample(range(1 << 60), k)), dtype=np.uint64) for k in (1, 2, 300, 5000)]
    rows = list(enumerate(sets))
    least = dict(enumerate(range(len(sets))))
    for _ in sets:
        for i, a in rows:
            for j, b in rows:
                if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
                    least[i] = min(least[i], least[j])
    found = dict(enumerate(range(len(sets))))
    for _ in sets:
        for i, j in link_sets(sets):
            found[i] = found[j] = min(found[i], found[j])
    assert found == least


def test_repeated_rows_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "A b c d"), (None, "other words"), (5, "more words")],
                               "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.component_id or 0) for r in join_similar(df).collect())
    assert out == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5)]
    assert join_similar(df.limit(0)).count() == 0
