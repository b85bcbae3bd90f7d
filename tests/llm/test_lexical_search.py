"""Ranked documents against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from citylake.llm.lexical_search import rank_documents


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs, items):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 25 + 75 * c.total() * len(counted) // total
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:10], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("shard", "at_once"), [(50_000, 20_000), (7, 5)])
def test_ranks_equal_scoring_every_document(spark, shard, at_once):
    r = random.Random(5)
    words = [f"w{int(r.paretovariate(0.6))}" for _ in range(2000)] + ["É", "é", "naïve", "x1"]
    docs = [(i * 13 % 401, " ".join(r.choices(words, k=int(r.paretovariate(0.5)) % 400))) for i in range(240)]
    docs += [(500 + i, t) for i, t in enumerate([None, "", " .,-", "W1-w1_w2", "lonely", "É\x00é", "w1 " * 5000, "lonely", "lonely"])]
    items = [(i, " ".join(r.choices(words, k=r.randrange(1, 30)))) for i in range(20)]
    items += [(30, None), (31, ""), (32, "unknown"), (33, "Lonely lonely?"), (34, "w1"), (33, "w2 W2")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        out = rank_documents(
            spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3),
            spark.createDataFrame(items, "item_id int, text string"), shard_documents=shard, items_at_once=at_once).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(row) for row in out) == _ranked(docs, items)


def test_documents_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (1, "red fox"), (2, "blue"), (3, "green"), (1, "red fox")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "fox")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, items).orderBy("rank").collect()] == [(None, 1, 1), (None, 2, 1)]
    assert rank_documents(docs.limit(0), items).count() == 0 and rank_documents(docs, items.limit(0)).count() == 0
