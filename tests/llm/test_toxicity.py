"""Lexicon learning, misspellings and context. The insults and texts are made up for the test."""

from __future__ import annotations

import random

from citylake.llm.toxicity import Lexicon, TermMatcher, learn_lexicon, score_text, score_toxicity


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


def test_automaton_accepts_what_few_edits_reach():
    r = random.Random(1)
    terms = {"zorgle": 1.0, "blat": 1.0, "wimblefrotz": 1.0}
    matcher = TermMatcher(Lexicon(words=terms))
    allowed = {t: (len(t) >= 5) + (len(t) >= 9) for t in terms}
    for _ in range(3000):
        word = list(r.choice(list(terms)))
        for _ in range(r.randrange(4)):
            at = r.randrange(len(word) + 1)
            word[at:at + r.randrange(2)] = r.choice(["", "x", "o", "z"])
        word = "".join(word)
        assert (matcher.weight(word) > 0) == any(_distance(word, t) <= n for t, n in allowed.items()), word


def test_mentions_score_less_than_use():
    matcher = TermMatcher(Lexicon(words={"zorgle": 0.95}, stems={"blatt": 0.9}))
    assert score_text("You are a zorgle, go away", matcher) > 0.9 and score_text("you zorgel", matcher) == 0
    assert score_text("what a zorgl", matcher) > 0.9 and score_text("such blatterish talk", matcher) > 0.8
    assert 0 < score_text('The sign read "no zorgle here" in red', matcher) < 0.3
    assert 0 < score_text("He used the word zorgle in class", matcher) < 0.3


def test_misspelled_stems_match_with_any_ending():
    matcher = TermMatcher(Lexicon(stems={"zorgle": 0.9, "blat": 0.9}, ordinary=frozenset(["zorglight"])))
    assert all(matcher.weight(w) == 0.9 for w in ("zorgles", "zorgel", "zirgles", "zzorglery", "blatter"))
    assert not any(matcher.weight(w) for w in ("zorglight", "zirgels", "blit", "table"))


def test_lexicon_is_learned_from_labels(spark):
    r = random.Random(2)
    words = [f"{a}{b}{c}" for a in ("ba", "lo", "mi") for b in ("ton", "ras", "vel") for c in ("a", "um", "ix", "or")]
    rows, labels = [], []
    for i in range(400):
        text = r.choices(words, k=40) + [f"unique{i}longword{i}"]
        if i % 4 == 0:
            text.insert(r.randrange(40), "zorgle")
            text.insert(r.randrange(40), f"blatt{r.choice(words)}")
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (None, "zorgle")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (1000, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, known)
    assert set(lexicon.words) == {"zorgle"} and set(lexicon.stems) == {"blatt"}
    scores = {s.doc_id: s.score for s in score_toxicity(docs, lexicon).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, y in labels) and scores[1000] == scores[1001] == 0
    assert learn_lexicon(docs, known.limit(0)) == Lexicon()
