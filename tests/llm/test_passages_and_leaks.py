"""Repeated passages and benchmark questions in documents, on prose made up for the test."""

from __future__ import annotations

import random
import time

from citylake.llm.benchmark_leaks import find_leaks
from citylake.llm.passage_dedup import remove_passages, repeated_passages, without_repeats
from citylake.llm.queries import without_shared_passages
from helpers import shuffle_files


def _prose(r, sentences, words=10):
    return " ".join(" ".join(f"w{r.randrange(10**6)}" for _ in range(words)).capitalize() + "." for _ in range(sentences))


def test_later_copies_of_a_passage_go(spark):
    r = random.Random(1)
    passage, own = _prose(r, 6), [_prose(r, 5) for _ in range(6)]
    texts = {7: f"{own[0]} {passage}", 3: f"{own[1]}\n{passage}\n{own[2]}", 9: f"{own[3]} {passage.upper()} {own[4]}",
             11: own[5], 12: None, 13: "", 14: "Yes. No. Yes. No."}
    docs = spark.createDataFrame([*texts.items(), (7, texts[7])], "doc_id long, text string")
    found = repeated_passages(docs)
    spans = {(p.doc_id, p.first_doc_id): texts[p.doc_id][p.start:p.end].strip() for p in found.collect()}
    assert spans == {(7, 3): passage, (9, 3): passage.upper()}
    clean = {c.doc_id: c for c in remove_passages(docs, found).collect()}
    assert clean[3].text == texts[3] and clean[12].text is None
    assert clean[9].text == f"{own[3]} {own[4]}"
    assert clean[9].text == "".join(texts[9][s.start:s.end] for s in clean[9].kept_spans)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_unit_shuffles_go_once_the_runs_are_found(spark):
    r = random.Random(6)
    docs = spark.createDataFrame([(i, _prose(r, 30)) for i in range(50)], "doc_id long, text string")
    before = shuffle_files(spark)
    found = without_repeats(docs)
    end = time.monotonic() + 20  # Spark removes them in the background
    while left := shuffle_files(spark).keys() - before.keys():
        assert time.monotonic() < end, left
        time.sleep(0.1)
    assert found.count() == 50


def test_all_documents_come_back_without_shared_passages(spark, tmp_path):
    r = random.Random(4)
    passage, own = _prose(r, 6), _prose(r, 5)
    rows = [(1, passage), (2, f"{own} {passage}"), (3, None), (4, own[:30])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    clean = {c.doc_id: (c.text, c.kept_spans) for c in without_shared_passages(spark, str(tmp_path)).collect()}
    assert clean == {1: (passage, [(0, len(passage))]), 2: (own, [(0, len(own))]), 3: (None, None), 4: (own[:30], [(0, 30)])}


def test_questions_are_found_with_other_values(spark):
    question = ("A farmer in the valley sells 12 boxes of apples for 3 dollars each and then buys 12 new ladders "
                "with the money that remains after lunch")
    other = question.replace("12", "45").replace("3 dollars", "7 euros")
    mixed = question.replace("12", "45", 1)  # one value stands for two
    texts = [f"Before, {question} and after.", f"Some text first. {other}. More.", mixed, None, "", "12 13 14 15 16 17 18 19 20 21",
             "A farmer in the valley sells apples and buys ladders", question]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short"), (1, question)], "item_id long, text string")
    for most in (1_000, 0):  # hashes sent to the tasks, and joined in a shuffle
        found = {r.doc_id: (r.item_id, r.changed) for r in find_leaks(docs, items, max_sent=most).collect()}
        assert found == {0: (1, False), 1: (1, True), 7: (1, False)}
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0


def test_a_repeated_phrase_counts_once(spark):
    r = random.Random(3)
    question = _prose(r, 1, 15)
    phrase = " ".join(question.split()[:8])
    texts = [" and then ".join([phrase] * 6), f"{phrase} more {question}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [(f.doc_id, f.share) for f in find_leaks(docs, items).collect()] == [(1, 1.0)]


def test_two_values_may_become_one(spark):
    question = "Tom buys 3 apples and 5 pears at the market and then gives half of the fruit to a friend"
    docs = spark.createDataFrame([(0, question.replace("3", "4").replace("5", "4"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [(f.share, f.changed) for f in find_leaks(docs, items).collect()] == [(1.0, True)]


def test_short_and_slot_heavy_questions_are_found_as_copies(spark):
    questions = ["Who painted the Night Watch?", "12 + 7 * 3 - 4 + 19 * 2 - 8 + 5 * 6", "What Is The Capital City Of The Old Kingdom Of Bavaria",
                 "WHICH RIVER FLOWS THROUGH THE TOWN OF PASSAU", "Paula counts her seven old books again"]
    texts = [f"{before}{q} and more" for q in questions for before in ("", "we asked ", "Number 5 ", "So: ")]
    texts += ["Who painted the Old Bridge?", "13 + 7 * 3 - 5 + 19 * 1 - 8 + 4 * 6"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    for most in (1_000, 0):
        found = {(f.doc_id, f.item_id, f.share, f.changed) for f in find_leaks(docs, items, max_sent=most).collect()}
        assert found == {(i, i // 4, 1.0, False) for i in range(20)}


def _repeated_words(texts, least):
    """For each document the words that lie in a stretch of ``least`` words which an earlier document holds too."""
    earlier, out = set(), {}
    for i, text in sorted(texts.items()):
        words = text.lower().replace(".", " ").replace(",", " ").split()
        windows = [tuple(words[k:k + least]) for k in range(len(words) - least + 1)]
        out[i] = {k + n for k, w in enumerate(windows) if w in earlier for n in range(least)}
        earlier |= set(windows)
    return out


def test_passages_are_cut_to_the_word(spark):
    r = random.Random(12)
    texts = {}
    for i in range(40):
        words = [f"v{r.randrange(10**6)}" for _ in range(200)]
        if i >= 10:  # a stretch of an earlier text, from any word to any word
            source, start, size = texts[r.randrange(10)].split(), r.randrange(100), r.randrange(60, 95)
            at = r.randrange(len(words))
            words[at:at] = source[start:start + size]
        texts[i] = " ".join(w + "." if not w.endswith(".") and r.random() < (0.02, 0.15)[i % 2] else w for w in words) if i < 10 else " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want, found = _repeated_words(texts, 40), {i: set() for i in texts}
    for p in repeated_passages(docs).collect():
        first = len(texts[p.doc_id][:p.start].split())
        found[p.doc_id] |= set(range(first, first + p.words))
    assert found == want


def test_short_lines_go_only_as_whole_lines(spark):
    line = "Sign up for our letter and get news of all new things that we make, sell or lend to our friends."
    texts = [f"First own text.\n{line}\nMore here.", f"Second text.\n{line.upper()}\nOther words.", f"Third text. {line} And on it goes."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept_spans string")
    clean = {c.doc_id: c.text for c in without_repeats(docs).collect()}
    assert clean == {0: texts[0], 1: "Second text.\n\nOther words.", 2: texts[2]}


def test_rows_with_one_id_keep_their_own_spans(spark):
    r = random.Random(13)
    passage, own, other = _prose(r, 6), _prose(r, 5), _prose(r, 5)
    rows = [(1, passage), (5, f"{own} {passage}"), (5, other), (5, None), (5, other), (None, _prose(r, 3))]
    clean = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, passage), (5, own), (5, other), (5, None), (5, other), rows[-1]]
    assert sorted(((c.doc_id, c.text) for c in clean), key=str) == sorted(want, key=str)
    assert without_repeats(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def test_few_words_between_other_names_are_no_leak(spark):
    names = "Which of these is {} {} {} {}"
    longer = "Say which of these towns is oldest: {} {} {} {} {} {} {} {} {} {} {} {}"
    here, there = [f"Town{c}" for c in "abcdefghijkl"], [f"Hill{c}" for c in "abcdefghijkl"]
    items = spark.createDataFrame([(1, names.format(*here)), (2, longer.format(*here))], "item_id long, text string")
    texts = [f"We asked: {t.format(*towns)}" for t in (names, longer) for towns in (here, there)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(f.doc_id, f.item_id) for f in find_leaks(docs, items).collect()} == {(0, 1), (2, 2)}
