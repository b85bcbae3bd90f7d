"""Packing keeps every token once, wastes none and puts related documents together."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citylake.llm import retrieval_packing
from citylake.llm.retrieval_packing import _WordTokenizer, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [None, "", "a", " \n ", "Élan's ÀB, c.d. e,f.. 12.5 <|endoftext|> x<|startoftext|>. ß.", "İstanbul Σίσυφος ΟΔΟΣ\x85a\xa0b\tc\r\nd　e",
         "é ́x ª º µ", "日本語 text, mixed. \U0001d4b3",
         "Río!!, a_b_ x%%%. don't it's' É<|endoftext|>! z<| ~_~ (w) v``"]


def test_word_ids_equal_whole_text_ids(vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    ids = _WordTokenizer(vocabulary)(pa.array([t or "" for t in TEXTS]))
    assert [i.tolist() for i in ids] == [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_words_in_use_are_encoded_once(vocabulary, monkeypatch):
    monkeypatch.setattr(retrieval_packing, "_CACHED_WORDS", 3)
    tokenizer, encoded = _WordTokenizer(vocabulary), []
    learn = tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda *words: encoded.extend(sum(words, [])) or learn(*words))
    for new in ("north", "south", "east", "west"):
        tokenizer(pa.array([f"river stone!! River%% {new} cloud.", "cloud, stone"]))
    assert sorted(encoded) == sorted({*"river stone cloud north south east west".split(), "!!", "%%", ".", ",", ""})


def test_every_token_lies_in_one_piece(spark, vocabulary):
    r = random.Random(7)
    texts = TEXTS + [" ".join(r.choices("one two three four five six".split(), k=r.randrange(1, 400))) for _ in range(60)]
    out = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary,
                         window=128, shard_documents=20).collect()
    whole = Tokenizer.from_file(vocabulary)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in out:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(documents) == set(range(len(texts)))
    for doc, pieces in documents.items():
        ids = [*whole.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], dtype="<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 128 and at & (at - 1) == 0


def test_windows_hold_related_documents(spark, vocabulary):
    r = random.Random(8)
    topics = [[f"{a}{b}" for b in "river stone cloud garden window silver".split()] for a in ("north", "under", "over", "sea")]
    rows = [(i, " ".join(r.choices(topics[i % 4], k=40))) for i in range(160)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, window=512).collect()
    sequences = defaultdict(set)
    for p in out:
        sequences[p.sequence_id].add(p.doc_id % 4)
    assert sum(len(topics) for topics in sequences.values()) < 1.5 * len(sequences)


def test_related_documents_meet_among_many_shards(spark, vocabulary):
    r = random.Random(9)
    words = sorted({w for w in Tokenizer.from_file(vocabulary).get_vocab() if w.endswith("</w>") and w[:-4].isalpha() and len(w) > 9})
    words = [w[:-4] for w in r.sample(words, 1500)]
    common, topics = words[:300], [words[n:n + 20] for n in range(300, 1500, 20)]
    rows = [(i, " ".join(r.choices(topics[i % 60], k=20) + r.choices(common, k=20))) for i in range(2400)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, window=512,
                         shard_documents=60).collect()
    sequences, shards = defaultdict(list), defaultdict(set)
    for p in out:
        sequences[p.sequence_id].append(p.doc_id % 60)
        shards[p.sequence_id >> 32].add(p.doc_id)
    assert len(shards) == 40 and max(map(len, shards.values())) < 180
    alike = sum(a == b for topics in sequences.values() for a in topics for b in topics) - len(out)
    pairs = sum(len(topics) * (len(topics) - 1) for topics in sequences.values())
    assert alike > 0.5 * pairs


def test_empty_table_and_bad_window(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, vocabulary).count() == 0
    with pytest.raises(ValueError):
        pack_documents(empty, vocabulary, window=100)
