"""The pipeline's decisions take effect stage by stage. Texts and the credential are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def _prose(r, words=90):
    return " ".join(f"w{r.randrange(10**6)}" for _ in range(words))


def test_stages_drop_redact_and_pack(spark, tmp_path):
    r = random.Random(1)
    question, clean = _prose(r, 20), [_prose(r) for _ in range(5)]
    secret = f"{_prose(r)} password=0123456789abcdef0123"
    rows = [*enumerate(clean), (10, clean[0]), (10, clean[0]), (11, "same again " * 60), (12, f"{_prose(r)} {question}"), (13, secret),
            (14, None), (15, ""), (None, _prose(r))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.schema == docs.schema
        docs = spark.createDataFrame(out.collect(), docs.schema)
    kept = {d.doc_id: d for d in docs.collect()}
    assert set(kept) == {0, 1, 2, 3, 4, 13, None}
    assert kept[13].text.endswith(" [SECRET]") and kept[13].n_chars == len(kept[13].text)
    assert {p.doc_id for p in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)
