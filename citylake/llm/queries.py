"""The corpus operators applied to the tables of one folder.

Each function takes a session and a folder with ``documents``, ``pages``, ``benchmark`` and
``labels`` (``<folder>/<table>.parquet``) and covers the whole table with the operators' defaults.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.config import fresh_dir
from citylake.llm.benchmark_leaks import find_leaks
from citylake.llm.collocations import mine_phrases
from citylake.llm.jaccard_join import join_similar
from citylake.llm.lexical_search import rank_documents
from citylake.llm.license_notices import scan_licenses
from citylake.llm.passage_dedup import without_repeats
from citylake.llm.repetition import judge_repetition
from citylake.llm.retrieval_packing import pack_documents
from citylake.llm.sampling import in_share
from citylake.llm.secret_strings import KINDS, find_secrets, fit_models, harvest_samples
from citylake.llm.simhash import link_near_duplicates
from citylake.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity
from citylake.llm.url_rules import judge_urls
from citylake.llm.warc_archive import read_archive, write_archive

SECRET_SAMPLE = 3_000  # documents, about, that the models of random strings are trained on

# Sites to keep out or let in: host, path and action.
URL_RULES = (
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return judge_repetition(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "repeat_share", "longest_repeat")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document: from exact phrases alone, and with misspelled notices."""
    scanned = scan_licenses(_read(spark, folder, "documents").select("doc_id", "text"))
    exact = F.filter("places", lambda p: p["exact"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    # The share of a place's words that no edit touched.
    likeness = F.transform("places", lambda p: F.greatest(F.lit(0.0), 1 - p["edits"] / (p["end"] - p["start"])))
    return scanned.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["start"]).alias("first_word"), F.array_max(exact["start"]).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))


def secret_models(docs: DataFrame) -> list[float]:
    """Character models from a sample of about SECRET_SAMPLE of ``docs``, chosen by the hash of their text."""
    share = SECRET_SAMPLE / max(1, docs.count())
    return fit_models(harvest_samples(docs.where(in_share(share, "text"))))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, as text and as a digest."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, secret_models(docs)).select("doc_id", "secrets")
    patterns = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(patterns).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds, and where the rest stood."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs)


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions that stand in documents, also with other numbers, names or units."""
    return find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(_read(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences; TOKENIZER_DIR names the folder of vocabularies."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_read(spark, folder, "documents"), vocabulary)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    linked = link_near_duplicates(_read(spark, folder, "documents"))
    return linked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of the lexicon."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list their records as read back."""
    path = fresh_dir(spark, "warc")
    write_archive(_read(spark, folder, "pages"), path)
    number = lambda uri: F.regexp_extract(uri, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    own = lambda read, declared: F.when(revisit, declared).otherwise(F.col(read))
    return read_archive(spark, path).select(
        number("record_id").alias("page_id"), own("payload_bytes", F.col("declared_bytes")).alias("payload_bytes"),
        own("payload_digest", F.regexp_replace("declared_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share most of their word shingles."""
    return join_similar(_read(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The best matching documents of every benchmark item."""
    return rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(_read(spark, folder, "documents"))
