"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Two fingerprints that differ in at most three bits differ in at most one
bit in one of their 32-bit halves. Each half is therefore an index of its own: a fingerprint is
stored under the half's value and looked up under all values at distance zero or one. Where two
halves differ in one bit, one of them has that bit set, so clearing set bits alone finds every pair.
Matches are then verified on the whole 64 bits. Work grows with the number of distinct fingerprints:
exact copies meet in one of them before any search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.config import ensure_checkpoint_dir
from citylake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3  # differing bits of linked fingerprints
_SEED = 42


def _fingerprint(text: str, size: int) -> int:
    words = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return digest(b" ".join(words), _SEED)
    hashes = np.array([digest(b" ".join(s), _SEED) for s in zip(*(words[i:] for i in range(size)))], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # 64 bytes a shingle: bounded for very long texts
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Signed 64-bit SimHash of each text; null and wordless texts give zero."""
    values = [_fingerprint(t.as_py() or "", shingle_words) for t in texts]
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def _half(value: Column, high: bool) -> Column:
    return F.shiftrightunsigned(value, 32) if high else value.bitwiseAND(F.lit(0xFFFFFFFF))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different values of ``fingerprint`` at ``max_bits`` (0 to 3) or fewer differing bits.

    ``prints`` holds each fingerprint once. A pair may appear more than once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with radius one find at most three differing bits")
    value = F.col("fingerprint")
    marked = lambda key, high: key.bitwiseOR(F.lit(1 << 32)) if high else key
    stored = F.array(*(marked(_half(value, high), high) for high in (False, True)))

    def cleared(high: bool) -> Column:
        """The keys that lack one set bit of the half."""
        half = _half(value, high)
        bits = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.getbit(half, i) == 1)
        return F.transform(bits, lambda i: marked(half, high) - F.call_function("shiftleft", F.lit(1).cast("long"), i))

    table = prints.select(value.alias("b"), F.explode(stored).alias("key"))
    looked_up = prints.select(value.alias("a"), F.explode(F.concat(stored, cleared(False), cleared(True))).alias("key"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = looked_up.join(table, "key").where((F.col("a") != F.col("b")) & (distance <= max_bits))
    return found.select("a", "b")


def link_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among all documents that can be reached over links of
    ``max_bits`` or fewer differing bits, the document included. Documents without words share the
    fingerprint zero and are linked like any other. Repeated rows stay repeated. A null id takes the
    component of its group, which is null only if the whole group has no id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fingerprint = F.arrow_udf(lambda texts: fingerprints(texts, shingle_words), "long")
    own = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("fingerprint")).checkpoint()
    groups = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(close_pairs(groups, max_bits))
    # Only fingerprints with a link stand in roots; all others are components of their own.
    rooted = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(least, "root").select("fingerprint", "component_id")
    return own.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
