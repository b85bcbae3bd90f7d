"""Fingerprints and links against a direct computation over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from citylake.llm.simhash import close_pairs, link_near_duplicates


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, bits):
    """Smallest id that each id reaches; prints: id and unsigned fingerprint."""
    least = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= bits and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_equal_all_pairs(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "   ", "One", "one two", "É One two three"]
    for _ in range(12):
        base = r.choices(words, k=300)
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(5):
            other = list(base)
            for _ in range(r.randrange(1, 4)):
                other[r.randrange(300)] = "changed"
            texts.append(" ".join(other))
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    out = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(i, _fingerprint(t)) for i, t in rows]
    assert {(r.doc_id, r.fingerprint % (1 << 64)) for r in out} == set(want)
    assert {r.doc_id: r.component_id for r in out} == _components(want, 3)


def test_pairs_cover_every_distance(spark):
    r = random.Random(4)
    prints = {r.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in range(1, 6):
            prints.add(p ^ sum(1 << b for b in r.sample(range(64), bits)))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in close_pairs(spark.createDataFrame(signed, "fingerprint long")).collect()}
    assert found == {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "other words stand here")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in link_near_duplicates(df).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert link_near_duplicates(df.limit(0)).count() == 0
