"""Words and word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def multipliers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit factors."""
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, A-Z lower-cased, and each text's bounds among them."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    index = coded.indices.to_numpy(zero_copy_only=False)
    is_word = np.fromiter(map(bool, distinct), bool, len(distinct))[index]  # white space at the ends leaves empty items
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    bounds = np.append(0, np.append(0, np.cumsum(is_word))[ends])
    return hashes[index[is_word]], bounds


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles; shorter texts are one shingle, empty ones none."""
    words, bounds = word_hashes(texts)
    factors = multipliers(size, 11)
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i, factor in enumerate(factors):
        total += words[i:i + len(total)] * factor
    total = mixed(total)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(total[start:end - size + 1]))
        elif end > start:
            part = words[start:end]
            sets.append(mixed((part * factors[:len(part)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(part))))
        else:
            sets.append(total[:0])
    return sets
