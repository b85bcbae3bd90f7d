"""Helpers for functions that read text in Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once by the vectorised functions; one longer text is handled alone.
SLICE_BYTES = 4 << 20


def in_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = SLICE_BYTES) -> pa.Array:
    """Apply ``function`` to runs of ``texts`` of about ``limit`` bytes; nulls become empty texts.

    Working memory then follows the length of the longest text, not the size of a batch.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    parts, start = [], 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        parts.append(function(texts.slice(start, stop - start)))
        start = stop
    return pa.concat_arrays(parts) if parts else function(texts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in one array, and the boundaries of each text in it."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    if data is None or not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def count_flagged(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between each two successive bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
