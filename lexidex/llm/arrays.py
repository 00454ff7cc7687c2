"""Arrow batches of texts as flat numpy arrays: words, word hashes and window hashes.

A word is a run of characters other than ASCII white space. A null text has no words.
Every function works on one bounded slice of rows, so memory does not grow with a
partition or with the table; a single text longer than a slice forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SLICE_ROWS = (1 << 16) - 1
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def row_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
               max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``max_bytes`` of ``column`` and at most
    ``SLICE_ROWS`` rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // max_bytes
        cuts = {0, *(np.flatnonzero(np.diff(part)) + 1).tolist(),
                *range(0, batch.num_rows, SLICE_ROWS), batch.num_rows}
        for start, stop in pairwise(sorted(cuts)):
            yield batch.slice(start, stop - start)


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and the offsets at which each text's begin
    (one more than texts). ``lower`` lower-cases A-Z only."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    if lower:
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = split.flatten()
    blank = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if blank.any():
        counts[blank] = 0
        flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
    return flat, np.concatenate([[0], np.cumsum(counts)])


def coded(flat: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's number among the distinct words, and the distinct words."""
    found = flat.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def string_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a number."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; one for each start that has them all."""
    total, done, power, block, width = None, 0, _MULTIPLIER, hashes, 1
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                if total is None:
                    total, done = block, width
                else:
                    n = len(hashes) - done - width + 1
                    if n <= 0:
                        return np.empty(0, np.uint64)
                    total = total[:n] * power + block[done:done + n]
                    done += width
            if done == size:
                return mixed(total)
            if len(block) <= width:
                return np.empty(0, np.uint64)
            block = block[:-width] * power + block[width:]
            power, width = power * power, width * 2


def whole_windows(offsets: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of the first ``n`` positions begin a window of ``size`` words that ends in the
    same text."""
    inside = np.zeros(n + 1, np.int32)
    first, last = offsets[:-1], offsets[1:] - size + 1
    some = last > first
    np.add.at(inside, first[some], 1)
    np.add.at(inside, last[some], -1)
    return np.cumsum(inside[:n]) > 0
