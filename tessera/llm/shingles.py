"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once.

Words are runs of bytes other than space and the control characters 0x09 to
0x0D, with A to Z lower-cased. A shingle is ``size`` consecutive words; a text
with fewer words has its whole word sequence as its only shingle, and a text
without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from tessera.llm.batches import text_buffers

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x.copy()
    for _ in range(2):
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def find_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; none crosses from one text to the next."""
    word = ~_SPACE[raw]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = bounds[:-1] < bounds[1:]
    first[bounds[:-1][full]] = word[bounds[:-1][full]]
    last[bounds[1:][full] - 1] = word[bounds[1:][full] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of ``values``: polynomials over each run, all taken from one row of prefix sums."""
    size = 1 << len(values).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(size, _BASE)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(size, pow(_BASE, -1, 1 << 64))[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of every text, and the offsets of each text's words."""
    raw, bounds = text_buffers(texts)
    starts, ends = find_words(raw, bounds)
    return run_hashes(_BYTE[_LOWER[raw]], starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, end to end, and the offsets of each text's set."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    found = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(found) else 0):
        found += words[k : k + len(found)] * _PLACE[k]
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(offsets[-1], np.uint64)
    row = np.repeat(np.arange(len(counts)), lengths)
    at = bounds[:-1][row] + np.arange(offsets[-1]) - offsets[:-1][row]
    whole = counts[row] >= size
    out[whole] = found[at[whole]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value += words[bounds[short] + k] * _PLACE[k]
        out[offsets[short]] = value
    out = mix(out)
    for a, b in zip(offsets[:-1][lengths > 1], offsets[1:][lengths > 1], strict=True):
        out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[offsets[:-1][lengths > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return out[fresh], kept[offsets]
