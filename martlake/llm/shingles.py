"""Word shingles of many texts at once, as 64-bit hashes computed with numpy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A shingle is a run of ``width`` words; a text
with fewer words has one shingle made of all of them, a text without words has
none.  White space between the words does not change a shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the number of words before it (one entry more than texts)."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = (int(ends[0]), int(ends[-1])) if len(texts) else (0, 0)
    if first == last:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    ends = ends - first
    inside = np.ones(len(data) + 1, dtype=bool)  # the last entry closes the last word
    np.logical_not(SPACES[data], out=inside[:-1])
    inside[-1] = False
    edge = np.empty(len(data), dtype=bool)
    edge[0] = True
    np.logical_not(inside[:-2], out=edge[1:])
    edge[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge & inside[:-1])
    edge[0] = False
    closes = np.flatnonzero(inside[:-1] & np.append(edge[1:] | ~inside[1:-1], True))
    # A word's hash is its value as a polynomial in the base, made equal for every position by the inverse power.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[closes + 1] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, end to end; and where each text's part begins."""
    words, at = word_hashes(texts)
    n_words = np.diff(at)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.concatenate([[0], np.cumsum(counts)])
    begin = at[owner] + np.arange(len(owner)) - starts[owner]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(owner), dtype=np.uint64)
    for k in range(width):  # past a short text's end nothing is added
        more = padded[begin + k] if k == 0 else np.where(begin + k < at[owner + 1], padded[begin + k], np.uint64(0))
        hashes = (hashes + more) * _BASE
    hashes = mix(hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))
