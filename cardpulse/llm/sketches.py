"""Shingle sets and their MinHash sketches, as numpy arrays over whole texts.

A batch of texts is one byte array; words, shingles and sketches of all its
texts are computed together, so no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
EMPTY = U(0xFFFFFFFFFFFFFFFF)
# Bytes of text whose hashes are in memory at a time; a longer text is taken alone.
SLICE_BYTES = 2_000_000

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**64, 256, dtype=U)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_ODD = _random.integers(0, 2**63, 4096, dtype=U) * U(2) + U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit depends on all bits."""
    x = x ^ (x >> U(30))
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, U)
    powers[0] = 1
    return np.cumprod(powers, dtype=U)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of consecutive texts, and each text's word count.

    ``data`` holds the texts' bytes, ``bounds`` where each begins, plus the end.
    Words are runs of anything but ASCII white space.
    """
    solid = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner], after[inner - 1] = False, False
    start = np.flatnonzero(solid & ~before)
    stop = np.flatnonzero(solid & ~after) + 1
    # A word's hash is a polynomial over its bytes: a difference of running
    # sums, shifted back to the word's own origin.
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    words = (sums[stop] - sums[start]) * _powers(_UNBASE, len(data))[start]
    return mix(words + (stop - start).astype(U)), np.diff(np.searchsorted(start, bounds))


def shingle_sets(
    data: np.ndarray, bounds: np.ndarray, words_each: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their counts.

    A text with fewer words than a shingle has one: all its words. A text
    without words has none.
    """
    words, counts = word_hashes(data, bounds)
    first = np.cumsum(counts) - counts
    found, owner = [], []
    size = np.minimum(counts, words_each)
    for k in np.unique(size[size > 0]):
        texts = np.flatnonzero(size == k)
        each = counts[texts] - k + 1 if k == words_each else np.ones(len(texts), np.int64)
        of = np.repeat(texts, each)
        at = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each)
        total = np.full(len(of), k, U)
        for j in range(k):
            total += words[at + j] * _ODD[j]
        found.append(mix(total))
        owner.append(of)
    if not found:
        return np.zeros(0, U), np.zeros(len(counts), np.int64)
    hashes, of = np.concatenate(found), np.concatenate(owner)
    if len(found) > 1:
        order = np.argsort(of, kind="stable")
        hashes, of = hashes[order], of[order]
    ends = np.searchsorted(of, np.arange(len(counts) + 1))
    for a, b in zip(ends[:-1], ends[1:]):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[fresh], np.bincount(of[fresh], minlength=len(counts))


def fingerprints(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set; sets with both equal are the same set."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    digests = []
    for salt in (1, 2):
        sums = np.zeros(len(hashes) + 1, U)
        np.cumsum(mix(hashes ^ _ODD[-salt]), out=sums[1:])
        digests.append(sums[ends[1:]] - sums[ends[:-1]])
    return digests[0], digests[1]


def fast_similarity_sketch(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """MinHash sketches of ``size`` coordinates, one row per set.

    In each of the first ``size`` rounds every element falls into one random
    bin; in each later round all elements fall into the bin of that round, so
    after at most ``2 * size`` rounds every coordinate of a non-empty set is
    filled. A coordinate keeps its smallest value, earlier rounds first. A set
    leaves as soon as it is full, so large sets take about one round. Two sets
    agree in a coordinate with the probability of their Jaccard similarity,
    and the share of agreeing coordinates is as concentrated as with
    independent hash functions. Empty sets keep ``EMPTY`` throughout.
    """
    sketch = np.full(len(counts) * size, EMPTY, U)
    row = np.repeat(np.arange(len(counts)), counts)
    for i in range(2 * size):
        if not len(row):
            break
        value = mix(hashes + _ODD[i])
        spot = ((value & U(0xFFFFFF)) * U(size) >> U(24)).astype(np.int64) if i < size else i - size
        np.minimum.at(sketch, row * size + spot, U(i << 40) | (value >> U(24)))
        open_rows = (sketch.reshape(-1, size) == EMPTY).any(axis=1)
        stay = open_rows[row]
        if not stay.all():
            row, hashes = row[stay], hashes[stay]
    return sketch.reshape(-1, size)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; each band has its own keys."""
    bands = sketch.shape[1] // rows
    parts = sketch[:, : bands * rows].reshape(len(sketch), bands, rows)
    return mix((parts * _ODD[:rows]).sum(axis=2, dtype=U) + _ODD[100 : 100 + bands])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into slices: first and last row, bytes, bounds."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + SLICE_BYTES, "right")) - 1)
        yield a, b, data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        a = b
