"""Vectorised word hashing for batches of texts.

A word is a run of bytes other than ASCII white space; ASCII capitals count as small letters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Texts are hashed in slices of about this many bytes, so that the arrays stay in cache.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base and of its inverse modulo 2^64."""
    def run(factor: int) -> np.ndarray:
        out = np.full(n, factor, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(_INVERSE)


def rolling(data: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums P and inverse powers R: bytes [s, e) hash to (P[e] - P[s]) * R[s]."""
    size = 1 << max(16, int(len(data) + 1).bit_length())
    up, down = powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values(fold_case)[data] * up[:len(data)], out=sums[1:])
    return sums, down


@lru_cache(maxsize=2)
def byte_values(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def slices(texts: list[bytes]):
    """Ranges of neighbouring texts that hold about SLICE_BYTES together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= SLICE_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and where each text's words begin (one more at the end)."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    blank = (joined == 32) | ((joined >= 9) & (joined <= 13))
    edge = np.diff(blank.view(np.int8), prepend=np.int8(1))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums, down = rolling(joined, fold_case=True)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words.

    A text with fewer words has its whole word sequence as its only member; one without words
    has none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    out: list[np.ndarray] = []
    for a, b in slices(encoded):
        hashes, bounds = word_hashes(encoded[a:b])
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for j in range(words):
            runs = runs * np.uint64(_BASE) + hashes[j:j + len(runs)]
        runs = mix(runs)
        for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if e - s >= words:
                members = np.sort(runs[s:e - words + 1])
                keep = np.ones(len(members), dtype=bool)
                np.not_equal(members[1:], members[:-1], out=keep[1:])
                out.append(members[keep])
            elif e > s:
                whole = np.uint64(e - s)
                for h in hashes[s:e]:
                    whole = mix(np.array([whole], dtype=np.uint64) * np.uint64(_BASE) + h)[0]
                out.append(np.array([whole], dtype=np.uint64))
            else:
                out.append(np.zeros(0, dtype=np.uint64))
    return out
