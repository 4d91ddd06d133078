"""Hashes of words and word shingles, computed for many texts at once with numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters; A-Z count as a-z.  All arithmetic is modulo 2**64, so equal words
have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed together until their bytes reach this size, which bounds a task's memory.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer chunk comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])
                for base in (_BASE, _INVERSE)
            )
        return self.up, self.down


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in an array of bytes."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    up, down = _powers.upto(len(data))
    terms = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)]
    terms[_SPACE[data]] = 0
    return mix(np.add.reduceat(terms, starts) * down[starts]), starts, ends


def chunks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join texts, each followed by a line end: (index of the first, bytes, end of each)."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(parts[-1]) + 1
        if size >= CHUNK_BYTES or i + 1 == len(texts):
            data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
            yield first, data, np.cumsum([len(p) + 1 for p in parts])
            first, parts, size = i + 1, [], 0


def shingle_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For every text the hashes of its word shingles, in text order with repeats.

    A text of fewer than five words gives one shingle of all its words, a text
    without words none.
    """
    for _, data, ends in chunks(texts):
        words, starts, _ = hash_words(data)
        cuts = np.searchsorted(starts, ends)
        wide = max(0, len(words) - SHINGLE_WORDS + 1)
        joined = words[:wide].copy()
        for k in range(1, SHINGLE_WORDS):
            joined = joined * _STEP + words[k : k + wide]
        joined = mix(joined)
        begin = 0
        for end in cuts.tolist():
            if end - begin >= SHINGLE_WORDS:
                yield joined[begin : end - SHINGLE_WORDS + 1]
            elif end > begin:
                short = np.array([end - begin], np.uint64)
                for w in words[begin:end]:
                    short = short * _STEP + w
                yield mix(short)
            else:
                yield np.empty(0, np.uint64)
            begin = end
