"""Word shingles of whole texts as 64-bit hashes, worked out for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .texts import flat_bytes

SHINGLE_WORDS = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# A-Z are hashed as a-z.
_VALUE[65:91] = _VALUE[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_FACTOR), -1, 2**64))
    up, down = np.full(n, _FACTOR), np.full(n, inverse)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in the bytes; words are runs without ASCII white space, A-Z as a-z."""
    word = np.zeros(len(flat) + 2, np.int8)
    word[1:-1] = ~_SPACE[flat]
    step = np.diff(word)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    up, down = running_powers(len(flat) + 1)
    total = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_VALUE[flat] * up[: len(flat)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole sequence as one; a text without words has none.
    """
    flat, bounds = flat_bytes(texts)
    spaced = np.full(len(flat) + len(texts), 32, np.uint8)  # a space ends each text
    spaced[np.arange(len(flat)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = flat
    words, starts = word_hashes(spaced)
    edges = np.searchsorted(starts, bounds + np.arange(len(texts) + 1))
    found = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        found = mix(found + words[i : len(words) - SHINGLE_WORDS + 1 + i] + np.uint64(i)) if len(found) else found
    sets = []
    for start, end in zip(edges, edges[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(found[start : end - SHINGLE_WORDS + 1]))
        else:
            short = np.zeros(min(1, end - start), np.uint64)
            for i in range(start, end):
                short = mix(short + words[i : i + 1] + np.uint64(77 + end - start))
            sets.append(short)
    return sets
