"""Hashes of the words of a text, made with numpy for whole texts at a time.

Words are runs of anything but ASCII white space, with A to Z in lower case.
"""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
IS_WORD = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_HASHES = mixed((LOWER.astype(np.uint64) + np.uint64(1)) * BASE)


def words_and_endings(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, in order, and a smaller number for its last two bytes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    inside = IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Each byte's hash times a power of BASE for its place in the word.
    longest = int((ends - starts).max())
    powers = np.cumprod(np.full(longest, BASE))
    letters = np.flatnonzero(inside)
    first = np.concatenate(([0], np.cumsum(ends - starts)[:-1]))
    places = np.arange(len(letters)) - np.repeat(first, ends - starts)
    hashes = mixed(np.add.reduceat(BYTE_HASHES[data[letters]] * powers[places], first))
    endings = LOWER[data[ends - 1]].astype(np.int64) * 256 + np.where(ends - starts > 1, LOWER[data[ends - 2]], 0)
    return hashes, endings


def word_hashes(text: str | None) -> np.ndarray:
    return words_and_endings(text)[0]


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted hashes; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = mixed(runs * BASE + words[i : i + len(runs)])
    return np.unique(runs)
