"""Words of many texts as arrays of hashes, without a Python loop over words.

A word is a run of letters, digits and combining marks, compared in lower
case. A word's hash is a polynomial over its characters, cut out of running
sums over the whole batch, so the cost is a few array operations a character.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Characters hashed at once.
CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit of the result depends on every bit of ``x``."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point a random value of its lower-case form, or 0 where it ends a word."""
    folded = np.zeros(sys.maxunicode + 1, np.uint64)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalnum() or (code > 0x2FF and unicodedata.category(char)[0] == "M"):
            folded[code] = ord(char.lower()[0]) + 1
    return np.where(folded > 0, mix(folded * np.uint64(_BASE)) | np.uint64(1), np.uint64(0))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and their inverses."""
    n = CHUNK + 1
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Words(NamedTuple):
    """All words of a list of texts, in order."""

    hashes: np.ndarray
    #: For each text the index of its first word, and the number of all words at the end.
    first: np.ndarray
    #: Where each word starts and ends in ``letters``.
    starts: np.ndarray
    ends: np.ndarray
    #: A random value for each character of the texts, 0 between words.
    letters: np.ndarray


def _hash_run(letters: np.ndarray) -> np.uint64:
    """The hash of one word too long for the tables of powers."""
    up = np.full(len(letters), _BASE, np.uint64)
    up[0] = 1
    return np.sum(letters * np.cumprod(up, dtype=np.uint64), dtype=np.uint64)


def split_words(texts: list[str]) -> Words:
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    inside = np.concatenate([[False], letters != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    up, down = _powers()
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + CHUNK, "right")))
        part = letters[begin:ends[to - 1]]
        if len(part) > CHUNK:
            hashes[at] = _hash_run(part)
        else:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)])
            own = starts[at:to] - begin
            hashes[at:to] = (sums[ends[at:to] - begin] - sums[own]) * down[own]
        at = to
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(mix(hashes), np.searchsorted(starts, begins), starts, ends, letters)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of all words together where there are fewer, if any."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)


def slices(texts: Iterable[str | None], most: int = 1 << 18) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters, null as empty, so that arrays over them stay small."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1]) + 1
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part
