"""Hashes of words and of word shingles in whole texts."""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
_WORD, _NEXT = np.uint64(0x9E3779B97F4A7C15), 0xD1342543DE82EF95
#: Bytes of ASCII white space: tab to carriage return, and the blank.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that near values give unrelated ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def times(i: int, step: int = _NEXT) -> np.uint64:
    return np.uint64(i * step & 0xFFFFFFFFFFFFFFFF)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _WORD)


class Powers:
    """Powers of the hash base and of its inverse (modulo 2**64), for as many places as a text has."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> Powers:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (
                np.cumprod(np.append(np.uint64(1), np.full(2 * n, b, np.uint64))) for b in (_BASE, inverse)
            )
        return self


_POWERS = Powers()


def text_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over UTF-8 ``data``, from which ``span_hashes`` takes the hash of any span."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS.to(len(data) + 1).up[: len(data)])])


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``start`` to ``end``; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _POWERS.to(len(sums)).down[start] + (end - start).astype(np.uint64) * _WORD)


def word_hashes(data: np.ndarray, outside: np.ndarray, opening: int = 0) -> tuple[np.ndarray, np.ndarray | None]:
    """A 64-bit hash for each word of UTF-8 ``data``, in order; ``outside`` marks the bytes between words.

    With ``opening``, also a hash of each word's first so many bytes, 0 for shorter words.
    """
    edge = np.flatnonzero(np.diff(np.concatenate([[True], outside, [True]]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    sums = text_sums(data)
    if not opening:
        return span_hashes(sums, start, end), None
    long = end - start >= opening
    openings = span_hashes(sums, start, np.where(long, start + opening, end))
    return span_hashes(sums, start, end), np.where(long, openings, np.uint64(0))


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``n_words``-word shingles.

    A-Z are lower-cased; words are split at ASCII white space.  A text of fewer
    words has one shingle, the whole word sequence; a null or blank text none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    h, _ = word_hashes(data, BLANK[data])
    if not len(h):
        return h
    n = min(n_words, len(h))
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total += mix(h[i : len(h) - n + 1 + i] + times(i + 1))
    return np.unique(total)
