"""Word and shingle hashes of whole Arrow batches, computed with numpy on the UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Texts are hashed in runs of about so many bytes, which keeps the arrays in the CPU's caches.
RUN_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, kept and extended on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > cls.up.size:
            size = max(n, RUN_BYTES)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more offset than texts); null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(at, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def runs(at: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` bytes each; a longer text stands alone."""
    first, n = 0, at.size - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, last
        first = last


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """The hash of the bytes between each begin and end."""
    up, down = _Powers.get(data.size + 1)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def word_hashes(data: np.ndarray, at: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of each text's first word (one more than texts)."""
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < data.size)]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_hashes(data, begins, ends, lower), np.searchsorted(begins, at)


def shingles(words: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` words within a text, and each text's first one.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    count = np.diff(at)
    made = np.where(count >= n, count - n + 1, (count > 0).astype(count.dtype))
    out_at = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(at[:-1] - out_at[:-1], made) + np.arange(out_at[-1])
    left = np.repeat(np.minimum(count, n), made)
    out = np.zeros(first.size, np.uint64)
    whole = bool((left == n).all())
    for k in range(n):
        here = words[np.minimum(first + k, words.size - 1)] if first.size else words[:0]
        out = mix(out + here + np.uint64(k + 1)) if whole else np.where(left > k, mix(out + here + np.uint64(k + 1)), out)
    return out, out_at
