"""Words of a text as numpy arrays.

A word is a run of ASCII digits, ASCII letters (A-Z read as a-z) and non-ASCII
characters. In UTF-8 every byte of a non-ASCII character is 0x80 or above, so
words can be found on the bytes, without decoding.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Lower-cased byte for bytes that belong to words, 0 for all others.
_FOLDED = np.zeros(256, np.uint8)
for _byte in range(256):
    if chr(_byte).isdigit() and _byte < 128 or _byte >= 128 or ord("a") <= _byte <= ord("z"):
        _FOLDED[_byte] = _byte
    elif ord("A") <= _byte <= ord("Z"):
        _FOLDED[_byte] = _byte + 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed at once; bounds the memory a long text needs.
_SLICE = 1 << 18


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
_BYTE_VALUES[0] = 0


def fold(data: bytes) -> bytes:
    """The text's words, lower-cased, with one space between them."""
    return b" ".join(_FOLDED[np.frombuffer(data, np.uint8)].tobytes().replace(b"\0", b" ").split())


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of a UTF-8 text start and end."""
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = _FOLDED[np.frombuffer(data, np.uint8)] != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word and a 64-bit hash of its lower-cased bytes."""
    starts, ends = word_spans(data)
    hashes = np.empty(len(starts), np.uint64)
    raw = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _SLICE, "right")))
        size = int(ends[last - 1] - begin)
        room = max(_SLICE, 1 << size.bit_length())
        values = _BYTE_VALUES[_FOLDED[raw[begin:begin + size]]] * _powers(int(_BASE), room)[:size]
        at = starts[first:last] - begin
        hashes[first:last] = np.add.reduceat(values, at) * _powers(int(_BASE_INVERSE), room)[at]
        first = last
    return starts, ends, mix(hashes)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words; of all words if there are fewer, but not none."""
    n = min(n, len(words))
    if not n:
        return words
    factors = _powers(int(_MIX), n + 1)[1:]
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out += words[k:len(words) - n + 1 + k] * factors[k]
    return mix(out)
