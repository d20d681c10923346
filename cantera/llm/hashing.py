"""64-bit hashes of byte spans, words and word shingles with numpy.

A text's prefix hash takes one pass over its bytes; the hash of any span then costs one
subtraction and one multiplication, so thousands of overlapping spans are hashed in one array step.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64, kept for the next text."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def prefix_hash(data: bytes) -> np.ndarray:
    """``len(data) + 1`` running sums from which ``span_hash`` takes the hash of any span."""
    symbols = _SYMBOLS[np.frombuffer(data, np.uint8)]
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _power_table(_BASE, len(symbols)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``; equal bytes have equal hashes wherever they lie."""
    return mix((prefix[end] - prefix[start]) * _power_table(_INVERSE, len(prefix))[start])


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text: runs free of ASCII white space, with A-Z in lower case."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if not data:
        return np.empty(0, np.uint64)
    byte = np.frombuffer(data, np.uint8)
    gap = np.ones(len(byte) + 2, bool)
    gap[1:-1] = (byte == 32) | ((byte >= 9) & (byte <= 13))
    start = np.flatnonzero(gap[:-1] & ~gap[1:])
    end = np.flatnonzero(~gap[:-1] & gap[1:])
    return span_hash(prefix_hash(data), start, end)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words. A shorter text has its whole word
    sequence as its only shingle; a text without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    last = len(hashes) - width + 1
    joined = np.full(last, width, np.uint64)
    for i in range(width):
        joined = mix(joined * _BASE + hashes[i:i + last])
    return np.unique(joined)
