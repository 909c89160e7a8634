"""Word and shingle hashes of many texts at once, as numpy arrays.

Words are maximal runs without the bytes 0x20 and 0x09-0x0D; A-Z count as a-z. A
word's hash is a polynomial over its bytes taken from a running sum, so a whole batch
of texts is hashed without a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, which bounds the memory of one call (a longer text is hashed alone).
BLOCK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _BASE)


_LETTER = _letters()


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks (first row, bytes, row bounds) of a string column; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each row's words."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return span_hasher(_LETTER[data])(start, end), np.searchsorted(start, bounds)


def span_hasher(symbols: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Hashes of any spans (start, end) of a sequence, each in constant time.

    Equal spans have equal hashes wherever they lie and whatever surrounds them.
    """
    n = len(symbols)
    powers = np.full(n + 1, _BASE | np.uint64(1))
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * powers[:n], out=total[1:])
    whole = np.uint64(pow(int(_BASE) | 1, -n, 1 << 64))
    # Scaling by the power of what follows makes the hash independent of the position.
    return lambda start, end: mix((total[end] - total[start]) * powers[n - start] * whole)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words; a shorter row is one run of all its words."""
    counts = np.diff(bounds)
    n = len(words)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    row = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][row] - np.arange(n)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += np.where(left > k, padded[k : k + n] * weights[k], np.uint64(0))
    short = counts < size
    runs = mix(runs + np.where(short, counts, size).astype(np.uint64)[row])
    keep = (left >= size) | (short[row] & (left == counts[row]))
    return runs[keep], np.concatenate([[0], np.cumsum(np.where(short, counts > 0, counts - size + 1))])
