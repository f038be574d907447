"""Hashes of the words of many texts at once, with NumPy instead of a Python loop over words.

A word is a run of bytes other than space and the controls 9 to 13, with A-Z
lower-cased. Its 64-bit hash is a polynomial over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Memo(dict):
    """Values that a process remembers; a copy that travels to a task starts empty.

    Cached functions are sent by name, which a worker without the package can't resolve.
    """

    def __reduce__(self):
        return Memo, ()


_POWERS = Memo()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below n."""
    if n not in _POWERS:
        _POWERS.clear()
        _POWERS[n] = _all_powers(n)
    return _POWERS[n]


def _all_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, and the end; null texts are empty."""
    data = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    raw = data.buffers()[2]
    body = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    return body, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and how many words each text has."""
    return word_features(texts)[:2]


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words in order, how many words each text has, and the last two bytes of each word."""
    body, offsets = text_bytes(texts)
    if not len(body):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64), np.empty(0, np.uint16)
    inside = ~_SPACE[body]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(body))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in slices, so that memory follows the slice and not the texts
        last = max(first + 1, int(np.searchsorted(stops, starts[first] + SLICE_BYTES, "right")))
        low, high = starts[first], stops[last - 1]
        up, down = _powers(max(SLICE_BYTES, 1 << int(high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((_LOWER[body[low:high]].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=sums[1:])
        at, to = starts[first:last] - low, stops[first:last] - low
        hashes[first:last] = mix((sums[to] - sums[at]) * down[at])
        first = last
    counts = np.diff(np.searchsorted(starts, offsets))
    endings = _LOWER[body[stops - 1]].astype(np.uint16)
    endings += np.where(stops - starts > 1, _LOWER[body[stops - 2]], 0).astype(np.uint16) << np.uint16(8)
    return hashes, counts, endings
