"""Compact bytes for the word lists and positions that travel between blocks of documents and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def squeeze(data: bytes | memoryview) -> bytes:
    """Compressed bytes, led by their uncompressed length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def squeeze_ints(values: np.ndarray) -> bytes:
    """Compressed 32-bit integers; small ones cost little, as equal bytes of all numbers stand together."""
    return squeeze(np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unsqueeze_ints(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(unsqueeze(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s : s + n]`` for each start and length."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with its places, both ascending."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order])) + 1
    return ((int(values[own[0]]), own) for own in np.split(order, cuts) if len(own))
