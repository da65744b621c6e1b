"""Ids of many texts put together from those of their distinct parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def byte_ends(texts: pa.Array) -> np.ndarray:
    """Where each text of a binary array ends in its data, after the place where the first begins."""
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def groups(texts: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a binary array of about ``size`` bytes, one text at least, and where they begin."""
    ends, start = byte_ends(texts) if len(texts) else [0], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, side="right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def spread(pool: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the parts at each ``place`` in turn, and where each begins, with the end last.

    ``pool`` holds the ids of all distinct parts, ``sizes`` how many each has.
    """
    size = sizes[place]
    stop = np.concatenate([[0], np.cumsum(size)])
    return pool[np.arange(stop[-1]) + np.repeat((np.cumsum(sizes) - sizes)[place] - stop[:-1], size)], stop
