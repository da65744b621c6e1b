"""Whole groups of rows from the batches of a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables in which no group of equal first-column values is cut.

    The batches are sorted by that column, which holds integers.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        if waiting and waiting[0].column(0)[0].as_py() == keys[-1]:
            waiting.append(batch)
            continue
        start = int(np.searchsorted(keys, keys[-1]))
        if waiting or start:
            yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
        waiting = [batch.slice(start)]
    if waiting:
        yield pa.Table.from_batches(waiting)
