"""Packing documents into training sequences, in their given order.

Within each partition the documents' tokens form one stream.  Dynamic
programming cuts it into windows of at most the sequence length, at the ends
of documents or sentences where possible, so that padding plus the penalties
for cut documents is least.  The best earlier cut for every window end comes
from a monotone queue, so the work grows with the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.bpe import LibraryEncoder, encoder, read_spec

#: Penalties, in tokens of padding, for a cut at a sentence's end and elsewhere in a document.
SENTENCE_CUT, FORCED_CUT = 2, 24
#: Stretches without a sentence's end may be cut at every so many tokens.
LONGEST_STRETCH = 64
#: The stream is cut in blocks of about this many tokens, which bounds a task's memory.
BLOCK_TOKENS = 200_000


def candidates(ids: np.ndarray, ends: np.ndarray, is_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, ascending, and their penalties.

    ``ends`` are the documents' ends; ``is_stop`` tells the tokens that end a sentence.
    """
    stops = np.union1d(np.flatnonzero(is_stop[ids]) + 1, ends)
    gaps = np.diff(stops, prepend=0)
    inner = (gaps - 1) // LONGEST_STRETCH
    first = np.repeat(stops - gaps, inner)
    step = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    cuts = np.union1d(stops, first + step * LONGEST_STRETCH)
    penalty = np.full(len(cuts), FORCED_CUT)
    penalty[np.searchsorted(cuts, stops)] = SENTENCE_CUT
    penalty[np.searchsorted(cuts, ends)] = 0
    return cuts, penalty


def best_cuts(cuts: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Ends of the windows with the least padding plus penalties.

    A window is padded to ``length`` unless it holds a power of two of tokens.
    """
    at = np.concatenate([[0], cuts])
    index = np.full(int(at[-1]) + length, -1)  # the last ones stand for positions before the first
    index[at] = np.arange(len(at))
    sizes = 1 << np.arange((length - 1).bit_length())
    starts = index[at[1:, None] - sizes]
    # windows that need no padding: their starts, in the order of their ends, and how many each end has
    exact, counts = starts[starts >= 0].tolist(), (starts >= 0).sum(axis=1).tolist()
    used = 0
    at, fees = at.tolist(), [0, *penalty.tolist()]
    cost, came = [0], [0]
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, index), ascending in both
    for j, n in enumerate(counts, 1):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, start = queue[0]
        least += length - here
        if n:
            for i in exact[used:used + n]:
                if cost[i] < least:
                    least, start = cost[i], i
            used += n
        least += fees[j]
        cost.append(least)
        came.append(start)
        key = least + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    out, j = [], len(at) - 1
    while j:
        out.append(at[j])
        j = came[j]
    return out[::-1]


class _Stream:
    """Documents waiting to be cut: whole ones, and the rest of one cut before."""

    def __init__(self, length: int, is_stop: np.ndarray, first_id: int):
        self.length, self.is_stop, self.sequence = length, is_stop, first_id
        self.docs: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens in all, ids from start
        self.size = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def cut(self, last: bool) -> Iterator[tuple]:
        """Pieces of the stream so far; unless ``last``, its final window stays."""
        if not self.docs:
            return
        ids = np.concatenate([d[3] for d in self.docs])
        ends = np.cumsum([len(d[3]) for d in self.docs])
        windows = best_cuts(*candidates(ids, ends, self.is_stop), self.length)
        done = windows[-1] if last else ([0] + windows)[-2]
        windows = np.array([w for w in windows if w <= done], np.int64)
        points = np.union1d(windows, ends[ends < done])
        start = 0
        for end in points.tolist():
            d = int(np.searchsorted(ends, start, side="right"))
            w = int(np.searchsorted(windows, start, side="right"))
            doc_id, skipped, total, own = self.docs[d]
            begun = int(ends[d]) - len(own)
            offset = start - (int(windows[w - 1]) if w else 0)
            yield (doc_id, skipped + start - begun, end - start, total, self.sequence + w, offset,
                   ids[start:end].tobytes())
            start = end
        self.sequence += len(windows)
        kept = int(np.searchsorted(ends, done, side="right"))
        rest = self.docs[kept:]
        if rest:
            doc_id, skipped, total, own = rest[0]
            used = done - (int(ends[kept]) - len(own))
            rest[0] = (doc_id, skipped + used, total, own[used:])
        self.docs, self.size = rest, int(ends[-1]) - done


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_token: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence.

    Each document's tokens are those of its text (none for NULL) and then
    ``end_token``.  ``start`` counts the document's tokens before the piece and
    ``offset`` those before it in its sequence; ``tokens`` holds the piece's ids
    as little-endian 32-bit integers.  Rows keep the order of their partition;
    a repeated document is packed each time.
    """
    spec = read_spec(tokenizer)
    key = docs.select("doc_id").schema[0].dataType
    schema = T.StructType([T.StructField("doc_id", key), *(T.StructField(c, T.LongType()) for c in (
        "start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("tokens", T.BinaryType())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(LibraryEncoder, spec)
        stream = _Stream(length, words.sentence_ends(), TaskContext.get().partitionId() << 33)
        types = None

        def batch(last: bool) -> pa.RecordBatch:
            columns = list(zip(*stream.cut(last))) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for rows in batches:
            types = types or [rows.column(0).type, *[pa.int64()] * 5, pa.binary()]
            doc_ids = iter(rows.column(0).to_pylist())
            for ids, counts in words.encode(rows.column(1)):
                for own in np.split(ids, np.cumsum(counts)[:-1]):
                    stream.add(next(doc_ids), np.append(own, np.uint32(end_token)))
                    if stream.size >= BLOCK_TOKENS:
                        yield batch(False)
        if types:
            yield batch(True)
        words.forget()  # the worker may go on to other work

    return docs.select("doc_id", "text").mapInArrow(packed, schema)
