"""Hard negatives: for an anchor and a row of its own label, the rows of other
labels that are nearly, but not quite, as similar to the anchor.

Similarity is the inner product of integer vectors, and must be exact, since a
window of scores decides.  Float32 products are fast but hold 24 bits only.  So
the vectors are taken modulo several small primes, the remainders are multiplied
as float32 matrices, which is exact for each prime, and the scores are put
together again by the Chinese remainder theorem.

The rows are dealt into groups that fit a task, and every group meets the anchors
block by block.  A task returns an anchor's few best rows in its group only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import length_of, rows_of
from strata.sources.store import materialize

#: Bytes of the vectors in a group, anchors in a block, and rows compared at a time.
GROUP_BYTES, BLOCK_ANCHORS, TILE_ROWS = 64_000_000, 512, 4096
#: Scores must stay below half of this, so that they are exact in float64.
LIMIT = 2**50
BEST = "array<struct<away:long,id:long>>"
BLOCK = "group int, is_anchor boolean, ids binary, labels binary, vectors binary, scores binary"


def primes_for(length: int, most: int) -> list[int]:
    """Odd primes whose remainders can be multiplied exactly in float32, and that
    tell all inner products of ``length`` entries up to ``most`` apart."""
    largest = 2 * int(np.sqrt((2**24 - 1) / max(1, length))) + 1
    chosen, product = [], 1
    for p in range(largest | 1, 2, -2):
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
            if product > 2 * length * most * most + 1:
                if product > LIMIT:
                    break
                return chosen
    raise ValueError(f"inner products of {length} entries up to {most} are too large to be exact")


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainders of least absolute value."""
    return values - prime * np.rint(values / prime)


def remainders(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    exact = vectors.astype(np.float64)
    return [centred(exact, p).astype(np.float32) for p in primes]


def inner_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows, from their remainders by each prime."""
    score, scale = 0.0, 1
    for p, x, y in zip(primes, a, b):
        digit = centred(centred((x @ y.T).astype(np.float64) - score, p) * pow(scale, -1, p), p)
        score = score + scale * digit
        scale *= p
    return score.astype(np.int64)


class Best:
    """The best rows found so far for each of ``slots`` searches: greatest score, then smallest id."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.slot, self.score, self.id = (np.array([], np.int64),) * 3
        self.bar = np.full(slots, np.iinfo(np.int64).min)  # a row must score higher to be kept

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = rank == self.keep - 1
        self.bar[slot[last]] = score[last]
        kept = rank < self.keep
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]


def _blocks(rows: DataFrame, length: int, kind: str, groups: int, scores: int) -> DataFrame:
    """Rows of ``id``, ``label``, ``vector`` and ``scores`` as blocks; anchors, which have scores, go to all groups."""
    size = BLOCK_ANCHORS if scores else TILE_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId()
        for batch in batches:
            columns = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), rows_of(batch.column(2), length).astype(kind)]
            own = rows_of(batch.column(3), scores)
            for start in range(0, batch.num_rows, size):
                group += 1
                part = slice(start, start + size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group % groups], pa.int32()), pa.array([bool(scores)]),
                     *(pa.array([c[part].tobytes()], pa.binary()) for c in (*columns, own))],
                    ["group", "is_anchor", "ids", "labels", "vectors", "scores"])

    packed = rows.mapInArrow(pack, BLOCK)
    return packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))) if scores else packed


def _search(rows: DataFrame, anchors: DataFrame, length: int, kind: str, groups: int, primes: list[int], scores: int,
            keep: int, window: tuple[int, int] | None) -> DataFrame:
    """``(anchor, place, best)``: each anchor's ``keep`` best rows, sorted.

    Without a ``window`` they have the anchor's label.  With one, they have another
    label and score between these percentages of the anchor's score at ``place``.
    """

    def find(tiles: list[tuple[np.ndarray, ...]], ids: np.ndarray, labels: np.ndarray, own: list[np.ndarray],
             bounds: np.ndarray) -> Best:
        best = Best(bounds.size, keep)
        for row_ids, row_labels, vectors in tiles:
            if window is None and not np.isin(labels, row_labels).any():
                continue
            found = inner_products(own, remainders(vectors, primes), primes)
            same = labels[:, None] == row_labels
            allowed = same & (ids[:, None] != row_ids) if window is None else ~same
            for place in range(bounds.shape[1]):
                slots = np.arange(len(ids)) * bounds.shape[1] + place
                fits = allowed & (found > best.bar[slots, None])
                if window is not None:
                    least, most = (bounds[:, place] * share for share in window)
                    # the scores are integers, so the bounds can be rounded inwards
                    fits &= (found >= -(-least // 100)[:, None]) & (found <= (most // 100)[:, None])
                anchor, row = np.nonzero(fits)
                if len(anchor):
                    best.add(slots[anchor], found[anchor, row], row_ids[row])
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tiles, whole = None, [], True
        for batch in batches:
            for block in batch.to_pylist():
                ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
                vectors = np.frombuffer(block["vectors"], kind).reshape(-1, length)
                if block["group"] != group:
                    group, tiles = block["group"], []
                if not block["is_anchor"]:
                    tiles.append((ids, labels, vectors))
                    whole = False
                    continue
                if not whole:  # in the order of ids, so that a later row never wins a tie
                    every = [np.concatenate(c) for c in zip(*tiles)]
                    order = np.argsort(every[0], kind="stable")
                    tiles = [tuple(c[order[i:i + TILE_ROWS]] for c in every) for i in range(0, len(order), TILE_ROWS)]
                    whole = True
                bounds = np.frombuffer(block["scores"], np.int64).reshape(-1, scores)
                best = find(tiles, ids, labels, remainders(vectors, primes), bounds)
                first = np.flatnonzero(np.diff(best.slot, prepend=-1))
                pairs = pa.StructArray.from_arrays([pa.array(-best.score), pa.array(best.id)], ["away", "id"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[best.slot[first] // scores]), pa.array((best.slot[first] % scores).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(first, len(best.slot)), pa.int32()), pairs)],
                    ["anchor", "place", "best"])

    none = rows.withColumn("scores", F.array().cast("array<long>"))
    met = _blocks(none, length, kind, groups, 0).unionByName(_blocks(anchors, length, kind, groups, scores))
    found = (met.repartitionByRange(groups, "group").sortWithinPartitions("group", "is_anchor")
             .mapInArrow(search, f"anchor long, place int, best {BEST}"))
    merged = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, keep)
    return found.groupBy("anchor", "place").agg(merged.alias("best"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hard negatives of every anchor and each of its positives.

    ``rows`` has ``id`` and ``label`` (long) and ``vector`` (``array<long>``, all
    equally long, without NULL); ``is_anchor`` picks the anchors among them.  Rows
    with a NULL id or label take no part.  An anchor's ``positives`` are the
    best-scoring other rows of its label.  Its negatives for a positive are the
    ``negatives`` best rows of other labels whose score lies between the ``window``'s
    percentages of the positive's.  Ties go to the smaller id; rows that repeat an id
    and a score count once.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    rows = materialize(rows.where("id is not null and label is not null").select(
        F.col("id").cast("long"), F.col("label").cast("long"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("chosen")))
    length = length_of(rows, "vector")
    n, most = rows.agg(F.count("*"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    most = most or 0
    kind = next(k for k in ("<i2", "<i4", "<i8") if most <= np.iinfo(k).max)
    size = n * length * np.dtype(kind).itemsize
    groups = max(1, size // GROUP_BYTES, min(spark.sparkContext.defaultParallelism, size // 500_000))
    anchors = rows.where("chosen").drop("chosen")
    rows = rows.drop("chosen")
    how = (length, kind, groups, primes_for(length, most))
    alike = materialize(_search(rows, anchors.withColumn("scores", F.array(F.lit(0).cast("long"))), *how, 1, positives, None)
                        .select("anchor", F.col("best").alias("positive")))
    scores = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.coalesce(-F.get("positive", k - 1)["away"], F.lit(-1)))
    judged = anchors.join(alike, anchors["id"] == alike["anchor"]).select(
        "id", "label", "vector", scores.alias("scores"))  # no score fits a window below zero
    found = _search(rows, judged, *how, positives, negatives, window)
    return (found.join(alike, "anchor")
            .select("anchor", F.get("positive", F.col("place")).alias("positive"), F.posexplode("best").alias("rank", "negative"))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"),
                    (F.col("rank") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    (-F.col("positive.away")).alias("positive_score"), (-F.col("negative.away")).alias("negative_score")))
