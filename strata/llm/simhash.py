"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits summarize a text's word shingles, and texts are linked
when their fingerprints differ in few bits.  Links are found exactly, in two
steps.  Fingerprints within ``d`` bits agree in two of ``d + 2`` bands of bits, so
the values of each two bands gather a bucket of possible partners.  A bucket is
searched through a vantage-point tree: branches whose distance from the
vantage point rules out a partner are skipped.  A bucket too large for one task
is split into shards by the same distances, and fingerprints near a shard's
boundary are searched in the next shard too.

Copies share a fingerprint and are searched once, and a search returns groups,
never pairs, so the work doesn't grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from strata.llm.grouped import whole_groups
from strata.operators.graph import connected_components
from strata.sources.store import materialize

#: Bits are counted over groups of about this many shingles.
GROUP_SHINGLES = 100_000
LEAF = 64


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``width`` words, or of the whole if there are fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[width - 1:].tolist() or [len(joined)]
    starts = [0, *(ends[:len(last) - 1] + 1).tolist()]
    return [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)]


def majority(hashes: list[list[int]]) -> np.ndarray:
    """For each list, the bits set in more than half of its hashes."""
    out = np.zeros(len(hashes), np.uint64)
    sizes = np.array([len(h) for h in hashes])
    full = np.flatnonzero(sizes)
    if len(full):
        values = np.array([x for h in hashes for x in h], "<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(sizes[full]) - sizes[full]
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * counts > sizes[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprint(text: Column, width: int = 4) -> Column:
    """SimHash of a text column as a signed long; zero for NULL and texts without words."""

    @F.arrow_udf(T.LongType())
    def simhash(text: pa.Array) -> pa.Array:
        done, group, size = [], [], 0
        for x in text.cast(pa.binary()):
            group.append(shingle_hashes(x.as_py() or b"", width))
            size += len(group[-1])
            if size > GROUP_SHINGLES:
                done.append(majority(group))
                group, size = [], 0
        done.append(majority(group))
        return pa.array(np.concatenate(done).view(np.int64))

    return simhash(text)


class VantageTree:
    """Fingerprints by their distance from vantage points; found ones are removed."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.nodes: list[list] = []  # [vantage, least and greatest distance inside, same outside, children] or [indices]
        self.root = self._build(np.arange(len(codes)))

    def _build(self, every: np.ndarray) -> int:
        self.nodes.append([])
        work = [(0, every)]
        while work:
            at, part = work.pop()
            if len(part) > LEAF:
                vantage = self.codes[part[0]]
                distance = np.bitwise_count(self.codes[part] ^ vantage)
                near = distance <= np.median(distance)
                if not near.all():
                    inner, outer = distance[near], distance[~near]
                    child = len(self.nodes)
                    self.nodes += [[], []]
                    self.nodes[at] = [vantage, int(inner.max()), int(outer.min()), child]
                    work += [(child, part[near]), (child + 1, part[~near])]
                    continue
            self.nodes[at] = [part]
        return 0

    def take(self, code: np.uint64, radius: int) -> list[int]:
        """Remove and return the fingerprints within ``radius`` bits of ``code``."""
        found: list[int] = []
        work = [self.root]
        while work:
            at = work.pop()
            node = self.nodes[at]
            if len(node) == 1:
                part = node[0]
                if len(part):
                    hit = np.bitwise_count(self.codes[part] ^ code) <= radius
                    if hit.any():
                        found += part[hit].tolist()
                        node[0] = part[~hit]
                continue
            vantage, inside, outside, child = node
            distance = int(vantage ^ code).bit_count()
            if distance - radius <= inside:
                work.append(child)
            if distance + radius >= outside:
                work.append(child + 1)
        return found


def linked_groups(codes: np.ndarray, radius: int) -> list[np.ndarray]:
    """Groups of two or more codes connected by steps of at most ``radius`` bits."""
    groups = []
    tree = VantageTree(codes)
    seen = np.zeros(len(codes), bool)
    for first in range(len(codes)):
        if seen[first]:
            continue
        members = tree.take(codes[first], radius)
        for i in members:  # grows while the group does
            members += tree.take(codes[i], radius)
        seen[members] = True
        if len(members) > 1:
            groups.append(codes[members])
    return groups


def _buckets(codes: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """``(shard, code)``: every fingerprint in each shard where it may have partners."""
    bounds = [64 * i // (radius + 2) for i in range(radius + 3)]
    bands = [(b - a, F.shiftrightunsigned("code", a).bitwiseAND((1 << (b - a)) - 1)) for a, b in zip(bounds, bounds[1:])]
    pairs = [F.shiftleft(x, width).bitwiseOR(y) for (_, x), (width, y) in combinations(bands, 2)]
    banded = codes.select("code", F.posexplode(F.array(*pairs)).alias("band", "value"))
    large = materialize(banded.groupBy("band", "value").agg(F.count("*").alias("n"), F.min("code").alias("vantage"))
                        .where(F.col("n") > shard_rows).drop("n"))
    marked = banded.join(large, ["band", "value"], "left").withColumn(
        "ring", F.coalesce(F.bit_count(F.col("code").bitwiseXOR(F.col("vantage"))), F.lit(0)))
    key = Window.partitionBy("band", "value").orderBy("ring")  # 65 rings at most
    rings = materialize(marked.where("vantage is not null").groupBy("band", "value", "ring").agg(F.count("*").alias("n"))
                        .withColumn("shard", F.floor((F.sum("n").over(key) - F.col("n")) / shard_rows))
                        .withColumn("shards", F.array_distinct(F.collect_list("shard").over(key.rangeBetween(0, radius))))
                        .select("band", "value", "ring", "shards"))
    return (marked.join(rings, ["band", "value", "ring"], "left")
            .select("code", "band", "value", F.explode(F.coalesce("shards", F.array(F.lit(0).cast("long")))).alias("part"))
            .select(F.xxhash64("band", "value", "part").alias("shard"), "code"))


def near_groups(codes: DataFrame, radius: int, shard_rows: int = 50_000) -> DataFrame:
    """``(v, g)``: membership of fingerprints in groups linked within a shard.

    ``codes`` has distinct values in ``code``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups(keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
            found = []
            begin = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            end = np.append(begin[1:], len(keys))
            shared = end - begin > 1
            for a, b in zip(begin[shared].tolist(), end[shared].tolist()):
                found += linked_groups(codes[a:b].view(np.uint64), radius)
            member = np.concatenate([g.view(np.int64) for g in found]) if found else np.array([], np.int64)
            group = np.repeat([g.view(np.int64).min() for g in found], [len(g) for g in found]).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(member), pa.array(group)], ["v", "g"])

        for shard in whole_groups(batches):
            yield groups(*(c.to_numpy() for c in shard.columns))

    shards = _buckets(codes, radius, shard_rows).repartition("shard").sortWithinPartitions("shard")
    return shards.mapInArrow(search, "v long, g long")


def near_duplicates(fingerprints: DataFrame, radius: int = 4, shard_rows: int = 50_000) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable by links of at most
    ``radius`` bits.  Rows with a NULL id take part and get their group's id;
    repeated ids stay repeated.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    codes = materialize(fingerprints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first")))
    members = materialize(near_groups(codes.select("code"), radius, shard_rows))
    linked = materialize(connected_components(members, members.select("v")))
    firsts = (codes.join(linked, codes["code"] == linked["v"]))
    lowest = materialize(firsts.groupBy("component").agg(F.min("first").alias("component_id")))
    moved = materialize(linked.join(lowest, "component").select(F.col("v").alias("code"), "component_id"))
    named = materialize(codes.join(moved, "code", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("component_id", "first").alias("component_id")))
    return fingerprints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
