"""Ordered sequences per entity: positions, running totals, rolling sums,
islands of hits and longest runs.

A plain window over an entity puts all of that entity's rows in one task,
and one team or player may hold a large share of the data.  The running
totals here are computed in two levels instead: a window over
(entity, chunk) gives local positions and sums, a small window over the
per-chunk totals gives each chunk's offset, and a join adds them.  The
chunk is a coarse, order-preserving bucket (such as the month of a game
date), so each task sees one entity-chunk, while the result equals a
window over the whole sequence exactly.  Rolling sums over the last ``n``
rows are differences of running totals, looked up by an equi-join on
(entity, position), which also spreads a hot entity across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import materialize


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column,
                   values: dict[str, Column], position: str = "pos") -> DataFrame:
    """Add ``position`` (1-based, in ``order``) and, for each name in
    ``values``, the running sum of that column up to and including the row.

    ``chunk`` must be non-decreasing along ``order`` within an entity.
    Sums of NULL count as 0.
    """
    keys = list(keys)
    data = df.withColumn("_chunk", chunk)
    for name, col in values.items():
        data = data.withColumn(f"_v_{name}", F.coalesce(col.cast("long"), F.lit(0)))
    local_w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local_run = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("_lpos", F.row_number().over(local_w))
    for name in values:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local_run))
    # Both the chunk totals and the final join read the windowed rows, so they
    # are written once to the checkpoint folder: the input and the window are
    # computed once instead of once per branch, and the lineage is cut.
    local = materialize(local)
    # Chunk totals come from the windowed rows (last position and running sum
    # of each chunk), so they reuse the window's (entity, chunk) partitioning
    # instead of scanning and shuffling the input a second time.
    totals = local.groupBy(*keys, "_chunk").agg(
        F.max("_lpos").alias("_n"),
        *[F.max_by(f"_l_{name}", "_lpos").alias(f"_s_{name}") for name in values])
    chunk_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_n").over(chunk_w), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{name}").over(chunk_w), F.lit(0)).alias(f"_off_{name}") for name in values])
    joined = local.join(offsets, [*keys, "_chunk"], "inner")
    out = joined.withColumn(position, (F.col("_lpos") + F.col("_off_n")).cast("long"))
    for name in values:
        out = out.withColumn(name, (F.col(f"_l_{name}") + F.col(f"_off_{name}")).cast("long"))
    helper = ["_chunk", "_lpos", "_off_n"] + [f"_{t}_{name}" for name in values for t in ("v", "l", "off")]
    return out.drop(*helper)


def rolling_from_totals(df: DataFrame, keys: Sequence[str], total: str, n: int, out: str,
                        position: str = "pos") -> DataFrame:
    """Sum over the current row and the ``n - 1`` before it, from a running
    total: ``total(pos) - total(pos - n)``, with the earlier total found by
    an equi-join on (keys, position)."""
    keys = list(keys)
    earlier = df.select(*keys, (F.col(position) + n).alias(position), F.col(total).alias("_earlier"))
    j = df.join(earlier, [*keys, position], "left")
    return j.withColumn(out, (F.col(total) - F.coalesce(F.col("_earlier"), F.lit(0))).cast("long")).drop("_earlier")


def longest_per_key(groups: DataFrame, keys: Sequence[str], length: str, tie: str,
                    out_cols: Sequence[str]) -> DataFrame:
    """Per key, the group with the greatest ``length``, smallest ``tie`` on ties.

    A max over a struct: partial aggregation per task, so a hot key is
    reduced map-side rather than collected into one task.
    """
    best = F.max(F.struct(F.col(length).alias("_len"), (-F.col(tie)).alias("_neg"),
                          *[F.col(c) for c in out_cols if c not in (length, tie)]))
    agg = groups.groupBy(*keys).agg(best.alias("_best"))
    sel = [F.col(k) for k in keys]
    for c in out_cols:
        if c == length:
            sel.append(F.col("_best._len").alias(length))
        elif c == tie:
            sel.append((-F.col("_best._neg")).alias(tie))
        else:
            sel.append(F.col(f"_best.{c}").alias(c))
    return agg.select(*sel)


def island_lengths(islands: DataFrame, keys: Sequence[str], island: str, hit: str,
                   count_breaker: bool = False) -> DataFrame:
    """Length of each island: its hits, or all its rows (the opening miss
    included) when ``count_breaker`` is set."""
    length = F.count(F.lit(1)) if count_breaker else F.sum(hit)
    return islands.groupBy(*keys, island).agg(length.cast("long").alias("streak_length"))


def run_lengths(df: DataFrame, keys: Sequence[str], value: str, position: str, same_count: str) -> DataFrame:
    """Lengths of runs of equal ``value`` (0/1) along ``position``.

    ``same_count`` is the running count of rows equal to the current value;
    ``position - same_count`` is constant along a run (gaps and islands).
    """
    run_id = F.col(position) - F.col(same_count)
    return df.groupBy(*keys, value, run_id.alias("_run")).agg(F.count(F.lit(1)).alias("run_length"))
