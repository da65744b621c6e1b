"""The run of consecutive rows with the greatest sum, per entity.

Any stretch of rows has a summary of fixed size: all of it, and the best runs at its
start, at its end and anywhere inside.  The summaries of two neighbouring stretches
give that of both.  So the rows are summarized by entity and chunk, such as a month,
and the chunks' summaries are then merged, which spreads a busy entity over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = ["whole", "head", "tail", "best"]


def _joined(left: Column, right: Column) -> Column:
    """One run after the other.  Runs sort by greatest sum, then fewest rows, then earliest start."""
    return F.struct((left["away"] + right["away"]).alias("away"), (left["rows"] + right["rows"]).alias("rows"),
                    left["first"].alias("first"), right["last"].alias("last"))


def _merged(left: Column, right: Column) -> Column:
    return F.struct(
        _joined(left["whole"], right["whole"]).alias("whole"),
        F.least(left["head"], _joined(left["whole"], right["head"])).alias("head"),
        F.least(right["tail"], _joined(left["tail"], right["whole"])).alias("tail"),
        F.least(left["best"], right["best"], _joined(left["tail"], right["head"])).alias("best"))


def _merge_all(summaries: Column) -> Column:
    """The summary of an array of summaries in order."""
    return F.aggregate(F.slice(summaries, 2, F.size(summaries)), F.get(summaries, F.lit(0)), _merged)


def best_runs(rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, value: str) -> DataFrame:
    """Each entity's run of one or more rows with the greatest sum of ``value``: its
    ``total``, number of ``rows``, and the ``first`` and ``last`` row's ``order`` columns as structs.

    Ties go to the run with fewest rows, then to the earliest.  ``order`` must tell an
    entity's rows apart, and ``chunk`` must not fall along it.  NULL values count as zero.
    """
    at = F.struct(*order)
    run = F.struct((-F.coalesce(F.col(value), F.lit(0)).cast("long")).alias("away"), F.lit(1).cast("long").alias("rows"),
                   at.alias("first"), at.alias("last"))
    single = F.struct(at.alias("at"), F.struct(*[run.alias(p) for p in PARTS]).alias("summary"))
    by_chunk = rows.groupBy(*keys, chunk.alias("chunk")).agg(F.array_sort(F.collect_list(single)).alias("each"))
    by_chunk = by_chunk.select(*keys, F.struct("chunk", _merge_all(F.col("each.summary")).alias("summary")).alias("part"))
    best = by_chunk.groupBy(*keys).agg(_merge_all(F.array_sort(F.collect_list("part"))["summary"])["best"].alias("best"))
    return best.select(*keys, (-F.col("best.away")).alias("total"), "best.rows", "best.first", "best.last")
