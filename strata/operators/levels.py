"""Several grains in one aggregation, and the leader at one grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def multi_level_aggregate(df: DataFrame, sets: Sequence[Sequence[str]], columns: Sequence[str],
                          aggs: Sequence[Column], pre_aggregate: Sequence[Column] | None = None) -> DataFrame:
    """``GROUP BY GROUPING SETS`` over ``columns`` with a ``grouping_id`` column.

    Bit ``i`` of ``grouping_id`` (from the left of ``columns``) is set when
    that column is rolled up.  When ``pre_aggregate`` is given, rows are first
    reduced to the finest common grain (all of ``columns``) with those
    expressions, so the row expansion of the grouping sets runs on far
    fewer rows; ``aggs`` must then combine the pre-aggregated columns.
    """
    base = df
    if pre_aggregate is not None:
        base = df.groupBy(*columns).agg(*pre_aggregate)
    return base.groupingSets([list(s) for s in sets], *columns).agg(*aggs, F.grouping_id().alias("grouping_id"))


def top_at_level(levels: DataFrame, level: int, metric: str, ties: Sequence[Column],
                 columns: Sequence[str], k: int = 1) -> DataFrame:
    """The ``k`` groups of one level with the greatest non-NULL ``metric``.

    Ties are broken by ``ties`` so the answer is deterministic.  Planned as a
    per-partition top-k merged on one node (no full sort).
    """
    rows = levels.where((F.col("grouping_id") == level) & F.col(metric).isNotNull())
    return rows.orderBy(F.col(metric).desc(), *ties).limit(k).select(*columns)


def credit_once(df: DataFrame, group: Sequence[str], order: Sequence[Column], measure: str, out: str) -> DataFrame:
    """Copy ``measure`` to ``out`` on the first row of each group under
    ``order`` and 0 on the others, so a sum over any grain counts each
    group's value once (a team's win once per game).  The window holds one
    group, such as one team's roster in one game."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.when(F.row_number().over(w) == 1, F.col(measure)).otherwise(F.lit(0)).cast("int"))
