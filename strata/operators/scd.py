"""Type 2 slowly changing dimensions: backfill in one pass, and one-period
increments that touch only the open versions and the new period.

Ranges are inclusive at both ends.  A version is open when its end equals
the snapshot period it is stored under.  Tracked columns compare NULL-safe:
NULL equals NULL and differs from any value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import differs


@dataclass(frozen=True)
class ScdSpec:
    keys: tuple[str, ...] = ("actorid",)
    tracked: tuple[str, ...] = ("quality_class", "is_active")
    label: str | None = "actor"
    start: str = "start_year"
    end: str = "end_year"
    snapshot: str = "current_year"


ACTOR_HISTORY = ScdSpec()


def flag_changes(df: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str],
                 out: str = "changed") -> DataFrame:
    """1 where a tracked column differs from the entity's previous row, 0 on
    its first row.  The window is keyed by entity only."""
    w = Window.partitionBy(*keys).orderBy(period)
    prev = [F.lag(c).over(w) for c in tracked]
    first = F.lag(F.col(period)).over(w).isNull()
    return df.withColumn(out, F.when(first, 0)
                         .when(differs([F.col(c) for c in tracked], prev), 1)
                         .otherwise(0).cast("int"))


def assign_streaks(df: DataFrame, keys: Sequence[str], period: str, flag: str = "changed",
                   out: str = "streak") -> DataFrame:
    """Run number: running sum of the change flag, so runs count from 0."""
    run = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(flag).over(run).cast("long"))


def collapse_runs(segments: DataFrame, spec: ScdSpec, as_of: int) -> DataFrame:
    """Merge consecutive segments with equal tracked values into versions.

    ``segments`` has the keys, tracked columns, label and ``spec.start`` /
    ``spec.end`` per segment, segments of an entity not overlapping.  Dense
    yearly rows are segments of length one.  Flags, run numbers and the
    grouping share one partitioning on the keys, so this adds no shuffle
    beyond the one window exchange.
    """
    flagged = flag_changes(segments, spec.keys, spec.start, spec.tracked, "_changed")
    runs = assign_streaks(flagged, spec.keys, spec.start, "_changed", "_run")
    aggs = [F.min(spec.start).alias(spec.start), F.max(spec.end).alias(spec.end)]
    if spec.label:
        aggs.insert(0, F.max(spec.label).alias(spec.label))
    out = runs.groupBy(*spec.keys, "_run", *spec.tracked).agg(*aggs)
    cols = [*spec.keys] + ([spec.label] if spec.label else []) + [*spec.tracked, spec.start, spec.end]
    return out.select(*cols, F.lit(as_of).cast("int").alias(spec.snapshot))


def segments_from_active(active: DataFrame, period: str, next_col: str, as_of: int, spec: ScdSpec,
                         active_col: str = "is_active") -> DataFrame:
    """Segments of a dense snapshot built from its active rows alone.

    Each active period is one active segment; the inactive periods up to the
    next active one (or ``as_of``) are one inactive segment with the same
    class and label.  This avoids materialising one row per entity-year.
    """
    rows = active.where(F.col(period) <= as_of)
    stop = F.least(F.coalesce(F.col(next_col) - 1, F.lit(as_of)), F.lit(as_of))
    other = [c for c in spec.tracked if c != active_col]
    carried = [F.col(c).alias(c) for c in other] + ([F.col(spec.label).alias(spec.label)] if spec.label else [])
    on = F.struct(*carried, F.lit(True).alias(active_col),
                  F.col(period).alias(spec.start), F.col(period).alias(spec.end))
    off = F.struct(*carried, F.lit(False).alias(active_col),
                   (F.col(period) + 1).alias(spec.start), stop.alias(spec.end))
    both = F.filter(F.array(on, off), lambda s: s[spec.start] <= s[spec.end])
    return rows.select(*spec.keys, F.inline(both))


def scd2_backfill(dense: DataFrame, period: str, as_of: int, spec: ScdSpec = ACTOR_HISTORY) -> DataFrame:
    """Versions of dense per-period rows up to ``as_of``, stamped ``as_of``."""
    rows = dense.where(F.col(period) <= as_of)
    seg = rows.withColumn(spec.start, F.col(period)).withColumn(spec.end, F.col(period))
    return collapse_runs(seg, spec, as_of)


def scd2_split(history: DataFrame, as_of: int, spec: ScdSpec = ACTOR_HISTORY) -> tuple[DataFrame, DataFrame]:
    """``(open, closed)`` versions of one history snapshot."""
    is_open = F.col(spec.end) == F.lit(as_of)
    return history.where(is_open), history.where(~is_open)


def scd2_delta(open_versions: DataFrame, incoming: DataFrame, period_value: int,
               spec: ScdSpec = ACTOR_HISTORY) -> DataFrame:
    """Entities of the new period that are new or changed against their open
    version: new values, the open version's start (NULL if new), end = period."""
    o = open_versions.select(*spec.keys, *[F.col(c).alias(f"_o_{c}") for c in spec.tracked],
                             F.col(spec.start).alias("previous_start_year"))
    j = incoming.join(o, list(spec.keys), "left")
    changed = F.col("previous_start_year").isNull() | differs(
        [F.col(c) for c in spec.tracked], [F.col(f"_o_{c}") for c in spec.tracked])
    cols = [*spec.keys] + ([spec.label] if spec.label else []) + [*spec.tracked]
    return j.where(changed).select(*cols, "previous_start_year",
                                   F.lit(period_value).cast("int").alias(spec.end))


def scd2_incremental(history: DataFrame, incoming: DataFrame, period_value: int,
                     spec: ScdSpec = ACTOR_HISTORY) -> DataFrame:
    """The next history snapshot from the previous one and the new period.

    One full outer join of the open versions with the incoming rows decides
    every case: an unchanged entity extends its version; a changed one keeps
    the old version and opens ``[period, period]``; a new one opens
    ``[period, period]``; an entity missing from the new period keeps its
    version as it was (so it counts as closed from now on).  Closed versions
    pass through.  The incoming label replaces the stored one on every row
    the new period touched.
    """
    prev_period = period_value - 1
    open_v, closed = scd2_split(history, prev_period, spec)
    cols = [*spec.keys] + ([spec.label] if spec.label else []) + [*spec.tracked, spec.start, spec.end]
    values = [c for c in cols if c not in spec.keys]
    o = open_v.select(*spec.keys, F.struct(*values).alias("o"))
    t = incoming.select(*spec.keys, F.struct(*[c for c in values if c not in (spec.start, spec.end)]).alias("t"))
    j = o.join(t, list(spec.keys), "full_outer")
    has_o, has_t = F.col("o").isNotNull(), F.col("t").isNotNull()
    same = ~differs([F.col(f"o.{c}") for c in spec.tracked], [F.col(f"t.{c}") for c in spec.tracked])

    def version(src: str, start, end, label_col=None):
        fields = [F.col(f"{src}.{c}").alias(c) for c in spec.tracked] + \
                 [start.cast("int").alias(spec.start), end.cast("int").alias(spec.end)]
        if spec.label:
            fields.insert(0, label_col.alias(spec.label))
        return F.struct(*fields)

    touched_label = None
    if spec.label:
        touched_label = F.when(has_t, F.col(f"t.{spec.label}")).otherwise(F.col(f"o.{spec.label}"))
    new_label = F.col(f"t.{spec.label}") if spec.label else None
    extended = version("o", F.col(f"o.{spec.start}"), F.lit(period_value), touched_label)
    kept = version("o", F.col(f"o.{spec.start}"), F.col(f"o.{spec.end}"), touched_label)
    opened = version("t", F.lit(period_value), F.lit(period_value), new_label)
    rows = (F.when(has_o & has_t & same, F.array(extended))
             .when(has_o & has_t, F.array(kept, opened))
             .when(has_o, F.array(kept))
             .otherwise(F.array(opened)))
    current = j.select(*spec.keys, F.inline(rows))
    out = current.unionByName(closed.select(*cols))
    return out.select(*cols, F.lit(period_value).cast("int").alias(spec.snapshot))


def expand_versions(history: DataFrame, spec: ScdSpec = ACTOR_HISTORY, period: str = "year") -> DataFrame:
    """One row per entity and period covered by a version (exact point lookups
    then become equi-joins on (keys, period) instead of range joins)."""
    return history.withColumn(period, F.explode(F.sequence(F.col(spec.start), F.col(spec.end))))


def _branch_columns(spec: ScdSpec) -> list[str]:
    return [*spec.keys] + ([spec.label] if spec.label else []) + [*spec.tracked, spec.start, spec.end]


def scd2_unchanged(open_versions: DataFrame, incoming: DataFrame, period_value: int,
                   spec: ScdSpec = ACTOR_HISTORY) -> DataFrame:
    """Open versions whose entity arrives unchanged, extended to ``period_value``
    (labelled with the incoming name).  One branch of :func:`scd2_incremental`."""
    t = incoming.select(*spec.keys, *[F.col(c).alias(f"_t_{c}") for c in spec.tracked],
                        *([F.col(spec.label).alias("_t_label")] if spec.label else []))
    j = open_versions.join(t, list(spec.keys), "inner")
    same = ~differs([F.col(c) for c in spec.tracked], [F.col(f"_t_{c}") for c in spec.tracked])
    out = j.where(same).withColumn(spec.end, F.lit(period_value).cast("int"))
    if spec.label:
        out = out.withColumn(spec.label, F.col("_t_label"))
    return out.select(*_branch_columns(spec))


def scd2_changed(open_versions: DataFrame, incoming: DataFrame, period_value: int,
                 spec: ScdSpec = ACTOR_HISTORY) -> DataFrame:
    """Entities whose tracked values changed: the old version as it stood
    (with the incoming name) and a new ``[period, period]`` version."""
    t = incoming.select(*spec.keys, F.struct(*[c for c in _branch_columns(spec)
                                               if c not in spec.keys and c not in (spec.start, spec.end)]).alias("t"))
    j = open_versions.join(t, list(spec.keys), "inner")
    changed = differs([F.col(c) for c in spec.tracked], [F.col(f"t.{c}") for c in spec.tracked])
    old_fields = [F.col(f"t.{spec.label}").alias(spec.label)] if spec.label else []
    old = F.struct(*old_fields, *[F.col(c).alias(c) for c in spec.tracked],
                   F.col(spec.start).alias(spec.start), F.col(spec.end).alias(spec.end))
    new = F.struct(*([F.col(f"t.{spec.label}").alias(spec.label)] if spec.label else []),
                   *[F.col(f"t.{c}").alias(c) for c in spec.tracked],
                   F.lit(period_value).cast("int").alias(spec.start), F.lit(period_value).cast("int").alias(spec.end))
    return j.where(changed).select(*spec.keys, F.inline(F.array(old, new))).select(*_branch_columns(spec))


def scd2_new(open_versions: DataFrame, incoming: DataFrame, period_value: int,
             spec: ScdSpec = ACTOR_HISTORY) -> DataFrame:
    """Entities with no open version open ``[period, period]`` (anti-join)."""
    j = incoming.join(open_versions.select(*spec.keys), list(spec.keys), "left_anti")
    return (j.withColumn(spec.start, F.lit(period_value).cast("int"))
             .withColumn(spec.end, F.lit(period_value).cast("int")).select(*_branch_columns(spec)))
