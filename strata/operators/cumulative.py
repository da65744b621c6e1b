"""Cumulative snapshot tables: one row per entity per period carrying its
whole history as an array.

The backfill never loops over periods.  It compresses the facts to one row
per entity and active period, runs one window per entity over those rows
(at most one row per period, so no entity is large here), then expands each
active row over the following inactive periods.  Inactive periods change
nothing but the activity flag, so the expansion is a narrow projection:
the plan has one shuffle on (entity, period) and one on entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import append_arrays, classify_bands


@dataclass(frozen=True)
class CumulativeSpec:
    """Column roles of a cumulative table.

    ``items`` maps each field of the history struct to its source column.
    ``score`` is averaged per period and banded into ``cls``; ``label`` is
    the greatest display name of a period.
    """

    keys: tuple[str, ...] = ("actorid",)
    period: str = "year"
    items: tuple[tuple[str, str], ...] = (("film", "film"), ("film_id", "filmid"),
                                          ("votes", "votes"), ("rating", "rating"))
    score: str = "rating"
    label: str = "actor"
    history: str = "films"
    cls: str = "quality_class"
    active: str = "is_active"
    snapshot_period: str = "current_year"
    bands: tuple[tuple[float, str], ...] = field(default=((8.0, "star"), (7.0, "good"), (6.0, "average")))
    default_band: str = "bad"

    def band(self, score: Column, previous: Column | None = None) -> Column:
        return classify_bands(score, self.bands, self.default_band, previous)


FILM_CREDITS = CumulativeSpec()


def compress_period(facts: DataFrame, spec: CumulativeSpec = FILM_CREDITS, with_items: bool = True) -> DataFrame:
    """One row per entity and period: sorted item array, double mean score,
    greatest label and row count.  Repeated rows count each time.

    Items sort ascending by their fields in order (text in code point
    order, NULLs first), so a period's array does not depend on input order.
    """
    aggs = [
        F.max(spec.label).alias(spec.label),
        F.avg(F.col(spec.score).cast("double")).alias("avg_score"),
        F.count(F.lit(1)).alias("n_items"),
    ]
    if with_items:
        item = F.struct(*[F.col(src).alias(name) for name, src in spec.items])
        aggs.insert(0, F.sort_array(F.collect_list(item)).alias(spec.history))
    return facts.groupBy(*spec.keys, spec.period).agg(*aggs)


def _running(spec: CumulativeSpec, periods: DataFrame, with_items: bool) -> DataFrame:
    """Per entity and active period: history to date, latest non-NULL band,
    and the next active period."""
    w = Window.partitionBy(*spec.keys).orderBy(spec.period)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = periods.withColumn(spec.cls, F.last(spec.band(F.col("avg_score")), ignorenulls=True).over(run))
    out = out.withColumn("_next", F.lead(spec.period).over(w))
    if with_items:
        out = out.withColumn(spec.history, F.flatten(F.collect_list(spec.history).over(run)))
    return out


def expand_to_periods(rows: DataFrame, spec: CumulativeSpec, end: int) -> DataFrame:
    """Spread each active row over itself and the inactive periods that
    follow it (up to the next active period or ``end``)."""
    last = F.coalesce(F.col("_next") - 1, F.lit(end))
    last = F.least(last, F.lit(end))
    out = rows.withColumn(spec.snapshot_period, F.explode(F.sequence(F.col(spec.period), last)))
    return out.withColumn(spec.active, F.col(spec.snapshot_period) == F.col(spec.period))


def cumulate_backfill(facts: DataFrame, start: int, end: int, spec: CumulativeSpec = FILM_CREDITS,
                      with_items: bool = True) -> DataFrame:
    """Every snapshot from ``start`` to ``end``, as repeated steps from an
    empty table would build it.  Facts outside the range are ignored.

    Columns: label, keys, history (if ``with_items``), class, active flag,
    snapshot period.
    """
    in_range = facts.where((F.col(spec.period) >= start) & (F.col(spec.period) <= end))
    periods = compress_period(in_range, spec, with_items)
    dense = expand_to_periods(_running(spec, periods, with_items), spec, end)
    cols = [spec.label, *spec.keys] + ([spec.history] if with_items else []) + \
           [spec.cls, spec.active, spec.snapshot_period]
    return dense.select(*cols)


def active_periods(facts: DataFrame, start: int, end: int, spec: CumulativeSpec = FILM_CREDITS) -> DataFrame:
    """Active rows only, with the running class and next active period:
    the compact form the history (SCD2) jobs start from."""
    in_range = facts.where((F.col(spec.period) >= start) & (F.col(spec.period) <= end))
    return _running(spec, compress_period(in_range, spec, with_items=False), with_items=False)


def cumulate_step(previous: DataFrame, facts: DataFrame, period_value: int,
                  spec: CumulativeSpec = FILM_CREDITS) -> DataFrame:
    """Snapshot ``period_value`` from the snapshot before it and this period's facts.

    Appends this period's sorted items to the stored history, rebands on
    this period's mean (keeping the stored class when the mean is NULL or
    there are no facts), prefers this period's label and sets the activity
    flag to "had facts".  Entities without facts are carried forward.
    """
    today = compress_period(facts.where(F.col(spec.period) == period_value), spec).alias("t")
    prev = previous.alias("y")
    joined = today.join(prev, list(spec.keys), "full_outer")
    t_present = F.col("t.n_items").isNotNull()
    return joined.select(
        F.coalesce(F.col(f"t.{spec.label}"), F.col(f"y.{spec.label}")).alias(spec.label),
        *[F.col(k) for k in spec.keys],
        append_arrays(F.col(f"y.{spec.history}"), F.col(f"t.{spec.history}")).alias(spec.history),
        spec.band(F.col("t.avg_score"), F.col(f"y.{spec.cls}")).alias(spec.cls),
        t_present.alias(spec.active),
        F.lit(period_value).cast("int").alias(spec.snapshot_period),
    )


def history_text(items: Column, fields: Sequence[str]) -> Column:
    """An item array rendered as JSON text (NULL fields as JSON null)."""
    return F.to_json(F.transform(items, lambda s: F.struct(*[s[f].alias(f) for f in fields])),
                     {"ignoreNullFields": "false"})
