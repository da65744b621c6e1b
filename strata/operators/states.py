"""Lifecycle states of entities over consecutive periods.

States, first match wins, with ``L`` the last active period before ``p``:

    New                       no earlier row, active
    Retired                   L = p - 1, inactive
    Continued Playing         L = p - 1, active
    Returned from Retirement  L < p - 1, active
    Stayed Retired            L < p - 1, inactive
    Stale                     anything else: no row or a NULL flag for p,
                              first seen inactive, or no active period yet

An entity is tracked from its first period with a row to the last period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import any_true_flag, append_arrays

NEW = "New"
RETIRED = "Retired"
CONTINUED = "Continued Playing"
RETURNED = "Returned from Retirement"
STAYED_RETIRED = "Stayed Retired"
STALE = "Stale"
STATES = [NEW, RETIRED, CONTINUED, RETURNED, STAYED_RETIRED, STALE]


@dataclass(frozen=True)
class StateSpec:
    entity: str = "player_name"
    period: str = "current_season"
    flag: str = "is_active"
    out_period: str = "year"


PLAYER_PANEL = StateSpec()


def classify_state(has_previous: Column, last_active: Column, active: Column, period: Column) -> Column:
    """The state of one row; NULL comparisons fall through to Stale."""
    prev = period - 1
    return (F.when(~has_previous & (active == F.lit(True)), F.lit(NEW))
             .when(has_previous & (last_active == prev) & (active == F.lit(False)), F.lit(RETIRED))
             .when(has_previous & (last_active == prev) & (active == F.lit(True)), F.lit(CONTINUED))
             .when(has_previous & (last_active < prev) & (active == F.lit(True)), F.lit(RETURNED))
             .when(has_previous & (last_active < prev) & (active == F.lit(False)), F.lit(STAYED_RETIRED))
             .otherwise(F.lit(STALE)))


def period_flags(panel: DataFrame, spec: StateSpec = PLAYER_PANEL) -> DataFrame:
    """One flag per entity and period: true if any row is true, else false if
    any is false, else NULL.  Aggregates map-side before the shuffle."""
    return panel.groupBy(spec.entity, spec.period).agg(any_true_flag(F.col(spec.flag)).alias(spec.flag))


def state_backfill(panel: DataFrame, start: int, end: int, spec: StateSpec = PLAYER_PANEL) -> DataFrame:
    """Every state snapshot from ``start`` to ``end``, equal to stepping.

    Computed on the observed (entity, period) rows with one window per
    entity; the periods without a row are then filled by expansion as
    Stale rows that carry the history forward.
    """
    e, p, f = spec.entity, spec.period, spec.flag
    rows = period_flags(panel.where((F.col(p) >= start) & (F.col(p) <= end)), spec)
    w = Window.partitionBy(e).orderBy(p)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active_period = F.when(F.col(f) == F.lit(True), F.col(p))
    seen = (rows
            .withColumn("first_active_year", F.min(p).over(upto))
            .withColumn("_prior_last", F.max(active_period).over(before))
            .withColumn("last_active_year", F.max(active_period).over(upto))
            .withColumn("_years", F.collect_list(active_period).over(upto))
            .withColumn("_next", F.lead(p).over(w)))
    seen = seen.withColumn("_state", classify_state(F.col(p) > F.col("first_active_year"),
                                                    F.col("_prior_last"), F.col(f), F.col(p)))
    stop = F.coalesce(F.col("_next") - 1, F.lit(end))
    dense = seen.withColumn(spec.out_period, F.explode(F.sequence(F.col(p), stop)))
    return dense.select(
        F.col(e),
        F.col("first_active_year").cast("int"),
        F.col("last_active_year").cast("int"),
        F.when(F.col(spec.out_period) == F.col(p), F.col("_state")).otherwise(F.lit(STALE))
         .alias("yearly_active_state"),
        F.when(F.size("_years") > 0, F.col("_years")).alias("years_active"),
        F.col(spec.out_period).cast("int"),
    )


def state_step(previous: DataFrame, panel: DataFrame, period_value: int,
               spec: StateSpec = PLAYER_PANEL) -> DataFrame:
    """Snapshot ``period_value`` from the snapshot before it and this
    period's panel rows (one full outer join on the entity)."""
    e, p, f = spec.entity, spec.period, spec.flag
    today = period_flags(panel.where(F.col(p) == period_value), spec).alias("t")
    prev = previous.alias("y")
    j = today.join(prev, [e], "full_outer")
    active = F.col(f"t.{f}")
    is_on = active == F.lit(True)
    this = F.lit(period_value)
    return j.select(
        F.col(e),
        F.coalesce(F.col("y.first_active_year"), this).cast("int").alias("first_active_year"),
        F.when(is_on, this).otherwise(F.col("y.last_active_year")).cast("int").alias("last_active_year"),
        classify_state(F.col("y.year").isNotNull(), F.col("y.last_active_year"), active, this)
         .alias("yearly_active_state"),
        F.when(is_on, append_arrays(F.col("y.years_active"), F.array(this.cast("int"))))
         .otherwise(F.col("y.years_active")).alias("years_active"),
        this.cast("int").alias(spec.out_period),
    )
