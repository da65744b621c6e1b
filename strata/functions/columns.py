"""Column expressions.  All are built-in Spark expressions, so they stay in
whole-stage code generation and never send rows to Python."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality bands of a mean rating: strictly above each bound, checked from the top.
QUALITY_BANDS = [(8.0, "star"), (7.0, "good"), (6.0, "average")]
QUALITY_DEFAULT = "bad"


def classify_bands(score: Column, bands: Sequence[tuple[float, str]] = QUALITY_BANDS,
                   default: str = QUALITY_DEFAULT, previous: Column | None = None) -> Column:
    """Label of the first band whose bound ``score`` exceeds, else ``default``.

    A NULL score yields ``previous`` (NULL when not given).  No rounding is
    applied: a double mean of 6.0000001 is above 6.
    """
    expr = F.when(score.isNull(), previous if previous is not None else F.lit(None).cast("string"))
    for bound, label in bands:
        expr = expr.when(score > F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(default))


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL and unequal to a value."""
    out = None
    for a, b in zip(left, right):
        term = ~a.eqNullSafe(b)
        out = term if out is None else out | term
    return out if out is not None else F.lit(False)


def append_arrays(old: Column, new: Column) -> Column:
    """``old || new`` where a NULL side counts as empty (NULL only if both are)."""
    return F.coalesce(F.concat(old, new), old, new)


def any_true_flag(flag: Column) -> Column:
    """Aggregate: true if any row is true, else false if any is false, else NULL."""
    return F.max(flag)


def approx_distinct(column: str) -> Column:
    """Aggregate: estimated number of distinct values, exact or nearly so for
    small groups and within about 1% for large ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(14))).cast("double")
