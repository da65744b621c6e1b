"""Quarantine rules, key checks and domain checks as ordinary jobs.

Parquet tables enforce no primary key or enum, so the checks a database
would run on insert become DataFrames of offending rows or keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reason_column(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule a row breaks, NULL when it breaks none."""
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, rejected rows with a reason column)``."""
    tagged = df.withColumn("reason", reason_column(rules))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull())
    return valid, rejects


def key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen more than once or with a NULL part.

    Columns: the keys, ``rows`` (rows with the key) and ``distinct_rows``
    (distinct full rows among them, NULL equal to NULL).  Rows are first
    counted per distinct full row, so both steps aggregate map-side.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    null_part = None
    for k in keys:
        null_part = F.col(k).isNull() if null_part is None else null_part | F.col(k).isNull()
    return out.where((F.col("rows") > 1) | null_part)


def domain_violations(df: DataFrame, table: str, column: str, bad: Column) -> DataFrame:
    """``(table_name, column_name, value, rows)`` for values where ``bad`` holds.

    NULL values never violate.  The value is rendered as text.
    """
    c = F.col(column)
    return (df.where(c.isNotNull() & bad)
              .groupBy(c.cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"))
