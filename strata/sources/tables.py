"""Scans of the raw input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from strata.sources.schemas import RAW


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (never inferred)."""
    return spark.read.schema(RAW[name]).parquet(table_path(source_dir, name))


def scan_period(spark: SparkSession, source_dir: str, name: str, period: str,
                value: int | None = None, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """A raw table, whole or restricted to one period or a closed range.

    The predicate is a plain column comparison, so it reaches the Parquet
    scan as a pushed filter (row groups outside the range are skipped).
    """
    df = read_table(spark, source_dir, name)
    cond: Column | None = None
    if value is not None:
        cond = df[period] == value
    if lo is not None:
        cond = (df[period] >= lo) if cond is None else cond & (df[period] >= lo)
    if hi is not None:
        cond = (df[period] <= hi) if cond is None else cond & (df[period] <= hi)
    return df if cond is None else df.where(cond)
