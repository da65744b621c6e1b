"""Several stored tables that are published together, or not at all.

A release is a folder ``<root>/release=<n>/`` with a folder for each table.  Readers use
the latest complete one.  A release becomes complete when its ``_SUCCESS`` file is
made, after all tables are written and their keys are checked; so until then, and if
anything fails, the tables of the release before stay in force.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import store


class Publication(NamedTuple):
    rows: DataFrame
    keys: list[str]
    period: str | None = None


class RepeatedKey(ValueError):
    """A table can't be published, because rows share a key."""


def _folder(root: str, number: int, name: str) -> str:
    return f"{store.period_folder(root, 'release', number)}/{name}"


def read_release(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the latest complete release."""
    done = store.stored_periods(spark, root, "release")
    if not done:
        raise FileNotFoundError(f"{root} has no complete release")
    return spark.read.parquet(_folder(root, done[-1], name))


def publish(spark: SparkSession, root: str, tables: dict[str, Publication]) -> DataFrame:
    """Store all ``tables`` as a new release, and return how many ``rows`` each
    (``table_name``) has for each ``period`` (NULL for a table without periods).

    Raises :class:`RepeatedKey`, and publishes nothing, if a key occurs twice; NULL equals NULL.
    """
    number = store.next_folder(spark, root, "release")
    stored = {}
    for name, (rows, _, period) in tables.items():
        if period:
            store.write_partitioned(rows, _folder(root, number, name), period)
        else:
            rows.write.parquet(_folder(root, number, name))
        stored[name] = spark.read.schema(rows.schema).parquet(_folder(root, number, name))
    for name, (_, keys, _) in tables.items():
        repeated = stored[name].groupBy(*keys).count().where("count > 1").first()
        if repeated:
            store.remove_own(spark, store.period_folder(root, "release", number))
            raise RepeatedKey(f"{name}: {repeated}")
    store.mark_complete(spark, store.period_folder(root, "release", number))
    return reduce(DataFrame.unionByName, [
        stored[name].groupBy((F.col(period) if period else F.lit(None)).cast("int").alias("period"))
        .agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "period", "rows")
        for name, (_, _, period) in tables.items()])
