"""Stored tables whose rows are replaced key by key, at a cost that follows the change.

A change holds all new rows of the keys that it touches and is written as a run of
its own, sorted by key.  The rows of a key are those of the latest run that has it.
Small runs are merged as they gather: a run is merged with the one before as long as
that isn't much larger, so there are few runs, and each row is rewritten a few times
at most while the table grows by orders of magnitude.

A run is the folder ``<table>/run=<first>-<last>/``, named for the changes it holds.
It counts only once its ``_SUCCESS`` file exists.  Runs are never altered, so a
change that is written again after a stop finds the table as it was before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import store

SEQUENCE = "_change"
#: A run is merged with the one before unless that is so many times larger.
GROWTH = 2


def same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Whether the rows' keys are equal, NULL equal to NULL."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


class KeyedTable:
    """A table in ``folder`` whose rows belong to ``keys``.  A key, once there, always has rows."""

    #: Fewer small runs than this are left as they are.
    merged_at_once = 2

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], schema: T.StructType):
        self.spark, self.folder, self.keys, self.columns = spark, folder, list(keys), schema.fieldNames()
        self.schema = schema
        self.stored = T.StructType([*schema.fields, T.StructField(SEQUENCE, T.LongType())])
        self.made: set[tuple[int, int]] = set()

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.folder}/run={run[0]}-{run[1]}"

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """The runs that make up the table, oldest first, or those of changes ``before`` one."""
        done = [run for run in store.complete_ranges(self.spark, self.folder, "run") if before is None or run[1] < before]
        out: list[tuple[int, int]] = []
        for run in sorted(done, key=lambda r: (r[0], -r[1])):
            if not out or run[1] > out[-1][1]:  # else it was merged into that one
                out.append(run)
        return out

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(*map(self._path, runs))

    def _latest(self, runs: list[tuple[int, int]]) -> DataFrame:
        """The rows in force.  The first run, mostly by far the largest, is only
        searched for keys that later ones have, which needs no shuffle while those are few."""
        base, later = self._read(runs[:1]), self._read(runs[1:])
        if len(runs) < 2:
            return base
        last = later.groupBy(*self.keys).agg(F.max(SEQUENCE).alias(SEQUENCE))
        newer = later.join(last, same_key(later, last, [*self.keys, SEQUENCE]), "left_semi")
        return base.join(last, same_key(base, last, self.keys), "left_anti").unionByName(newer)

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those before a change."""
        return self._latest(self.runs(before)).select(*self.columns)

    def change(self, number: int) -> DataFrame:
        """The rows that one change wrote."""
        return self._read([(number, number)]).select(*self.columns)

    def next_number(self) -> int:
        runs = self.runs()
        return runs[-1][1] + 1 if runs else 0

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        rows.select(*self.columns, SEQUENCE).write.mode("overwrite").parquet(self._path(run))
        self.made.add(run)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.keys)

    def write(self, rows: DataFrame, number: int | None = None) -> int:
        """Replace the rows of all keys in ``rows``, as change ``number`` (the next one
        unless given), then merge small runs of earlier changes.

        Writing the last change again replaces it.  DataFrames read from the table
        before may name files that are merged and gone afterwards.
        """
        number = self.next_number() if number is None else number
        self._write(self._arranged(rows).withColumn(SEQUENCE, F.lit(number).cast("long")), (number, number))
        runs = self.runs(number)
        sizes = [store.stored_bytes(self.spark, self._path(run)) for run in runs]
        start = len(runs) - 1
        while start > 0 and sizes[start - 1] <= GROWTH * sum(sizes[start:]):
            start -= 1
        if len(runs) - start >= self.merged_at_once:
            self._write(self._latest(runs[start:]).sortWithinPartitions(*self.keys), (runs[start][0], runs[-1][1]))
            for run in self.made.intersection(runs[start:]):
                store.remove_own(self.spark, self._path(run))
                self.made.remove(run)
        return number


class MergedTable(KeyedTable):
    """A keyed table to which rows are only added.  ``compact`` makes the rows in force from all that were.

    It must give the same rows whether they are compacted together or in parts.  A
    change is written as it comes, without looking at earlier ones, and rows are
    compacted when the table is read and when enough runs have gathered.
    """

    merged_at_once = 10

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], schema: T.StructType,
                 compact: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, folder, keys, schema)
        self.compact = compact

    def _latest(self, runs: list[tuple[int, int]]) -> DataFrame:
        last = F.lit(runs[-1][1] if runs else None).cast("long")
        return self.compact(self._read(runs).select(*self.columns)).withColumn(SEQUENCE, last)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def read_changed(self, since: int) -> DataFrame:
        """The rows in force of all keys that have rows of change ``since`` or later."""
        runs = self.runs()
        rows = self._read(runs).select(*self.columns)
        late = [run for run in runs if run[1] >= since]
        if late != runs:
            touched = self._read(late).select(*self.keys).distinct()
            rows = rows.join(touched, same_key(rows, touched, self.keys), "left_semi")
        return self.compact(rows)
