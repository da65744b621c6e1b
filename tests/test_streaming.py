"""Stream jobs over deliveries the tests build: restarts, replays, late rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from builders import credits_df, details_df, games_df
from strata.plans import films
from strata.sources.keyed import KeyedTable
from strata.sources.schemas import GAME_DETAILS
from strata.sources.store import stored_bytes

UTC = dt.timezone.utc


def deliver(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))


def credit_batches(spark):
    t = lambda d: dt.datetime(2021, 1, d, tzinfo=UTC)
    rows = [
        ("a", 2000, 7.5, "Ann", "F1", "tt1", 10, t(1)), ("a", 2000, 7.5, "Ann", "F1", "tt1", 10, t(1)),
        ("b", 2001, -1.0, "Bob", "F2", "tt2", 5, t(1)), (None, 2001, 6.0, "Nobody", "F3", "tt3", 5, t(1)),
        ("c", 2002, None, "Cy", "F4", "tt4", None, t(2)),
    ]
    later = [("a", 2000, 8.5, "Ann", "F1", "tt1", 12, t(5)), ("c", 1999, 6.0, "Cy", "F5", "tt5", 1, t(3))]
    stale = [("a", 2000, 1.0, "Ann", "F1", "tt1", 1, t(2))]
    return credits_df(spark, rows), credits_df(spark, later), credits_df(spark, stale)


def test_runs_merge_and_old_changes_can_be_read(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, scratch, ["k"], schema)
    want = {}
    for number in range(20):
        rows = [(k, number) for k in (number % 3, None, 100 + number)]
        before = dict(want)
        want |= dict(rows)
        table.write(spark.createDataFrame(rows * 2, schema))  # both rows of a key are kept
        assert dict(map(tuple, table.read(before=number).collect())) == before
        table.write(spark.createDataFrame(rows, schema), number)  # again, after a stop
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want.items(), key=str)
    assert len(table.runs()) <= 5
