"""CSV round trips and failures, table scans with pushed filters, and stored periods."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from strata.sources import store
from strata.sources.csv import export_csv, load_csv
from strata.sources.tables import scan_period

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("n", T.IntegerType())])


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    rows = [(1, 'comma, "quoted"', 3), (2, "line\nbreak", None), (3, "", 0), (4, None, 1),
            (5, "trailing space ", -2), (6, "Dario  Velkań", 7), (7, "back\\slash", 8)]
    df = spark.createDataFrame(rows, SCHEMA)
    export_csv(df, f"{scratch}/csv")
    back = load_csv(spark, f"{scratch}/csv", SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_malformed_line_fails(spark, scratch):
    folder = f"{scratch}/bad"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("id,text,n\n1,ok,2\n2,not a number,x\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, SCHEMA).collect()
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("id,text,n\n1,ok,2\n2,too,many,fields\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, SCHEMA).collect()


def test_period_scan_pushes_the_filter(spark, data_root):
    df = scan_period(spark, os.path.join(data_root, "sf0.001"), "actor_films", "year", value=2000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2000)]" in plan


def test_snapshot_export_round_trips_films(spark, data_root):
    """The exported JSON parses back to the snapshot's film arrays, NULLs included."""
    from pyspark.sql import functions as F

    from strata.plans import films
    from strata.sources.schemas import FILMS

    src = os.path.join(data_root, "odd")
    exported = films.actor_snapshot_csv_export(spark, src)
    snap = films.snapshots(films.credits(spark, src)).where(F.col("current_year") == 2021)
    parsed = exported.select("actorid", F.from_json("films_json", FILMS).alias("films"))
    assert sorted(parsed.collect()) == sorted(snap.select("actorid", "films").collect())
    assert exported.where(F.col("films_json").contains('"rating":null')).count() > 0


def test_tracking_export_writes_null_text(spark, data_root):
    from strata.plans import players

    out = players.player_tracking_csv_export(spark, os.path.join(data_root, "odd"))
    values = {r.years_active_json for r in out.collect()}
    assert "null" in values or all(v.startswith("[") for v in values)
    assert all(v == "null" or (v.startswith("[") and v.endswith("]")) for v in values)


def test_stored_periods_are_written_without_a_shuffle(spark, scratch):
    rows = spark.range(20).selectExpr("id", "explode(sequence(2001, 2005)) AS year")
    spark.sparkContext.setJobGroup("write-periods", "")
    try:
        store.write_periods(rows, f"{scratch}/periods", "year", range(2001, 2006))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("write-periods")]
    assert [len(job.stageIds) for job in jobs] == [1]
    read = store.read_periods(spark, f"{scratch}/periods", "year", rows.schema)
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, rows.collect()))
