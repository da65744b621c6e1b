"""Laws the jobs must satisfy, checked on the real tables and on random inputs."""

from __future__ import annotations

import os
import random
import shutil

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.sequences import rolling_from_totals, running_totals
from strata.plans import films, players
from strata.sources import store

KEY = lambda r: tuple("" if v is None else str(v) for v in r)


def test_cumulative_step_equals_backfill(spark, data_root):
    src = os.path.join(data_root, "odd")
    step = films.actor_cumulative_step(spark, src)
    back = films.snapshots(films.credits(spark, src)).where(F.col("current_year") == 2021)
    assert sorted(step.collect(), key=KEY) == sorted(back.select(*step.columns).collect(), key=KEY)


def test_history_increment_equals_backfill_ignoring_names(spark, data_root):
    src = os.path.join(data_root, "odd")
    cols = ["actorid", "quality_class", "is_active", "start_year", "end_year", "current_year"]
    inc = films.actor_scd_incremental(spark, src).select(*cols)
    back = films.history_as_of(films.credits(spark, src), 2021).select(*cols)
    assert sorted(inc.collect(), key=KEY) == sorted(back.collect(), key=KEY)


def test_versions_tile_each_actor_and_differ(spark, data_root):
    src = os.path.join(data_root, "odd")
    facts = films.credits(spark, src)
    h = films.history_as_of(facts, 2021)
    years = h.select("actorid", F.explode(F.sequence("start_year", "end_year")).alias("y"))
    dense = films.dense_scalars(facts).select("actorid", F.col("current_year").alias("y"))
    assert years.groupBy("actorid", "y").count().where("count > 1").count() == 0
    assert years.exceptAll(dense).count() == 0 and dense.exceptAll(years).count() == 0
    w = Window.partitionBy("actorid").orderBy("start_year")
    nb = h.select("quality_class", "is_active", F.lag("quality_class").over(w).alias("pq"),
                  F.lag("is_active").over(w).alias("pa"), F.lag("end_year").over(w).alias("pe"), "start_year")
    bad = nb.where(F.col("pe").isNotNull() & (F.col("quality_class").eqNullSafe(F.col("pq")))
                   & F.col("is_active").eqNullSafe(F.col("pa")))
    assert bad.count() == 0
    assert nb.where(F.col("pe").isNotNull() & (F.col("pe") + 1 != F.col("start_year"))).count() == 0


def test_player_stepping_equals_backfill(spark, data_root):
    src = os.path.join(data_root, "odd")
    step = players.player_state_step(spark, src, 2022)
    back = players.tracking(players.panel(spark, src)).where(F.col("year") == 2022)
    assert sorted(step.collect(), key=KEY) == sorted(back.collect(), key=KEY)


def test_players_yearly_run_resumes(spark, data_root, scratch):
    """Start from nothing, stop after some seasons, resume: equals the backfill
    and a second run changes nothing."""
    src = os.path.join(scratch, "data")
    os.makedirs(src)
    shutil.copy(os.path.join(data_root, "sf0.001", "players.parquet"), src)
    players.players_yearly_run(spark, src, 2001)
    table = players.tracking_table(spark, src)
    assert store.stored_periods(spark, table, "year") == list(range(1996, 2002))
    out = players.players_yearly_run(spark, src, 2022)
    back = players.tracking(players.panel(spark, src))
    assert sorted(out.collect(), key=KEY) == sorted(back.collect(), key=KEY)
    again = players.players_yearly_run(spark, src, 2022)
    assert sorted(again.collect(), key=KEY) == sorted(out.collect(), key=KEY)


def test_incomplete_period_is_not_stored(spark, scratch):
    df = spark.createDataFrame([(1, 2000), (2, 2001)], "x int, year int")
    table = f"{scratch}/t"
    store.write_periods(df, table, "year", [2000, 2001])
    assert store.stored_periods(spark, table, "year") == [2000, 2001]
    df.where("year = 2002").drop("year").write.parquet(f"{table}/year=2002/_temporary_like")
    assert store.stored_periods(spark, table, "year") == [2000, 2001]
    store.write_periods(df.where("year = 2000").withColumn("x", F.lit(9)), table, "year", [2000])
    got = store.read_periods(spark, table, "year", df.schema).orderBy("year").collect()
    assert [(r.x, r.year) for r in got] == [(9, 2000), (2, 2001)]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40), st.integers(0, 5)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_two_level_running_totals_match_a_plain_window(spark, rows, n):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], "k int, t int, i int, v int")
    order = [F.col("t"), F.col("i")]
    tot = running_totals(df, ["k"], order, F.floor(F.col("t") / 7), {"cum": F.col("v")})
    got = rolling_from_totals(tot, ["k"], "cum", n, "roll").select("i", "pos", "cum", "roll")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("i", F.row_number().over(w).cast("long").alias("pos"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("cum"),
                     F.sum("v").over(w.rowsBetween(-(n - 1), 0)).cast("long").alias("roll"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root):
    src = os.path.join(data_root, "odd")
    facts = films.credits(spark, src)
    shuffled = facts.orderBy(F.rand(7)).repartition(13)
    a = films.history_as_of(facts, 2021).collect()
    b = films.history_as_of(shuffled, 2021).collect()
    assert sorted(a, key=KEY) == sorted(b, key=KEY)
    random.seed(1)


def test_actor_yearly_run_from_stored_years(spark, data_root, scratch):
    """Two yearly runs after backfills through 2019 give the 2021 history
    (names aside); a rerun changes nothing and never touches earlier years."""
    src = os.path.join(scratch, "data")
    os.makedirs(src)
    shutil.copy(os.path.join(data_root, "sf0.001", "actor_films.parquet"), src)
    films.store_snapshots(spark, src, 1970, 2019)
    films.store_history(spark, src, 2019)
    atable = films.actors_table(spark, src)
    before = sorted(store.read_period(spark, atable, "current_year", 2019, films.ACTORS).collect(), key=KEY)
    films.actor_yearly_run(spark, src, 2020)
    out = sorted(films.actor_yearly_run(spark, src, 2021).collect(), key=KEY)
    cols = ["actorid", "quality_class", "is_active", "start_year", "end_year", "current_year"]
    back = films.history_as_of(films.credits(spark, src), 2021).select(*cols)
    assert sorted((tuple(r[c] for c in cols) for r in out), key=KEY) == sorted(map(tuple, back.collect()), key=KEY)
    again = films.actor_yearly_run(spark, src, 2021)
    assert sorted(again.collect(), key=KEY) == out
    after = sorted(store.read_period(spark, atable, "current_year", 2019, films.ACTORS).collect(), key=KEY)
    assert before == after
    snap = store.read_period(spark, atable, "current_year", 2021, films.ACTORS)
    want = films.snapshots(films.credits(spark, src)).where(F.col("current_year") == 2021)
    assert sorted(snap.collect(), key=KEY) == sorted(want.select(*snap.columns).collect(), key=KEY)


def test_as_ingested_laws(spark, data_root, scratch):
    """A cutoff after every delivery (in 2022) reproduces the full backfill and
    history; a later cutoff never removes a film from an actor's array."""
    import datetime as dt

    from builders import credits_df

    utc = dt.timezone.utc
    rows = [(a, y, r, f"Name {a}", f"F{i}", f"tt{i}", i, dt.datetime(2015 + i % 7, 3, 1, tzinfo=utc))
            for i, (a, y, r) in enumerate([("a", 1975, 7.5), ("a", 1980, None), ("b", 2000, 8.5), ("b", 2021, 5.0),
                                           ("c", 1969, 6.5), ("c", 1990, 6.1), ("a", 2021, -1.0)])]
    src = os.path.join(scratch, "data")
    credits_df(spark, rows).write.parquet(os.path.join(src, "actor_films.parquet"))
    facts = films.credits(spark, src)
    late = dt.datetime(2022, 1, 1, tzinfo=utc)
    full = films.actor_cumulative_as_ingested(spark, src, late)
    back = films.snapshots(facts).select(*full.columns)
    assert sorted(full.collect(), key=KEY) == sorted(back.collect(), key=KEY)
    hist = films.actor_history_as_ingested(spark, src, late)
    assert sorted(hist.collect(), key=KEY) == sorted(films.history_as_of(facts, 2021).collect(), key=KEY)
    odd = os.path.join(data_root, "odd")
    early = films.actor_cumulative_as_ingested(spark, odd, dt.datetime(2012, 1, 1, tzinfo=utc))
    later = films.actor_cumulative_as_ingested(spark, odd, dt.datetime(2015, 1, 1, tzinfo=utc))
    e = early.select("actorid", "current_year", F.explode("films").alias("f"))
    l_ = later.select("actorid", "current_year", F.explode("films").alias("f"))
    assert e.exceptAll(l_).count() == 0
