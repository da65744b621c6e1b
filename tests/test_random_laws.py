"""Steps and increments equal backfills on random inputs built here (NULL
ratings, gaps, repeats, namesakes and NULL flags included)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import credits_df, panel_df
from strata.operators.cumulative import cumulate_step
from strata.operators.scd import scd2_incremental
from strata.operators.states import state_backfill, state_step
from strata.plans import films, players

KEY = lambda r: tuple("" if v is None else str(v) for v in r)
ratings = st.one_of(st.none(), st.sampled_from([-1.0, 3.7, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 8.3, 9.1]))
credit = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(2014, 2021), ratings)


@settings(max_examples=8, deadline=None)
@given(st.lists(credit, min_size=1, max_size=25))
def test_step_and_increment_equal_backfill(spark, rows):
    facts = credits_df(spark, rows + rows[:2])
    prev = films.snapshots(facts, 1970, 2020).where(F.col("current_year") == 2020)
    step = cumulate_step(prev, facts, 2021).select(*films.SNAPSHOT_COLUMNS)
    back = films.snapshots(facts, 1970, 2021).where(F.col("current_year") == 2021)
    assert sorted(step.collect(), key=KEY) == sorted(back.collect(), key=KEY)
    cols = ["actorid", "quality_class", "is_active", "start_year", "end_year", "current_year"]
    incoming = back.select("actorid", "actor", "quality_class", "is_active")
    inc = scd2_incremental(films.history_as_of(facts, 2020), incoming, 2021).select(*cols)
    full = films.history_as_of(facts, 2021).select(*cols)
    assert sorted(inc.collect(), key=KEY) == sorted(full.collect(), key=KEY)


flag = st.one_of(st.none(), st.booleans())
panel_row = st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(1996, 2001), flag)


@settings(max_examples=6, deadline=None)
@given(st.lists(panel_row, min_size=1, max_size=20))
def test_state_steps_equal_backfill(spark, rows):
    pan = panel_df(spark, rows + rows[:1])
    back = state_backfill(pan, 1996, 2001).select(*players.TRACKING_COLUMNS).collect()
    prev = spark.createDataFrame([], players.PLAYER_TRACKING)
    stepped = []
    for season in range(1996, 2002):
        prev = spark.createDataFrame(state_step(prev, pan, season).collect(), players.PLAYER_TRACKING)
        stepped += prev.collect()
    assert sorted(stepped, key=KEY) == sorted(back, key=KEY)
    hist = players.activity_history(pan, 1996, 2001).collect()
    covered = sorted((r.player_name, y) for r in hist for y in range(r.start_season, r.end_season + 1))
    assert covered == sorted(set(covered))
    firsts = {}
    for name, season, _ in rows:
        firsts[name] = min(season, firsts.get(name, season))
    assert covered == sorted((n, y) for n, f in firsts.items() for y in range(f, 2002))
