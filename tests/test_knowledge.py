"""Film histories from yearly additions, and the actor history as believed on any day.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import credits_df
from strata.plans import films, knowledge
from strata.sources import store

UTC = dt.timezone.utc


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("every", [10, 3, 1])
def test_every_snapshot_can_be_rebuilt(spark, scratch, every):
    random.seed(every)
    facts = credits_df(spark, [(random.choice("abc"), random.randrange(1975, 2000), random.choice([None, 5.0, 7.5, 9.0]))
                               for _ in range(30)] + [("d", 1981, 8.5)] * 2)
    rows = knowledge.history_chunks(facts, every, 1975, 2003)
    store.write_periods(rows, scratch, "current_year", range(1975, 2004))
    expected = films.snapshots(facts, 1975, 2003)
    for year in (1975, 1979, 1980, 1981, 1990, 1997, 2003):
        found = knowledge.rebuilt_snapshot(spark, scratch, year, every, 1975)
        assert rows_of(found) == rows_of(expected.where(F.col("current_year") == year).select(found.columns))


def test_stored_films_grow_with_the_credits(spark, data_root):
    facts = films.credits(spark, f"{data_root}/sf0.001")
    count = lambda df: df.agg(F.sum(F.size("films"))).first()[0]
    assert count(knowledge.history_chunks(facts)) < count(films.snapshots(facts)) / 4


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_the_history_of_any_day_equals_a_backfill_from_what_was_known(spark, seed):
    random.seed(seed)
    rows = []
    for i in range(25):
        year = random.randrange(2008, 2022)
        when = dt.datetime(year, 1, 1, tzinfo=UTC) + dt.timedelta(days=random.choice([3, 200, 364, 365, 900, 2500]),
                                                                 hours=random.choice([0, 23]))
        rows.append((random.choice("ab"), year, random.choice([None, 5.0, 7.5, 7.5, 9.0]), "A", f"F{i}", f"t{i}", 1, when))
    facts = credits_df(spark, rows + rows[:2]).cache()
    history = knowledge.bitemporal_history(facts).cache()
    days = {r[c] for r in history.collect() for c in ("known_from", "known_to") if r[c]}
    days = random.sample(sorted(days), 8) + [dt.date(2009, 1, 1), dt.date(2015, 7, 1), dt.date(2030, 1, 1)]
    for day in days:
        last = min(day.year - 1, films.LAST_YEAR)
        known = facts.where(F.col("ingested_at") < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=UTC)))
        expected = films.history_as_of(known, last).withColumn("end_year", F.when(F.col("end_year") < last, F.col("end_year")))
        assert rows_of(knowledge.known_on(history, F.lit(day)).select(knowledge.VERSION)) == rows_of(expected.select(knowledge.VERSION))
    # runs are maximal: none begins where an equal version ends
    key = [c for c in knowledge.VERSION]
    again = history.select(*key, F.date_add("known_to", 1).alias("known_from"))
    assert history.select(*key, "known_from").intersect(again).count() == 0


def test_tasks_of_the_history_are_sized_by_actor_years(spark, monkeypatch):
    facts = credits_df(spark, [(f"a{i % 40}", 1990 + i % 7, 5.0 + i % 4) for i in range(400)])
    expected = rows_of(knowledge.bitemporal_history(facts))
    monkeypatch.setattr(knowledge, "YEARS_PER_TASK", 9)
    history = knowledge.bitemporal_history(facts)
    assert rows_of(history) == expected
    assert "REPARTITION_BY_NUM" in history._jdf.queryExecution().executedPlan().toString()
