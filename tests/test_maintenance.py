"""Stored tables after late facts equal those built from everything at once.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import credits_df, games_df
from strata.plans import films, games, maintenance
from strata.sources import release, store
from strata.sources.schemas import ACTORS, ACTORS_HISTORY

UTC = dt.timezone.utc
EARLY, LATE = dt.datetime(2009, 5, 1, tzinfo=UTC), dt.datetime(2011, 5, 1, tzinfo=UTC)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_repair_equals_a_backfill_and_leaves_others_alone(spark, scratch):
    credit = lambda actor, year, rating, when: (actor, year, rating, actor.upper(), f"F{year}", f"tt{year}", 5, when)
    early = [credit("a", 2000, 7.5, EARLY), credit("a", 2004, 9.0, EARLY), credit("b", 2001, 5.0, EARLY),
             credit("c", 2008, None, EARLY), credit("d", 2009, 8.5, EARLY)]
    late = [credit("a", 2002, 3.0, LATE), credit("c", 2008, 6.5, LATE), credit("e", 1999, 7.5, LATE),
            credit("b", 2010, 9.9, LATE)]  # the last is of a year that isn't stored yet
    facts, cutoff, last = credits_df(spark, early + late), dt.datetime(2010, 1, 1, tzinfo=UTC), 2009
    actors, history = f"{scratch}/actors", f"{scratch}/history"
    known = credits_df(spark, early)
    store.write_periods(films.snapshots(known, 1970, last).withColumn("actor", F.concat("actor", F.lit(" stored"))),
                        actors, "current_year", range(1970, last + 1))
    store.write_periods(films.history_as_of(known, last), history, "current_year", [last])
    report = maintenance.repair_late_credits(spark, facts, cutoff, actors, history).collect()

    now = store.read_periods(spark, actors, "current_year", ACTORS)
    expected = films.snapshots(facts, 1970, last)
    assert rows_of(now.drop("actor")) == rows_of(expected.drop("actor").select(now.drop("actor").columns))
    assert rows_of(store.read_periods(spark, history, "current_year", ACTORS_HISTORY)) == rows_of(films.history_as_of(facts, last))
    kept = {(r.actorid, r.current_year) for r in now.where("actor like '% stored'").collect()}
    assert {a for a, _ in kept} == {"a", "b", "d"} and {y for a, y in kept if a == "a"} == {2000, 2001}
    changed = {(r.actorid, r.current_year): (r.films_before, r.films_after) for r in report}
    assert changed == {("a", y): (1 + (y > 2003), 2 + (y > 2003)) for y in range(2002, 2010)} | {
        ("c", y): (1, 2) for y in (2008, 2009)} | {("e", y): (None, 1) for y in range(1999, 2010)}
    again = maintenance.repair_late_credits(spark, facts, cutoff, actors, history)
    assert again.count() == 0


def test_a_repair_without_late_credits_changes_nothing(spark, scratch):
    facts = credits_df(spark, [("a", 2000, 7.5, "A", "F", "tt", 1, EARLY)])
    assert maintenance.repair_late_credits(spark, facts, LATE, f"{scratch}/actors", f"{scratch}/history").count() == 0


def test_merged_deliveries_give_the_standings_of_all_games(spark, scratch):
    random.seed(3)
    day = dt.date(2010, 1, 1)
    rows = []
    for when in range(120):
        home, visitor = random.sample(range(1, 5), 2)
        known = random.random() < 0.9
        points = (random.choice([None, 90, 100]), random.choice([80, 95])) if known else (None, None)
        rows.append((random.randrange(40), day, random.choice([2009, 2010]), home, visitor,
                     random.randrange(2) if known else None, *points, EARLY + dt.timedelta(hours=random.randrange(50))))
    tables, done = maintenance.GamesStore(spark, scratch), []
    for size in (50, 5, 0, 60, 5):
        batch, rows = rows[:size], rows[size:]
        before = {(r.season, r.team_id): r for r in games.standings(games_df(spark, done)).collect()}
        done = done + batch + done[:3]
        report = tables.merge(games_df(spark, batch + done[:3])).collect()
        expected = games.standings(games_df(spark, done))
        assert rows_of(tables.standings()) == rows_of(expected)
        after = {(r.season, r.team_id): r for r in expected.collect()}
        pick = lambda record: record and (record.games, record.wins, record.pts_for, record.pts_against)
        moved = {k for k in before | after if pick(before.get(k)) != pick(after.get(k))}
        assert {(r.season, r.team_id) for r in report} == moved
        for r in report:
            assert (r.games_before, r.wins_before, r.pts_for_before, r.pts_against_before) == (
                pick(before.get((r.season, r.team_id))) or (None,) * 4)
            assert (r.games_after, r.wins_after, r.pts_for_after, r.pts_against_after) == (
                pick(after.get((r.season, r.team_id))) or (None,) * 4)


def test_a_game_moves_to_another_season(spark, scratch):
    tables, day = maintenance.GamesStore(spark, scratch), dt.date(2010, 1, 1)
    tables.merge(games_df(spark, [(1, day, 2009, 1, 2, 1, 100, 90, EARLY)]))
    report = tables.merge(games_df(spark, [(1, day, 2010, 1, 3, 1, 100, 90, LATE)]))
    assert {(r.season, r.team_id): (r.games_before, r.games_after) for r in report.collect()} == {
        (2009, 1): (1, None), (2009, 2): (1, None), (2010, 1): (None, 1), (2010, 3): (None, 1)}
    assert tables.standings().count() == 2


def test_tables_are_published_together_or_not_at_all(spark, scratch):
    def tables(values, others):
        a = spark.createDataFrame([(v, v % 3) for v in values], "id int, year int")
        b = spark.createDataFrame([(v,) for v in others], "id int")
        return {"a": release.Publication(a, ["id"], "year"), "b": release.Publication(b, ["id"])}

    with pytest.raises(FileNotFoundError):
        release.read_release(spark, scratch, "a")
    report = release.publish(spark, scratch, tables(range(4), [7, None]))
    assert sorted(map(tuple, report.collect()), key=str) == [("a", 0, 2), ("a", 1, 1), ("a", 2, 1), ("b", None, 2)]
    for bad in ([7, 7], [None, None]):
        with pytest.raises(release.RepeatedKey):
            release.publish(spark, scratch, tables(range(9), bad))
    stopped = tables(range(9), [1])  # a run that ends after its first table
    stopped["b"] = release.Publication(spark.range(3).select(F.raise_error(F.lit("stopped")).cast("int").alias("id")), ["id"])
    with pytest.raises(Exception, match="stopped"):
        release.publish(spark, scratch, stopped)
    assert release.read_release(spark, scratch, "a").count() == 4 and release.read_release(spark, scratch, "b").count() == 2
    release.publish(spark, scratch, tables(range(5), [1]))
    assert release.read_release(spark, scratch, "a").count() == 5 and release.read_release(spark, scratch, "b").count() == 1


def test_histories_are_compared_by_count_and_digest(spark):
    facts = [("a", 2001, 7.5), ("a", 2003, 5.0), ("b", 2002, 9.0)]
    actors = films.snapshots(credits_df(spark, facts), 2001, 2003)
    other = films.snapshots(credits_df(spark, [facts[0], ("a", 2003, 5.5), facts[2]]), 2001, 2003)
    keys = ["actorid", "current_year"]
    short = maintenance.digests(actors, keys, "now")
    assert short.schema["now"].dataType.fieldNames() == ["films", "digest", "quality_class", "is_active"]
    assert short.schema["now"].dataType["films"].dataType.simpleString() == "int"
    changed = short.join(maintenance.digests(other, keys, "then"), keys).where("now.digest != then.digest")
    assert [tuple(r) for r in changed.select(*keys, "now.films").collect()] == [("a", 2003, 2)]
