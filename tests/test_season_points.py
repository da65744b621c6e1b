"""Season points from two streams equal the batch result in any order and split.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import details_df, games_df
from strata.plans import games
from strata.streaming.season_points import SeasonTotals, as_events, season_points_stream

DAY, T0 = dt.date(2010, 1, 1), dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)


def deliver(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def expected(details, all_games):
    stats = games.season_stats(details, all_games).where("season is not null")
    return sorted(map(tuple, stats.select("player_id", "season", "games", "pts").collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_points_equal_the_batch_result_after_every_restart(spark, scratch, seed):
    random.seed(seed)
    boxes = [(random.randrange(12), 10, random.randrange(6), random.choice("PQ"), random.choice([None, 0, 7, 12])) for _ in range(60)]
    rows = [(g, DAY, random.choice([2008, 2009]), 10, 20, 1, 100, 90, T0 + dt.timedelta(hours=random.randrange(9)))
            for g in random.choices(range(10), k=20)]  # games 10 and 11 never arrive
    # empty folders can't be streamed, so both begin with a row
    details, played = boxes[:1], rows[:1]
    deliver(details_df(spark, details), f"{scratch}/details")
    deliver(games_df(spark, played), f"{scratch}/games")
    for _ in range(3):
        if random.random() < 0.7:
            details = details + (more := random.choices(boxes, k=25))
            deliver(details_df(spark, more), f"{scratch}/details")
        if random.random() < 0.7:
            played = played + (more := random.choices(rows, k=8))
            deliver(games_df(spark, more), f"{scratch}/games")
        out = season_points_stream(spark, f"{scratch}/details", f"{scratch}/games", f"{scratch}/work", files_per_batch=1)
        assert sorted(map(tuple, out.collect()), key=str) == expected(details_df(spark, details), games_df(spark, played))


def test_a_moved_game_takes_its_points_along(spark, scratch):
    deliver(details_df(spark, [(1, 10, 5, "P", 8), (2, 10, 5, "P", None)]), f"{scratch}/details")
    deliver(games_df(spark, [(1, DAY, 2008, 10, 20, 1), (2, DAY, 2009, 10, 20, 1)]), f"{scratch}/games")
    run = lambda: sorted(map(tuple, season_points_stream(
        spark, f"{scratch}/details", f"{scratch}/games", f"{scratch}/work").collect()))
    assert run() == [(5, 2008, 1, 8), (5, 2009, 1, None)]
    late = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    deliver(games_df(spark, [(1, DAY, 2009, 10, 20, 1, 100, 90, late)]), f"{scratch}/games")
    assert run() == [(5, 2009, 2, 8)]


def test_totals_are_corrected_once_after_a_stop(spark, scratch):
    merge = SeasonTotals(spark, scratch)
    merge(as_events(games_df(spark, [(1, DAY, 2008, 10, 20, 1), (2, DAY, 2008, 10, 20, 1)]), "game"), 0)
    merge(as_events(details_df(spark, [(1, 10, 5, "P", 8), (2, 10, 5, "P", 3)]), "details"), 1)
    merge.output  # the games' credits are stored, but not yet counted
    merge = SeasonTotals(spark, scratch)
    merge(as_events(details_df(spark, [(1, 10, 5, "P", 8), (1, 10, 6, "Q", 4)]), "details"), 2)
    assert sorted(map(tuple, merge.totals.read().collect())) == [(5, 2008, 2, 2, 11), (6, 2008, 1, 1, 4)]
    assert merge.output.change(2).select("game_id").distinct().count() == 1  # the other game isn't restated
