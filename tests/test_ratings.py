"""Impact ratings equal a direct solution of the same least-squares problem."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from builders import details_df, games_df
from strata.plans import ratings
from strata.plans.ratings import appearances, impact_ratings

DAY = dt.date(2010, 1, 1)


def solve(rows, penalty):
    players, played = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in ("player_id", "game_id"))
    a, y = np.zeros((len(played), len(players) + 1)), np.zeros(len(played))
    a[:, -1] = 1  # home advantage, without a penalty
    for r in rows:
        a[played[r.game_id], players[r.player_id]], y[played[r.game_id]] = r.side, r.margin
    found = np.linalg.solve(a.T @ a + np.diag([penalty] * len(players) + [0]), a.T @ y)
    return {p: found[i] for p, i in players.items()}


@pytest.mark.parametrize("penalty", [3.0, 100.0])
def test_ratings_solve_each_season(spark, penalty):
    random.seed(7)  # made-up games of four teams, one of which plays in most of them
    rows, boxes = [], []
    for g in range(60):
        home, visitor = random.sample([1, 1, 1, 2, 3, 4], 2)
        if home == visitor:
            visitor = 2
        rows.append((g, DAY, 2008 + g % 2, home, visitor, 1, None if g == 5 else random.randrange(80, 120), 95, None))
        boxes += [(g, team, 10 * team + random.randrange(6), "P", random.choice([3, 9, None]))
                  for team in (home, visitor, 9) for _ in range(5)]
    details, games = details_df(spark, boxes + boxes[:20]), games_df(spark, rows + rows[:9])
    found = impact_ratings(details, games, penalty).collect()
    entries = appearances(details, games).collect()
    assert {r.game_id for r in entries} <= set(range(60)) - {5} and all(r.side in (1, -1) for r in entries)
    for season in (2008, 2009):
        expected = solve([r for r in entries if r.season == season], penalty)
        got = {r.player_id: r.rating for r in found if r.season == season}
        assert got.keys() == expected.keys() and all(abs(got[p] - expected[p]) < 0.01 for p in got)
    assert sum(r.games for r in found) == len(entries)


def test_no_games_have_no_ratings(spark):
    assert impact_ratings(details_df(spark, []), games_df(spark, [])).count() == 0


def test_split_seasons_have_the_same_ratings(spark, monkeypatch):
    monkeypatch.setattr(ratings, "PART_ROWS", 50)
    test_ratings_solve_each_season(spark, 100.0)


def test_more_seasons_need_no_more_steps(spark, monkeypatch):
    """One player alone takes one step, so five seasons of one player each take one step too."""
    monkeypatch.setattr(ratings, "MOST_STEPS", 2)  # the second one only finds that all is solved
    rows = [(10 * s + g, DAY, 2000 + s, 1 + (g == 0), 2 - (g == 0), 1, 90 + 7 * g * s, 95, None)
            for s in range(1, 6) for g in range(s + 2)]
    details, games = details_df(spark, [(r[0], 1, r[2], "P", 5) for r in rows]), games_df(spark, rows)
    found = impact_ratings(details, games, 3.0).collect()
    entries = appearances(details, games).collect()
    assert len(found) == 5
    for r in found:
        assert abs(r.rating - solve([e for e in entries if e.season == r.season], 3.0)[r.player_id]) < 0.01
