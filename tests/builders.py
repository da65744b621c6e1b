"""Small hand-made inputs with the raw tables' declared schemas."""

from __future__ import annotations

import datetime as dt

from strata.sources import schemas

T0 = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)


def credits_df(spark, rows):
    """rows: (actorid, year, rating) or (actorid, year, rating, actor, film, filmid, votes, ingested_at)."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 3:
            aid, year, rating = r
            full.append((f"Actor {aid}", aid, f"Film {i}", year, 100 + i, f"tt{i:09d}", rating, T0))
        else:
            aid, year, rating, actor, film, filmid, votes, ing = r
            full.append((actor, aid, film, year, votes, filmid, rating, ing))
    return spark.createDataFrame(full, schemas.ACTOR_FILMS)


def panel_df(spark, rows):
    """rows: (player_name, season, is_active)."""
    return spark.createDataFrame([(n, "6-6", None, "USA", "2000", s, a) for n, s, a in rows], schemas.PLAYERS)


def games_df(spark, rows):
    """rows: (game_id, date, season, home, visitor, home_team_wins) or with
    (pts_home, pts_away, ingested_at) appended."""
    out = []
    for r in rows:
        gid, day, season, home, visitor, hw = r[:6]
        ph, pa, ing = r[6:] if len(r) > 6 else (100, 90, T0)
        out.append((gid, day, "Final", home, visitor, season, ph, pa, hw, ing))
    return spark.createDataFrame(out, schemas.GAMES)


def details_df(spark, rows):
    """rows: (game_id, team_id, player_id, player_name, pts)."""
    return spark.createDataFrame(
        [(g, t, "ABC", "City", p, n, None, None, "30:00" if pts is not None else None, pts, 1, 1, 0)
         for g, t, p, n, pts in rows], schemas.GAME_DETAILS)


def teams_df(spark):
    return spark.createDataFrame([(1, "ONE", "Ones", "One City", "Arena 1", 1950),
                                  (2, "TWO", "Twos", "Two City", "Arena 2", 1960)], schemas.TEAMS)
