"""Approximate counts and quantiles stay within their stated error."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from strata.plans import films, games


def rank_ok(values, v, q, slack=0.01):
    """Some position of ``v`` in the sorted values lies within slack*n of ceil(q*n)."""
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= slack * n for p in positions)


def test_distinct_actors_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    facts = films.credits(spark, src)
    exact = {r.year: r.n for r in facts.groupBy("year").agg(F.countDistinct("actorid").alias("n")).collect()}
    got = {r.year: r.approx_actors for r in films.distinct_actors_per_year_approx(spark, src).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_distinct_players_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    g = games.current_games(games.games_df(spark, src)).select("game_id", "season")
    rows = games.details_df(spark, src).join(g, "game_id")
    exact = {(r.team_id, r.season): r.n for r in
             rows.groupBy("team_id", "season").agg(F.countDistinct("player_id").alias("n")).collect()}
    got = {(r.team_id, r.season): r.approx_players for r in games.team_distinct_players_approx(spark, src).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_rating_quantiles_within_rank_error(spark, data_root):
    src = os.path.join(data_root, "odd")
    facts = films.credits(spark, src).where(F.col("rating").isNotNull())
    values = {}
    for r in facts.select("year", "rating").collect():
        values.setdefault(r.year, []).append(r.rating)
    for r in films.actor_rating_quantiles_approx(spark, src).collect():
        vs = sorted(values[r.year])
        assert r.n == len(vs)
        assert rank_ok(vs, r.p50, 0.5) and rank_ok(vs, r.p90, 0.9)


def test_points_quantiles_within_rank_error(spark, data_root):
    src = os.path.join(data_root, "odd")
    g = games.current_games(games.games_df(spark, src)).select("game_id", "season")
    rows = games.details_df(spark, src).dropDuplicates().where(F.col("pts").isNotNull()).join(g, "game_id")
    values = {}
    for r in rows.select("season", "pts").collect():
        values.setdefault(r.season, []).append(r.pts)
    for r in games.season_points_quantiles_approx(spark, src).collect():
        vs = sorted(values[r.season])
        assert r.n == len(vs)
        assert rank_ok(vs, r.p50, 0.5) and rank_ok(vs, r.p90, 0.9) and rank_ok(vs, r.p99, 0.99)
