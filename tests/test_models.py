"""Forecasts beat (or match within 0.005) the base rate on held-out seasons."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.operators.models import log_loss
from strata.plans import forecasts, games, players


def test_game_outcome_model_beats_base_rate(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    pred = forecasts.game_outcome_model(spark, src)
    cur = games.decided_games(games.games_df(spark, src))
    base = cur.where("season <= 2019").agg(F.avg("home_team_wins")).first()[0]
    j = pred.join(cur.select("game_id", "home_team_wins", "season"), "game_id")
    assert j.where(~F.col("season").isin(2020, 2021, 2022)).count() == 0
    assert pred.where((F.col("home_win_prob") < 0) | (F.col("home_win_prob") > 1)).count() == 0
    m, b = j.agg(log_loss(F.col("home_win_prob"), F.col("home_team_wins")),
                 log_loss(F.lit(base), F.col("home_team_wins"))).first()
    assert m <= b + 0.005


def test_retirement_model_beats_base_rate(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    pred = forecasts.player_retirement_model(spark, src)
    ex = forecasts.retirement_examples(players.panel(spark, src))
    base = ex.where("season <= 2019").agg(F.avg("label")).first()[0]
    j = pred.join(ex.select("player_name", "season", "label"), ["player_name", "season"])
    assert j.count() == pred.count() == ex.where(F.col("season").isin(2020, 2021)).count()
    m, b = j.agg(log_loss(F.col("retire_prob"), F.col("label")), log_loss(F.lit(base), F.col("label"))).first()
    assert m <= b + 0.005
