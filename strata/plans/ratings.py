"""Player impact: points that each player adds to the team's margin, adjusted for
teammates, opponents and home advantage.

A season's ratings solve a large sparse least-squares problem with one row per game
and one unknown per player.  They are found by conjugate gradients over DataFrames.
The games are packed once into parts of bounded size, which stay where they are.  Each
step sends the current direction of the players to the parts that they appear in, and
brings back one sum per part and player, so no season has to fit into one task and no
appearance moves again.  Home advantage is free of any penalty and taken out exactly, by
centring each season's games.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.games import current_games, details_df, games_df
from strata.sources.store import materialize

PENALTY = 100.0
MOST_STEPS = 500
#: A season with more appearances than this is split into several parts.
PART_ROWS = 1_000_000


def appearances(details: DataFrame, games: DataFrame) -> DataFrame:
    """One row per game with a result and player who scored or could have: ``season``,
    ``game_id``, ``player_id``, ``margin`` of the home team, and ``side`` (1 at home, -1 away)."""
    g = (current_games(games).where("pts_home is not null and pts_away is not null")
         .select("game_id", "season", "home_team_id", "visitor_team_id", (F.col("pts_home") - F.col("pts_away")).alias("margin")))
    rows = details.where("pts is not null").select("game_id", "team_id", "player_id").distinct().join(g, "game_id")
    side = (F.col("team_id") == F.col("home_team_id")).cast("int") - (F.col("team_id") == F.col("visitor_team_id")).cast("int")
    return (rows.where("team_id in (home_team_id, visitor_team_id)")
            .groupBy("season", "game_id", "player_id", "margin").agg(F.sum(side).alias("side")))


def pack_games(rows: DataFrame, seasons: DataFrame) -> DataFrame:
    """The appearances in one row per ``season`` and ``part``: the ``players`` of the part, and per appearance
    the player's place among them (``places``), the game's number (``numbers``) and the side (``sides``)."""
    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        players, places = np.unique(part["player_id"].to_numpy(), return_inverse=True)
        numbers = np.unique(part["game_id"].to_numpy(), return_inverse=True)[1]
        return pd.DataFrame([[*key, players, places.astype(np.int32).tobytes(), numbers.astype(np.int32).tobytes(),
                              part["side"].to_numpy().astype(np.int8).tobytes()]])

    parts = F.ceil(F.col("appearances") / PART_ROWS)
    return (rows.join(F.broadcast(seasons), "season")
            .select("season", F.pmod(F.xxhash64("game_id"), parts).alias("part"), "game_id", "player_id", "side")
            .groupBy("season", "part").applyInPandas(
                pack, "season int, part long, players array<long>, places binary, numbers binary, sides binary"))


def sums_over_games(places: str, numbers: str, sides: str, ways: str) -> Column:
    """Per part and player: the players' ``ways`` summed by game, and these sums over the player's games, by side."""
    def sums(places: pd.Series, numbers: pd.Series, sides: pd.Series, ways: pd.Series) -> pd.Series:
        out = []
        for place, number, side, way in zip(places, numbers, sides, ways):
            place, number, side = np.frombuffer(place, np.int32), np.frombuffer(number, np.int32), np.frombuffer(side, np.int8)
            by_game = np.bincount(number, side * way[place])
            out.append(np.bincount(place, side * by_game[number], len(way)))
        return pd.Series(out)

    return F.pandas_udf(sums, "array<double>")(places, numbers, sides, ways)


def impact_ratings(details: DataFrame, games: DataFrame, penalty: float = PENALTY, error: float = 0.005) -> DataFrame:
    """``season``, ``player_id``, ``games`` and ``rating``.

    The ratings minimize each season's squared differences between margins and the
    summed ratings (home less visitors) plus home advantage, plus ``penalty`` times the
    squared ratings.  Since the penalty bounds the problem's curvature from below, the
    size of a season's gradient proves that its ratings are within ``error`` of the
    solution.  Seasons are separate problems: each takes steps of its own length and
    stops when it is solved.
    """
    rows = materialize(appearances(details, games))
    key = ["season", "player_id"]
    per_season = rows.groupBy("season", "game_id").agg(F.first("margin").alias("margin"), F.count("*").alias("rows")).groupBy(
        "season").agg(F.count("*").alias("season_games"), F.avg("margin").alias("mean_margin"), F.sum("rows").alias("appearances"))
    rows = rows.dropna(subset=key)
    start = rows.groupBy(*key).agg(F.count("*").alias("games"), F.sum("side").alias("balance"),
                                   F.sum(F.col("side") * F.col("margin")).alias("total"))
    gradient = F.col("total") - F.col("mean_margin") * F.col("balance")
    scale = F.col("games") + penalty
    state = materialize(start.join(F.broadcast(per_season), "season").select(
        *key, "games", "balance", "season_games", F.lit(0.0).alias("rating"), gradient.alias("rest"),
        (gradient / scale).alias("way")))
    means = state.groupBy("season").agg((F.sum(F.col("balance") * F.col("way")) / F.first("season_games")).alias("mean"))
    state = state.join(F.broadcast(means), "season")
    parts = pack_games(rows, per_season.select("season", "appearances")).repartition("season", "part").persist()
    seats = parts.select("season", "part", F.posexplode("players").alias("place", "player_id")).repartition(*key).persist()
    try:
        return _solve(state, parts, seats, penalty, error * penalty)
    finally:
        seats.unpersist()
        parts.unpersist()


def _solve(state: DataFrame, parts: DataFrame, seats: DataFrame, penalty: float, enough: float) -> DataFrame:
    """Steps of conjugate gradients until no season's gradient (``rest``) is longer than ``enough``."""
    key = ["season", "player_id"]
    scale, rest, way, curve = F.col("games") + penalty, F.col("rest"), F.col("way"), F.col("curve")
    longest = state.groupBy("season").agg(F.sum(rest**2).alias("length")).agg(F.max("length")).first()[0]
    for _ in range(MOST_STEPS):
        if not longest or longest**0.5 <= enough:
            return state.select(*key, "games", "rating")
        ways = (seats.join(state.select(*key, "way"), key).groupBy("season", "part")
                .agg(F.sort_array(F.collect_list(F.struct("place", "way")))["way"].alias("ways")))
        back = (parts.join(ways, ["season", "part"])
                .select("season", "players", sums_over_games("places", "numbers", "sides", "ways").alias("sums"))
                .select("season", F.explode(F.arrays_zip("players", "sums")).alias("of"))
                .groupBy("season", F.col("of.players").alias("player_id")).agg(F.sum("of.sums").alias("back")))
        state = materialize(state.join(back, key).withColumn(
            "curve", F.col("back") - F.col("mean") * F.col("balance") + penalty * way).drop("back"))
        step = F.when(F.col("length") > enough**2, F.col("product") / F.col("along")).otherwise(0.0)
        following = F.greatest(F.lit(0.0), F.col("product") - 2 * F.col("step") * F.col("cross") + F.col("step")**2 * F.col("square"))
        steps = (state.groupBy("season").agg(
            F.sum(rest**2 / scale).alias("product"), F.sum(rest**2).alias("length"), F.sum(way * curve).alias("along"),
            F.sum(rest * curve / scale).alias("cross"), F.sum(curve**2 / scale).alias("square"),
            F.sum(rest * curve).alias("cross_plain"), F.sum(curve**2).alias("square_plain"), F.first("mean").alias("mean"),
            (F.sum(F.col("balance") * rest / scale) / F.first("season_games")).alias("mean_rest"),
            (F.sum(F.col("balance") * curve / scale) / F.first("season_games")).alias("mean_curve"))
            .withColumn("step", step)
            .withColumn("turn", F.when(F.col("step") > 0, following / F.col("product")).otherwise(0.0))
            .select("season", "step", "turn", (F.col("mean_rest") - F.col("step") * F.col("mean_curve")
                                               + F.col("turn") * F.col("mean")).alias("mean"),
                    (F.col("length") - 2 * F.col("step") * F.col("cross_plain")
                     + F.col("step")**2 * F.col("square_plain")).alias("length")))
        steps = materialize(steps.coalesce(1))
        longest = max(0.0, steps.agg(F.max("length")).first()[0])
        left = rest - F.col("step") * curve
        state = state.drop("mean").join(F.broadcast(steps), "season").withColumns({
            "rating": F.col("rating") + F.col("step") * way, "rest": left,
            "way": left / scale + F.col("turn") * way}).drop("curve", "step", "turn", "length")
    raise ArithmeticError(f"no solution within {MOST_STEPS} steps")


def player_impact_ratings(spark: SparkSession, source_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Points each player adds to the team's margin per season, adjusted for teammates, opponents and home
    advantage."""
    return impact_ratings(details_df(spark, source_dir), games_df(spark, source_dir), penalty)
