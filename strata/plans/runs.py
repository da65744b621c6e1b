"""Runs of consecutive games: a team's most dominant stretch, and a player's spells with teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.best_run import best_runs
from strata.operators.sequences import running_totals
from strata.plans.games import CURRENT_GAMES_SQL, current_games, details_df, games_df, month_chunk
from strata.sources.tables import read_table

# ------------------------------------------------------------ dominant stretches

def game_margins(games: DataFrame) -> DataFrame:
    """Each game with a result as two rows: ``team_id``, its ``margin``, ``game_date`` and ``game_id``."""
    g = current_games(games).where("pts_home is not null and pts_away is not null and home_team_id != visitor_team_id")
    margin = F.col("pts_home") - F.col("pts_away")
    sides = F.array(F.struct(F.col("home_team_id").alias("team_id"), margin.alias("margin")),
                    F.struct(F.col("visitor_team_id").alias("team_id"), (-margin).alias("margin")))
    return g.select(F.col("game_date_est").alias("game_date"), "game_id", F.inline(sides))


def dominant_stretches(games: DataFrame) -> DataFrame:
    rows = game_margins(games)
    best = best_runs(rows, ["team_id"], ["game_date", "game_id"], month_chunk(F.col("game_date")), "margin")
    return best.select("team_id", F.col("total").alias("margin"), F.col("rows").alias("games"),
                       F.col("first.game_id").alias("first_game_id"), F.col("first.game_date").alias("first_date"),
                       F.col("last.game_id").alias("last_game_id"), F.col("last.game_date").alias("last_date"))


def team_best_margin_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's run of consecutive games, of any length, with the greatest total points margin."""
    return dominant_stretches(games_df(spark, source_dir))


TEAM_BEST_MARGIN_RUN_SQL = f"""
WITH cg AS ({CURRENT_GAMES_SQL}),
g AS (SELECT * FROM cg WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL AND home_team_id <> visitor_team_id),
m AS (SELECT home_team_id AS team_id, game_date_est AS d, game_id, pts_home - pts_away AS m FROM g
      UNION ALL SELECT visitor_team_id, game_date_est, game_id, pts_away - pts_home FROM g),
p AS (SELECT *, row_number() OVER w AS pos, sum(m) OVER w AS total FROM m WINDOW w AS (PARTITION BY team_id ORDER BY d, game_id)),
r AS (SELECT a.team_id, b.total - a.total + a.m AS margin, b.pos - a.pos + 1 AS games, a.game_id AS first_game_id,
             a.d AS first_date, b.game_id AS last_game_id, b.d AS last_date,
             row_number() OVER (PARTITION BY a.team_id ORDER BY b.total - a.total + a.m DESC, b.pos - a.pos, a.pos) AS rn
      FROM p a JOIN p b ON b.team_id = a.team_id AND b.pos >= a.pos)
SELECT team_id, CAST(margin AS BIGINT) AS margin, games, first_game_id, first_date, last_game_id, last_date FROM r WHERE rn = 1
"""

# ------------------------------------------------------------ spells with teams

def team_stints(details: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per unbroken spell of a player with a team.

    Along a player's games, position less the number of games with the same team so far
    is constant within a spell, so spells are groups.  Both numbers come from running
    totals by month, and only whole spells meet in one window per player.
    """
    g = current_games(games).select("game_id", F.col("game_date_est").alias("game_date"), "season")
    rows = details.select("player_id", "game_id", "team_id").distinct().join(g, "game_id")
    order = [F.col("game_date").asc_nulls_last(), F.col("game_id").asc(), F.col("team_id").asc()]
    chunk = month_chunk(F.col("game_date"))
    placed = running_totals(rows, ["player_id"], order, chunk, {}, "place")
    placed = running_totals(placed, ["player_id", "team_id"], order, chunk, {}, "same")
    spells = placed.groupBy("player_id", "team_id", (F.col("place") - F.col("same")).alias("spell")).agg(
        F.min("place").alias("place"), F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count("*").alias("games"))
    names = teams.select("team_id", F.col("nickname").alias("team_name"))
    stint = F.row_number().over(Window.partitionBy("player_id").orderBy("place")).cast("long")
    return spells.withColumn("stint", stint).join(names, "team_id", "left").select(
        "player_id", "stint", "team_id", "team_name", "first_date", "last_date", "first_season", "last_season", "games")


def player_team_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's team history: one row per unbroken spell with a team, with its dates, seasons and games."""
    return team_stints(details_df(spark, source_dir), games_df(spark, source_dir), read_table(spark, source_dir, "teams"))


PLAYER_TEAM_STINTS_SQL = f"""
WITH cg AS ({CURRENT_GAMES_SQL}),
d AS (SELECT DISTINCT d.player_id, d.game_id, d.team_id, cg.game_date_est AS day, cg.season
      FROM game_details d JOIN cg ON cg.game_id = d.game_id),
c AS (SELECT *, CASE WHEN team_id IS NOT DISTINCT FROM lag(team_id) OVER w AND lag(game_id) OVER w IS NOT NULL
                     THEN 0 ELSE 1 END AS starts
      FROM d WINDOW w AS (PARTITION BY player_id ORDER BY day, game_id, team_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY player_id ORDER BY day, game_id, team_id) AS stint FROM c)
SELECT s.player_id, CAST(s.stint AS BIGINT) AS stint, s.team_id, any_value(t.nickname) AS team_name, min(day) AS first_date,
       max(day) AS last_date, min(season) AS first_season, max(season) AS last_season, count(*) AS games
FROM s LEFT JOIN teams t ON t.team_id = s.team_id GROUP BY s.player_id, s.stint, s.team_id
"""
