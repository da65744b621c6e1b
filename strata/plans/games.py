"""Game jobs: the current games table, the box-score load, multi-level
totals and leaders, team-game sequences (rolling wins, streaks, rest) and
season reports.

Games arrive as deliveries: a game can be delivered twice, and a correction
arrives later with changed points.  "Current" always means, per game_id,
the latest delivery, ties to the greatest (home_team_wins, pts_home,
pts_away) with NULLs lowest.  Box-score rows may repeat exactly and may
name a game missing from the games table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import approx_distinct
from strata.functions.text import normalize_spacing, unicode_nfc
from strata.operators.dedup import latest_per_key
from strata.operators.levels import credit_once, multi_level_aggregate, top_at_level
from strata.operators.scd import ScdSpec, collapse_runs
from strata.operators.sequences import (
    island_lengths,
    longest_per_key,
    rolling_from_totals,
    run_lengths,
    running_totals,
)
from strata.operators.validate import domain_violations, split_valid
from strata.session import store_root
from strata.sources import store
from strata.sources.schemas import GAME_DETAILS, GAMES, column_names
from strata.sources.tables import read_table

GAME_COLUMNS = column_names(GAMES)
DETAIL_COLUMNS = column_names(GAME_DETAILS)
SCORING_THRESHOLD = 10
ROLLING_GAMES = 90
ROLLING_POINTS_GAMES = 10
NAMED_PLAYER = "Dario Velkan"

# Current game row, shared by the reference SQL below.
CURRENT_GAMES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ingested_at DESC NULLS LAST,
         home_team_wins DESC NULLS LAST, pts_home DESC NULLS LAST, pts_away DESC NULLS LAST,
         game_date_est DESC NULLS LAST, game_status_text DESC NULLS LAST, home_team_id DESC NULLS LAST,
         visitor_team_id DESC NULLS LAST, season DESC NULLS LAST) AS rn
  FROM games) WHERE rn = 1
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH cg AS ({CURRENT_GAMES_SQL}){ctes}\n{body}"


def current_order() -> list[Column]:
    first = ["ingested_at", "home_team_wins", "pts_home", "pts_away"]
    rest = ["game_date_est", "game_status_text", "home_team_id", "visitor_team_id", "season"]
    return [F.col(c).desc_nulls_last() for c in first + rest]


def current_games(games: DataFrame) -> DataFrame:
    """One row per game_id: its current delivery."""
    return latest_per_key(games, ["game_id"], current_order())


def games_df(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "games")


def details_df(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "game_details")


def distinct_details(details: DataFrame) -> DataFrame:
    """Box-score rows with exact repeats collapsed.

    Repartitioned on game_id first: the de-duplication (grouping by every
    column) and every later join or window on game_id then reuse that one
    shuffle.
    """
    return details.repartition("game_id").dropDuplicates()


# ------------------------------------------------------------ games table

def merge_games(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert deliveries by game_id: the current row wins, so merging batches
    in any split gives the same table and re-merging changes nothing."""
    rows = incoming if existing is None else existing.unionByName(incoming)
    return current_games(rows.select(*GAME_COLUMNS))


def games_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered games into the stored games table, return it."""
    table = f"{store_root(spark, source_dir)}/games_current"
    merged = merge_games(store.read_latest(spark, table, GAMES), games_df(spark, source_dir))
    store.write_version(merged, table)
    return store.read_latest(spark, table, GAMES)


GAMES_UPSERT_LATEST_SQL = f"SELECT * FROM ({CURRENT_GAMES_SQL})"


# ------------------------------------------------------------ box-score load

def split_details(details: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted rows, rejected rows with reason)``.

    A row is rejected for a NULL key part, or for naming no known game.  The
    known-game test is a left join on the distinct game ids (one row per
    game), so it scales with the games table instead of being broadcast.
    """
    ids = games.select("game_id").distinct().withColumn("_known", F.lit(True))
    tagged = details.join(ids, ["game_id"], "left")
    rules = [
        ("null_key", F.col("game_id").isNull() | F.col("team_id").isNull() | F.col("player_id").isNull()),
        ("unknown_game", F.col("_known").isNull()),
    ]
    ok, bad = split_valid(tagged, rules)
    return ok.select(*DETAIL_COLUMNS), bad.select(*DETAIL_COLUMNS, "reason")


def game_details_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-score rows the load rejects, with the reason (NULL key part, or a game missing from the games
    table)."""
    return split_details(details_df(spark, source_dir), games_df(spark, source_dir))[1]


GAME_DETAILS_QUARANTINE_SQL = """
SELECT d.*, CASE WHEN d.game_id IS NULL OR d.team_id IS NULL OR d.player_id IS NULL THEN 'null_key'
                 ELSE 'unknown_game' END AS reason
FROM game_details d
WHERE d.game_id IS NULL OR d.team_id IS NULL OR d.player_id IS NULL
   OR d.game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
"""


def game_details_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load box scores with the declared schema, store the quarantine and the
    accepted rows (exact repeats collapsed, season attached) partitioned by
    season; each store replaces the previous one."""
    root = store_root(spark, source_dir)
    games = games_df(spark, source_dir)
    ok, bad = split_details(details_df(spark, source_dir), games)
    bad.write.mode("overwrite").parquet(f"{root}/game_details_quarantine")
    seasons = current_games(games).select("game_id", "season")
    clean = distinct_details(ok).join(seasons, ["game_id"], "inner")
    clean.write.mode("overwrite").partitionBy("season").parquet(f"{root}/game_details_clean")
    schema = T.StructType(GAME_DETAILS.fields + [T.StructField("season", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{root}/game_details_clean").select(*schema.fieldNames())


GAME_DETAILS_INGEST_SQL = _with("", """
SELECT d.*, cg.season FROM (SELECT DISTINCT * FROM game_details
                            WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL) d
JOIN cg ON cg.game_id = d.game_id
""")


def game_details_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-score games with no game row and how much data hangs on them."""
    details = details_df(spark, source_dir)
    ids = games_df(spark, source_dir).select("game_id").distinct()
    orphan = details.join(ids, ["game_id"], "left_anti")
    per_row = orphan.groupBy(*DETAIL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("game_id").agg(
        F.sum("_n").alias("rows"), F.countDistinct("team_id").alias("teams"),
        F.countDistinct("player_id").alias("players"), F.sum(F.col("pts").cast("long")).alias("pts"))


GAME_DETAILS_ORPHANS_SQL = """
WITH o AS (SELECT * FROM game_details WHERE game_id NOT IN (SELECT game_id FROM games)),
d AS (SELECT DISTINCT * FROM o)
SELECT o.game_id, count(*) AS rows, count(DISTINCT team_id) AS teams, count(DISTINCT player_id) AS players,
       (SELECT CAST(sum(pts) AS BIGINT) FROM d WHERE d.game_id = o.game_id) AS pts
FROM o GROUP BY o.game_id
"""

# ------------------------------------------------------------ enrichment and levels

def team_won(team: Column, home: Column, visitor: Column, home_wins: Column, wins: str) -> Column:
    """1 when ``team`` won the game: as home team with home_team_wins = 1, or
    (``wins="all"``) as visitor with home_team_wins = 0.  Unknown games and
    results count 0."""
    home_win = (team == home) & (home_wins == 1)
    won = home_win if wins == "home" else home_win | ((team == visitor) & (home_wins == 0))
    return F.when(F.coalesce(won, F.lit(False)), 1).otherwise(0).cast("int")


def enrich(details: DataFrame, games: DataFrame, teams: DataFrame, wins: str = "all") -> DataFrame:
    """Player-game rows with season, team name and win flags.

    ``team_win`` repeats ``player_wins`` on one row per (game, team): the
    smallest player_id, then player_name and pts, NULLs first.  A window
    over (game, team) is small (one roster) and reuses the game_id
    partitioning of the de-duplicated rows.
    """
    g = current_games(games).select("game_id", "season", "home_team_id", "visitor_team_id", "home_team_wins")
    names = teams.select("team_id", F.col("nickname").alias("team_name"))
    rows = distinct_details(details).join(g, ["game_id"], "left").join(names, ["team_id"], "left")
    rows = rows.withColumn("player_wins", team_won(F.col("team_id"), F.col("home_team_id"),
                                                   F.col("visitor_team_id"), F.col("home_team_wins"), wins))
    order = [F.col("player_id").asc_nulls_first(), F.col("player_name").asc_nulls_first(),
             F.col("pts").asc_nulls_first()]
    rows = credit_once(rows, ["game_id", "team_id"], order, "player_wins", "team_win")
    return rows.select("game_id", "player_id", "player_name", "team_id", "team_name", "season", "pts",
                       "player_wins", "team_win")


def game_details_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-score rows (exact repeats once) with season, team name, the player's win flag and the team's win
    credited once per game."""
    return enrich(details_df(spark, source_dir), games_df(spark, source_dir),
                  read_table(spark, source_dir, "teams"))


ENRICHED_SQL_TEMPLATE = """,
d AS (SELECT DISTINCT * FROM game_details),
e AS (
  SELECT d.game_id, d.player_id, d.player_name, d.team_id, t.nickname AS team_name, cg.season, d.pts,
         CAST(CASE WHEN (d.team_id = cg.home_team_id AND cg.home_team_wins = 1) {visitor} THEN 1 ELSE 0 END
              AS INTEGER) AS player_wins,
         row_number() OVER (PARTITION BY d.game_id, d.team_id
                            ORDER BY d.player_id NULLS FIRST, d.player_name NULLS FIRST, d.pts NULLS FIRST) AS rn
  FROM d LEFT JOIN cg ON cg.game_id = d.game_id LEFT JOIN teams t ON t.team_id = d.team_id),
enriched AS (
  SELECT game_id, player_id, player_name, team_id, team_name, season, pts, player_wins,
         CAST(CASE WHEN rn = 1 THEN player_wins ELSE 0 END AS INTEGER) AS team_win FROM e)"""
ALL_WINS = "OR (d.team_id = cg.visitor_team_id AND cg.home_team_wins = 0)"

GAME_DETAILS_ENRICHED_SQL = _with(ENRICHED_SQL_TEMPLATE.format(visitor=ALL_WINS), "SELECT * FROM enriched")

LEVEL_SETS = [["player_id", "team_id"], ["player_id", "season"], ["team_id"]]
LEVEL_COLUMNS = ["player_id", "team_id", "season"]
PLAYER_TEAM, PLAYER_SEASON, TEAM = 1, 2, 5


def multi_level_totals(enriched: DataFrame) -> DataFrame:
    """Points, player wins and team wins at (player, team), (player, season)
    and (team), told apart by ``grouping_id`` (1, 2 and 5).

    Rows are pre-aggregated to (player, team, season) first, so the grouping
    sets expand that reduced relation rather than every player-game row.
    """
    pre = [F.max("team_name").alias("team_name"), F.max("player_name").alias("player_name"),
           F.sum(F.col("pts").cast("long")).alias("pts"), F.sum("player_wins").alias("player_wins"),
           F.sum("team_win").alias("team_win")]
    aggs = [F.max("team_name").alias("team_name"), F.max("player_name").alias("player_name"),
            F.sum("pts").cast("long").alias("total_points"),
            F.sum("player_wins").cast("long").alias("total_player_wins"),
            F.sum("team_win").cast("long").alias("total_team_wins")]
    out = multi_level_aggregate(enriched, LEVEL_SETS, LEVEL_COLUMNS, aggs, pre_aggregate=pre)
    return out.select(*LEVEL_COLUMNS, "team_name", "player_name", "total_points", "total_player_wins",
                      "total_team_wins", F.col("grouping_id").cast("long"))


def levels_for(spark: SparkSession, source_dir: str, wins: str) -> DataFrame:
    return multi_level_totals(enrich(details_df(spark, source_dir), games_df(spark, source_dir),
                                     read_table(spark, source_dir, "teams"), wins))


def game_multi_level_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points, player wins and team wins at player-team, player-season and team level in one result,
    counting home and away wins."""
    return levels_for(spark, source_dir, "all")


def game_multi_level_totals_home(spark: SparkSession, source_dir: str) -> DataFrame:
    """The multi-level totals when only home wins count."""
    return levels_for(spark, source_dir, "home")


LEVELS_SQL_BODY = """
SELECT player_id, team_id, season, max(team_name) AS team_name, max(player_name) AS player_name,
       CAST(sum(pts) AS BIGINT) AS total_points, CAST(sum(player_wins) AS BIGINT) AS total_player_wins,
       CAST(sum(team_win) AS BIGINT) AS total_team_wins,
       CAST(CASE WHEN GROUPING(season) = 1 AND GROUPING(player_id) = 0 THEN 1
                 WHEN GROUPING(team_id) = 1 THEN 2 ELSE 5 END AS BIGINT) AS grouping_id
FROM enriched GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))
"""
GAME_MULTI_LEVEL_TOTALS_SQL = _with(ENRICHED_SQL_TEMPLATE.format(visitor=ALL_WINS), LEVELS_SQL_BODY)
GAME_MULTI_LEVEL_TOTALS_HOME_SQL = _with(ENRICHED_SQL_TEMPLATE.format(visitor=""), LEVELS_SQL_BODY)


def top_team(levels: DataFrame) -> DataFrame:
    return top_at_level(levels, TEAM, "total_team_wins", [F.col("team_id").asc()],
                        ["team_id", "team_name", "total_team_wins"])


def top_player_team(levels: DataFrame) -> DataFrame:
    return top_at_level(levels, PLAYER_TEAM, "total_points",
                        [F.col("player_id").asc(), F.col("team_id").asc()],
                        ["player_name", "player_id", "team_id", "total_points"])


def top_player_season(levels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return top_at_level(levels, PLAYER_SEASON, "total_points",
                        [F.col("player_id").asc(), F.col("season").asc_nulls_last()],
                        columns or ["player_id", "player_name"])


def top_team_by_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The team that won the most games it has box scores for, home or away."""
    return top_team(levels_for(spark, source_dir, "all"))


def top_team_by_home_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The team with the most home wins."""
    return top_team(levels_for(spark, source_dir, "home"))


def top_player_for_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """The player with the most points for one team."""
    return top_player_team(levels_for(spark, source_dir, "all"))


def top_player_in_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """The player with the most points in one season (the group of games missing from the games table
    competes too)."""
    return top_player_season(levels_for(spark, source_dir, "all"))


def _levels_cte(visitor: str) -> str:
    return ENRICHED_SQL_TEMPLATE.format(visitor=visitor) + ",\nlv AS (" + LEVELS_SQL_BODY + ")"


TOP_TEAM_BY_WINS_SQL = _with(_levels_cte(ALL_WINS), """
SELECT team_id, team_name, total_team_wins FROM lv WHERE grouping_id = 5 AND total_team_wins IS NOT NULL
ORDER BY total_team_wins DESC, team_id LIMIT 1""")
TOP_TEAM_BY_HOME_WINS_SQL = _with(_levels_cte(""), """
SELECT team_id, team_name, total_team_wins FROM lv WHERE grouping_id = 5 AND total_team_wins IS NOT NULL
ORDER BY total_team_wins DESC, team_id LIMIT 1""")
TOP_PLAYER_FOR_TEAM_SQL = _with(_levels_cte(ALL_WINS), """
SELECT player_name, player_id, team_id, total_points FROM lv WHERE grouping_id = 1 AND total_points IS NOT NULL
ORDER BY total_points DESC, player_id, team_id LIMIT 1""")
TOP_PLAYER_IN_SEASON_SQL = _with(_levels_cte(ALL_WINS), """
SELECT player_id, player_name FROM lv WHERE grouping_id = 2 AND total_points IS NOT NULL
ORDER BY total_points DESC, player_id, season NULLS LAST LIMIT 1""")


def leaders(levels: DataFrame) -> DataFrame:
    """The three leader answers as one three-row report."""
    team = top_team(levels).select(
        F.lit("most_team_wins").alias("question"), "team_id", F.lit(None).cast("long").alias("player_id"),
        F.lit(None).cast("int").alias("season"), F.col("team_name").alias("name"),
        F.col("total_team_wins").alias("value"))
    for_team = top_player_team(levels).select(
        F.lit("most_points_for_one_team").alias("question"), "team_id", "player_id",
        F.lit(None).cast("int").alias("season"), F.col("player_name").alias("name"),
        F.col("total_points").alias("value"))
    in_season = top_player_season(levels, ["player_id", "player_name", "season", "total_points"]).select(
        F.lit("most_points_in_one_season").alias("question"), F.lit(None).cast("long").alias("team_id"),
        "player_id", "season", F.col("player_name").alias("name"), F.col("total_points").alias("value"))
    return team.unionByName(for_team).unionByName(in_season)


def game_leaders_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the multi-level totals once, answer the three leader questions
    from the stored table and store the report (both replaced on rerun)."""
    root = store_root(spark, source_dir)
    levels_path, report_path = f"{root}/game_levels", f"{root}/game_leaders"
    levels_for(spark, source_dir, "all").write.mode("overwrite").parquet(levels_path)
    leaders(spark.read.parquet(levels_path)).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


GAME_LEADERS_REPORT_SQL = _with(_levels_cte(ALL_WINS) + """,
a AS (SELECT 'most_team_wins' AS question, team_id, CAST(NULL AS BIGINT) AS player_id,
             CAST(NULL AS INTEGER) AS season, team_name AS name, total_team_wins AS value
      FROM lv WHERE grouping_id = 5 AND total_team_wins IS NOT NULL ORDER BY total_team_wins DESC, team_id LIMIT 1),
b AS (SELECT 'most_points_for_one_team' AS question, team_id, player_id, CAST(NULL AS INTEGER) AS season,
             player_name AS name, total_points AS value
      FROM lv WHERE grouping_id = 1 AND total_points IS NOT NULL
      ORDER BY total_points DESC, player_id, team_id LIMIT 1),
c AS (SELECT 'most_points_in_one_season' AS question, CAST(NULL AS BIGINT) AS team_id, player_id, season,
             player_name AS name, total_points AS value
      FROM lv WHERE grouping_id = 2 AND total_points IS NOT NULL
      ORDER BY total_points DESC, player_id, season NULLS LAST LIMIT 1)""",
    "SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c")

# ------------------------------------------------------------ team-game sequences

def team_games(details: DataFrame, games: DataFrame, wins: str = "all") -> DataFrame:
    """One row per (game, team) in the box scores with the game date, season
    and win flag.  Rows are reduced to team-game grain before the join
    (the greatest city is unaffected by repeats, so no de-duplication)."""
    tg = details.groupBy("game_id", "team_id").agg(F.max("team_city").alias("team_city"))
    g = current_games(games).select("game_id", F.col("game_date_est").alias("game_date"), "season",
                                    "home_team_id", "visitor_team_id", "home_team_wins")
    j = tg.join(g, ["game_id"], "left")
    return j.select("game_id", "team_id", "team_city", "game_date", "season",
                    team_won(F.col("team_id"), F.col("home_team_id"), F.col("visitor_team_id"),
                             F.col("home_team_wins"), wins).alias("team_wins"),
                    F.col("home_team_id").isNotNull().alias("_game_known"))


def team_game_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per team per game in the box scores, with the game date and whether the team won."""
    return team_games(details_df(spark, source_dir), games_df(spark, source_dir)).select(
        "game_id", "team_id", "team_city", "game_date", "team_wins")


TEAM_GAMES_SQL_TEMPLATE = """,
tg AS (
  SELECT d.game_id, d.team_id, max(d.team_city) AS team_city, any_value(cg.game_date_est) AS game_date,
         any_value(cg.season) AS season, any_value(cg.home_team_id) AS home_team_id,
         CAST(CASE WHEN (d.team_id = any_value(cg.home_team_id) AND any_value(cg.home_team_wins) = 1)
                     {visitor} THEN 1 ELSE 0 END AS INTEGER) AS team_wins
  FROM game_details d LEFT JOIN cg ON cg.game_id = d.game_id GROUP BY d.game_id, d.team_id)"""
TG_VISITOR = "OR (d.team_id = any_value(cg.visitor_team_id) AND any_value(cg.home_team_wins) = 0)"

TEAM_GAME_RESULTS_SQL = _with(TEAM_GAMES_SQL_TEMPLATE.format(visitor=TG_VISITOR),
                              "SELECT game_id, team_id, team_city, game_date, team_wins FROM tg")


def month_chunk(date: Column) -> Column:
    """Order-preserving chunk of a date for two-level running totals: its
    month, with NULL dates after every month."""
    return F.coalesce(F.year(date) * 12 + F.month(date) - 1, F.lit(1 << 30))


def rolling_wins(team_rows: DataFrame, n: int = ROLLING_GAMES) -> DataFrame:
    """Each team game with the team's wins over its last ``n`` games."""
    order = [F.col("game_date").asc_nulls_last(), F.col("game_id").asc()]
    tot = running_totals(team_rows, ["team_id"], order, month_chunk(F.col("game_date")),
                         {"_cum": F.col("team_wins")})
    out = rolling_from_totals(tot, ["team_id"], "_cum", n, "wins_in_window")
    return out.select("team_id", "game_id", "game_date", "wins_in_window")


def team_rolling_wins(spark: SparkSession, source_dir: str, n: int = ROLLING_GAMES) -> DataFrame:
    """Each team game with the team's wins over its last ``n`` games (90 by default)."""
    return rolling_wins(team_games(details_df(spark, source_dir), games_df(spark, source_dir)), n)


TEAM_ROLLING_WINS_SQL = _with(TEAM_GAMES_SQL_TEMPLATE.format(visitor=TG_VISITOR), """
SELECT team_id, game_id, game_date,
       CAST(sum(team_wins) OVER (PARTITION BY team_id ORDER BY game_date NULLS LAST, game_id
                                 ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS wins_in_window
FROM tg""")


def best_stretch(rolling: DataFrame) -> DataFrame:
    return rolling.orderBy(F.col("wins_in_window").desc(), F.col("team_id").asc()).limit(1).select(
        "team_id", "wins_in_window")


def best_90_game_stretch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most wins any team had in 90 consecutive games (home and away wins), and the smallest team id
    reaching it."""
    return best_stretch(team_rolling_wins(spark, source_dir, ROLLING_GAMES))


def best_90_game_stretch_home(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best 90-game stretch when only home wins count."""
    rows = team_games(details_df(spark, source_dir), games_df(spark, source_dir), wins="home")
    return best_stretch(rolling_wins(rows, ROLLING_GAMES))


BEST_SQL_BODY = """
SELECT team_id, CAST(sum(team_wins) OVER (PARTITION BY team_id ORDER BY game_date NULLS LAST, game_id
                                          ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS BIGINT) AS wins_in_window
FROM tg ORDER BY wins_in_window DESC, team_id LIMIT 1"""
BEST_90_GAME_STRETCH_SQL = _with(TEAM_GAMES_SQL_TEMPLATE.format(visitor=TG_VISITOR), BEST_SQL_BODY)
BEST_90_GAME_STRETCH_HOME_SQL = _with(TEAM_GAMES_SQL_TEMPLATE.format(visitor=""), BEST_SQL_BODY)


def rest_days(team_rows: DataFrame) -> DataFrame:
    """Days since the team's previous game (NULL on its first), found by an
    equi-join on (team, position - 1) rather than a whole-team window."""
    dated = team_rows.where(F.col("game_date").isNotNull())
    order = [F.col("game_date").asc(), F.col("game_id").asc()]
    pos = running_totals(dated, ["team_id"], order, month_chunk(F.col("game_date")), {})
    prev = pos.select("team_id", (F.col("pos") + 1).alias("pos"), F.col("game_date").alias("_prev_date"))
    j = pos.join(prev, ["team_id", "pos"], "left")
    days = F.datediff(F.col("game_date"), F.col("_prev_date"))
    return j.select("team_id", "game_id", "game_date", days.cast("int").alias("rest_days"),
                    F.coalesce(days == 1, F.lit(False)).alias("back_to_back"))


def team_rest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of rest before each team game, and whether it is the second of back-to-back days."""
    return rest_days(team_games(details_df(spark, source_dir), games_df(spark, source_dir)))


TEAM_REST_DAYS_SQL = _with(TEAM_GAMES_SQL_TEMPLATE.format(visitor=TG_VISITOR) + """,
r AS (SELECT team_id, game_id, game_date,
             CAST(date_diff('day', lag(game_date) OVER (PARTITION BY team_id ORDER BY game_date, game_id),
                            game_date) AS INTEGER) AS rest_days
      FROM tg WHERE game_date IS NOT NULL)""",
    "SELECT team_id, game_id, game_date, rest_days, coalesce(rest_days = 1, false) AS back_to_back FROM r")


def win_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest winning and losing runs of each team within each season.

    With ``pos`` the position and ``wins`` the running count of wins, a run
    of wins keeps ``pos - wins`` constant and a run of losses keeps
    ``wins`` constant, so runs are plain groups (no sequential scan).
    """
    rows = team_rows.where(F.col("_game_known"))
    order = [F.col("game_date").asc_nulls_last(), F.col("game_id").asc()]
    tot = running_totals(rows, ["team_id", "season"], order, month_chunk(F.col("game_date")),
                         {"_wins": F.col("team_wins")})
    tot = tot.withColumn("_same", F.when(F.col("team_wins") == 1, F.col("_wins"))
                         .otherwise(F.col("pos") - F.col("_wins")))
    runs = run_lengths(tot, ["team_id", "season"], "team_wins", "pos", "_same")
    longest = runs.groupBy("team_id", "season").agg(
        F.max(F.when(F.col("team_wins") == 1, F.col("run_length"))).alias("w"),
        F.max(F.when(F.col("team_wins") == 0, F.col("run_length"))).alias("l"),
        F.sum("run_length").alias("games"))
    return longest.select("team_id", "season", F.col("games").cast("long"),
                          F.coalesce("w", F.lit(0)).cast("long").alias("longest_win_streak"),
                          F.coalesce("l", F.lit(0)).cast("long").alias("longest_loss_streak"))


def team_win_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest winning and losing runs of each team within each season."""
    return win_streaks(team_games(details_df(spark, source_dir), games_df(spark, source_dir)))


TEAM_WIN_STREAKS_SQL = _with(TEAM_GAMES_SQL_TEMPLATE.format(visitor=TG_VISITOR) + """,
k AS (SELECT * FROM tg WHERE home_team_id IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY game_date NULLS LAST, game_id) AS pos,
             row_number() OVER (PARTITION BY team_id, season, team_wins ORDER BY game_date NULLS LAST, game_id)
               AS same
      FROM k),
r AS (SELECT team_id, season, team_wins, count(*) AS len FROM p GROUP BY team_id, season, team_wins, pos - same)""",
    """SELECT team_id, season, CAST(sum(len) AS BIGINT) AS games,
       CAST(coalesce(max(len) FILTER (WHERE team_wins = 1), 0) AS BIGINT) AS longest_win_streak,
       CAST(coalesce(max(len) FILTER (WHERE team_wins = 0), 0) AS BIGINT) AS longest_loss_streak
FROM r GROUP BY team_id, season""")

# ------------------------------------------------------------ player sequences

def scored_rows(details: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct box-score rows with points, and the current game date."""
    g = current_games(games).select("game_id", F.col("game_date_est").alias("game_date"))
    rows = distinct_details(details).where(F.col("pts").isNotNull())
    return rows.select("player_id", "player_name", "game_id", "team_id", "pts").join(g, ["game_id"], "left")


def player_order() -> list[Column]:
    return [F.col("game_date").asc_nulls_last(), F.col("game_id").asc(), F.col("team_id").asc(),
            F.col("player_name").asc(), F.col("pts").asc()]


def scoring_islands(rows: DataFrame, threshold: int = SCORING_THRESHOLD) -> DataFrame:
    """Hits (pts above ``threshold``) and islands: the running count of misses
    per player, so each island opens with a miss (island 0 excepted)."""
    hit = F.when(F.col("pts") > threshold, 1).otherwise(0)
    flagged = rows.withColumn("hit", hit.cast("int"))
    tot = running_totals(flagged, ["player_id"], player_order(), month_chunk(F.col("game_date")),
                         {"island": 1 - F.col("hit")})
    return tot.select("player_id", "game_id", "team_id", "game_date", "pts", "hit", "island")


def player_scoring_islands(spark: SparkSession, source_dir: str, threshold: int = SCORING_THRESHOLD) -> DataFrame:
    """Each player's games with points, a hit flag (above the threshold) and the island number (misses so
    far)."""
    return scoring_islands(scored_rows(details_df(spark, source_dir), games_df(spark, source_dir)), threshold)


SCORED_SQL = """,
s AS (SELECT d.*, cg.game_date_est AS game_date FROM (SELECT DISTINCT * FROM game_details WHERE pts IS NOT NULL) d
      LEFT JOIN cg ON cg.game_id = d.game_id),
isl AS (SELECT player_id, game_id, team_id, game_date, pts, CAST(CASE WHEN pts > 10 THEN 1 ELSE 0 END AS INTEGER) AS hit,
               CAST(sum(CASE WHEN pts > 10 THEN 0 ELSE 1 END) OVER (PARTITION BY player_id
                    ORDER BY game_date NULLS LAST, game_id, team_id, player_name, pts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS island
        FROM s)"""
PLAYER_SCORING_ISLANDS_SQL = _with(SCORED_SQL, "SELECT * FROM isl")


def longest_streaks(islands: DataFrame, count_breaker: bool = False) -> DataFrame:
    lengths = island_lengths(islands, ["player_id"], "island", "hit", count_breaker)
    return longest_per_key(lengths, ["player_id"], "streak_length", "island", ["island", "streak_length"])


def longest_scoring_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player, the longest run of consecutive games above 10 points and the island that holds it."""
    return longest_streaks(player_scoring_islands(spark, source_dir))


def longest_scoring_streaks_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player, the longest island counting the miss that opens it."""
    return longest_streaks(player_scoring_islands(spark, source_dir), count_breaker=True)


LONGEST_SQL_TEMPLATE = """,
len AS (SELECT player_id, island, CAST({length} AS BIGINT) AS streak_length FROM isl GROUP BY player_id, island)
SELECT player_id, island, streak_length FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY streak_length DESC, island) AS rn FROM len)
WHERE rn = 1"""
LONGEST_SCORING_STREAKS_SQL = _with(SCORED_SQL + LONGEST_SQL_TEMPLATE.format(length="sum(hit)"), "")
LONGEST_SCORING_STREAKS_AS_WRITTEN_SQL = _with(SCORED_SQL + LONGEST_SQL_TEMPLATE.format(length="count(*)"), "")


def named_streak(details: DataFrame, games: DataFrame, name: str = NAMED_PLAYER,
                 threshold: int = SCORING_THRESHOLD) -> DataFrame:
    """Longest run of games above ``threshold`` for one exact player name,
    taken as one sequence whatever the player id."""
    rows = scored_rows(details.where(F.col("player_name") == name), games)
    hit = F.when(F.col("pts") > threshold, 1).otherwise(0).cast("int")
    rows = rows.withColumn("hit", hit)
    order = [F.col("game_date").asc_nulls_last(), F.col("game_id").asc(), F.col("team_id").asc(),
             F.col("player_id").asc(), F.col("pts").asc()]
    tot = running_totals(rows, ["player_name"], order, month_chunk(F.col("game_date")),
                         {"island": 1 - F.col("hit")})
    lengths = island_lengths(tot, ["player_name"], "island", "hit")
    best = longest_per_key(lengths, ["player_name"], "streak_length", "island", ["island", "streak_length"])
    return best.select(F.col("island").alias("winning_streak"), F.col("streak_length").alias("best_win_streak"))


def named_player_longest_streak(spark: SparkSession, source_dir: str, name: str = NAMED_PLAYER) -> DataFrame:
    """Longest run of games above 10 points for one exact player name, taken as one sequence."""
    return named_streak(details_df(spark, source_dir), games_df(spark, source_dir), name)


NAMED_PLAYER_LONGEST_STREAK_SQL = _with(""",
s AS (SELECT d.*, cg.game_date_est AS game_date
      FROM (SELECT DISTINCT * FROM game_details WHERE pts IS NOT NULL AND player_name = 'Dario Velkan') d
      LEFT JOIN cg ON cg.game_id = d.game_id),
i AS (SELECT CASE WHEN pts > 10 THEN 1 ELSE 0 END AS hit,
             sum(CASE WHEN pts > 10 THEN 0 ELSE 1 END) OVER (ORDER BY game_date NULLS LAST, game_id, team_id,
                 player_id, pts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM s)""", """
SELECT CAST(island AS BIGINT) AS winning_streak, CAST(sum(hit) AS BIGINT) AS best_win_streak
FROM i GROUP BY island ORDER BY best_win_streak DESC, island LIMIT 1""")


def rolling_points(rows: DataFrame, n: int = ROLLING_POINTS_GAMES) -> DataFrame:
    """Each player's mean points over the current and ``n - 1`` previous games."""
    tot = running_totals(rows, ["player_id"], player_order(), month_chunk(F.col("game_date")),
                         {"_cum": F.col("pts")})
    out = rolling_from_totals(tot, ["player_id"], "_cum", n, "_sum")
    games = F.least(F.col("pos"), F.lit(n))
    return out.select("player_id", "game_id", "team_id", "game_date", "pts", games.cast("int").alias("games_in_window"),
                      (F.col("_sum") / games).cast("double").alias("avg_pts"))


def player_rolling_points(spark: SparkSession, source_dir: str, n: int = ROLLING_POINTS_GAMES) -> DataFrame:
    """Each player's mean points over the current and previous games (10 by default), at every game."""
    return rolling_points(scored_rows(details_df(spark, source_dir), games_df(spark, source_dir)), n)


PLAYER_ROLLING_POINTS_SQL = _with(SCORED_SQL, """
SELECT player_id, game_id, team_id, game_date, pts,
       CAST(count(*) OVER w AS INTEGER) AS games_in_window, avg(CAST(pts AS DOUBLE)) OVER w AS avg_pts
FROM s WINDOW w AS (PARTITION BY player_id ORDER BY game_date NULLS LAST, game_id, team_id, player_name, pts
                    ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)""")

# ------------------------------------------------------------ season reports

def decided_games(games: DataFrame) -> DataFrame:
    return current_games(games).where(F.col("home_team_wins").isNotNull())


def team_sides(games: DataFrame) -> DataFrame:
    """Each decided game as two rows, one per side: team, opponent, points for
    and against, whether it won and whether it was at home."""
    g = decided_games(games)
    home = g.select("game_id", "season", F.col("home_team_id").alias("team_id"),
                    F.col("visitor_team_id").alias("opponent_id"), F.lit(True).alias("at_home"),
                    (F.col("home_team_wins") == 1).alias("won"),
                    F.col("pts_home").alias("pts_for"), F.col("pts_away").alias("pts_against"))
    away = g.select("game_id", "season", F.col("visitor_team_id").alias("team_id"),
                    F.col("home_team_id").alias("opponent_id"), F.lit(False).alias("at_home"),
                    (F.col("home_team_wins") == 0).alias("won"),
                    F.col("pts_away").alias("pts_for"), F.col("pts_home").alias("pts_against"))
    return home.unionByName(away)


def standings(games: DataFrame) -> DataFrame:
    sides = team_sides(games)
    out = sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("won"), 1)).alias("wins"),
        F.count(F.when(~F.col("won"), 1)).alias("losses"),
        F.count(F.when(F.col("won") & F.col("at_home"), 1)).alias("home_wins"),
        F.sum(F.col("pts_for").cast("long")).alias("pts_for"),
        F.sum(F.col("pts_against").cast("long")).alias("pts_against"))
    return out.withColumn("win_pct", (F.col("wins") / F.col("games")).cast("double"))


def team_season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings: games, wins, losses, home wins, points for and against, and win rate per team."""
    return standings(games_df(spark, source_dir))


SIDES_SQL = """,
dg AS (SELECT * FROM cg WHERE home_team_wins IS NOT NULL),
sides AS (
  SELECT game_id, season, home_team_id AS team_id, visitor_team_id AS opponent_id, true AS at_home,
         home_team_wins = 1 AS won, pts_home AS pts_for, pts_away AS pts_against FROM dg
  UNION ALL
  SELECT game_id, season, visitor_team_id, home_team_id, false, home_team_wins = 0, pts_away, pts_home FROM dg)"""
TEAM_SEASON_STANDINGS_SQL = _with(SIDES_SQL, """
SELECT season, team_id, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS losses, count(*) FILTER (WHERE won AND at_home) AS home_wins,
       CAST(sum(pts_for) AS BIGINT) AS pts_for, CAST(sum(pts_against) AS BIGINT) AS pts_against,
       count(*) FILTER (WHERE won) / count(*) AS win_pct
FROM sides GROUP BY season, team_id""")


def home_away(games: DataFrame, teams: DataFrame) -> DataFrame:
    sides = team_sides(games)
    out = sides.groupBy("team_id").agg(
        F.count(F.when(F.col("at_home"), 1)).alias("home_games"),
        F.count(F.when(F.col("at_home") & F.col("won"), 1)).alias("home_wins"),
        F.count(F.when(~F.col("at_home"), 1)).alias("away_games"),
        F.count(F.when(~F.col("at_home") & F.col("won"), 1)).alias("away_wins"))
    names = teams.select("team_id", "nickname")
    out = out.join(names, ["team_id"], "left")
    pct = lambda w, g: F.when(F.col(g) > 0, F.col(w) / F.col(g)).cast("double")
    return out.select("team_id", "nickname", "home_games", "home_wins", "away_games", "away_wins",
                      pct("home_wins", "home_games").alias("home_pct"),
                      pct("away_wins", "away_games").alias("away_pct"))


def home_away_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's home and away games, wins and win rates over all decided games."""
    return home_away(games_df(spark, source_dir), read_table(spark, source_dir, "teams"))


HOME_AWAY_SPLITS_SQL = _with(SIDES_SQL, """
SELECT s.team_id, any_value(t.nickname) AS nickname,
       count(*) FILTER (WHERE at_home) AS home_games, count(*) FILTER (WHERE at_home AND won) AS home_wins,
       count(*) FILTER (WHERE NOT at_home) AS away_games, count(*) FILTER (WHERE NOT at_home AND won) AS away_wins,
       CASE WHEN count(*) FILTER (WHERE at_home) > 0
            THEN count(*) FILTER (WHERE at_home AND won) / count(*) FILTER (WHERE at_home) END AS home_pct,
       CASE WHEN count(*) FILTER (WHERE NOT at_home) > 0
            THEN count(*) FILTER (WHERE NOT at_home AND won) / count(*) FILTER (WHERE NOT at_home) END AS away_pct
FROM sides s LEFT JOIN teams t ON t.team_id = s.team_id GROUP BY s.team_id""")


def head_to_head(games: DataFrame) -> DataFrame:
    g = decided_games(games)
    a = F.least("home_team_id", "visitor_team_id")
    b = F.greatest("home_team_id", "visitor_team_id")
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    rows = g.select(a.alias("team_a"), b.alias("team_b"), winner.alias("_w"), F.col("home_team_id").alias("_h"))
    return rows.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("_w") == F.col("team_a"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("_w") == F.col("team_b"), 1)).alias("team_b_wins"),
        F.count(F.when(F.col("_h") == F.col("team_a"), 1)).alias("team_a_home_games"))


def head_to_head_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win-loss record of every pair of teams that met, from the current decided games."""
    return head_to_head(games_df(spark, source_dir))


HEAD_TO_HEAD_RECORDS_SQL = _with(""",
r AS (SELECT least(home_team_id, visitor_team_id) AS team_a, greatest(home_team_id, visitor_team_id) AS team_b,
             CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS w, home_team_id AS h
      FROM cg WHERE home_team_wins IS NOT NULL)""", """
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE w = team_a) AS team_a_wins,
       count(*) FILTER (WHERE w = team_b) AS team_b_wins, count(*) FILTER (WHERE h = team_a) AS team_a_home_games
FROM r GROUP BY team_a, team_b""")


def season_stats(details: DataFrame, games: DataFrame) -> DataFrame:
    g = current_games(games).select("game_id", "season")
    rows = distinct_details(details).join(g, ["game_id"], "left")
    return rows.groupBy("player_id", "season").agg(
        F.max("player_name").alias("player_name"), F.countDistinct("game_id").alias("games"),
        F.count("pts").alias("played"), F.sum(F.col("pts").cast("long")).alias("pts"),
        F.sum(F.col("reb").cast("long")).alias("reb"), F.sum(F.col("ast").cast("long")).alias("ast"),
        F.avg(F.col("pts").cast("double")).alias("avg_pts"))


def player_season_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player and season: games, games played, points, rebounds, assists and scoring average."""
    return season_stats(details_df(spark, source_dir), games_df(spark, source_dir))


STATS_SQL = """,
st AS (SELECT d.player_id, cg.season, max(d.player_name) AS player_name, count(DISTINCT d.game_id) AS games,
              count(d.pts) AS played, CAST(sum(d.pts) AS BIGINT) AS pts, CAST(sum(d.reb) AS BIGINT) AS reb,
              CAST(sum(d.ast) AS BIGINT) AS ast, avg(CAST(d.pts AS DOUBLE)) AS avg_pts
       FROM (SELECT DISTINCT * FROM game_details) d LEFT JOIN cg ON cg.game_id = d.game_id
       GROUP BY d.player_id, cg.season)"""
PLAYER_SEASON_STATS_SQL = _with(STATS_SQL, "SELECT * FROM st")


def top_scorers(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring players of each season, ties kept (rank is
    1 + players with strictly more points)."""
    rows = stats.where(F.col("season").isNotNull() & F.col("pts").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("pts").desc())
    ranked = rows.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("season", "rank", "player_id", "player_name", "pts")


def season_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-scoring players of every season, ties at the boundary kept."""
    return top_scorers(player_season_stats(spark, source_dir))


SEASON_TOP_SCORERS_SQL = _with(STATS_SQL, """
SELECT season, rank, player_id, player_name, pts FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY pts DESC) AS INTEGER) AS rank
  FROM st WHERE season IS NOT NULL AND pts IS NOT NULL) WHERE rank <= 10""")


def season_rollup(team_rows: DataFrame) -> DataFrame:
    """Games and wins per (season, team), per season and overall; ``level`` is
    the grouping id over (season, team_id): 0, 1 and 3."""
    rows = team_rows.where(F.col("_game_known"))
    out = rows.rollup("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("team_wins").cast("long").alias("wins"),
        F.grouping_id().cast("int").alias("level"))
    return out.select("season", "team_id", "games", "wins", "level")


def team_season_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and wins per team and season, per season and overall in one result, told apart by ``level``."""
    return season_rollup(team_games(details_df(spark, source_dir), games_df(spark, source_dir)))


TEAM_SEASON_ROLLUP_SQL = _with(TEAM_GAMES_SQL_TEMPLATE.format(visitor=TG_VISITOR), """
SELECT season, team_id, count(*) AS games, CAST(sum(team_wins) AS BIGINT) AS wins,
       CAST(GROUPING(season, team_id) AS INTEGER) AS level
FROM tg WHERE home_team_id IS NOT NULL GROUP BY ROLLUP (season, team_id)""")


def reconcile(details: DataFrame, games: DataFrame) -> DataFrame:
    """Per game, the final score against the sum of its players' points."""
    g = current_games(games).select("game_id", "home_team_id", "visitor_team_id", "pts_home", "pts_away")
    rows = distinct_details(details).join(g, ["game_id"], "inner")
    side = F.col("team_id")
    out = rows.groupBy("game_id", "pts_home", "pts_away").agg(
        F.sum(F.when(side == F.col("home_team_id"), F.col("pts").cast("long"))).alias("home_box"),
        F.sum(F.when(side == F.col("visitor_team_id"), F.col("pts").cast("long"))).alias("away_box"),
        F.count(F.when((side != F.col("home_team_id")) & (side != F.col("visitor_team_id")), 1))
         .alias("other_team_rows"))
    matches = F.coalesce((F.col("home_box") == F.col("pts_home")) & (F.col("away_box") == F.col("pts_away")),
                         F.lit(False))
    return out.select("game_id", "pts_home", "home_box", "pts_away", "away_box", "other_team_rows",
                      matches.alias("matches"))


def box_score_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game with box scores: final points of each side against the sum of its players' points, and rows
    of other teams."""
    return reconcile(details_df(spark, source_dir), games_df(spark, source_dir))


BOX_SCORE_RECONCILIATION_SQL = _with("", """
SELECT d.game_id, any_value(cg.pts_home) AS pts_home,
       CAST(sum(d.pts) FILTER (WHERE d.team_id = cg.home_team_id) AS BIGINT) AS home_box,
       any_value(cg.pts_away) AS pts_away,
       CAST(sum(d.pts) FILTER (WHERE d.team_id = cg.visitor_team_id) AS BIGINT) AS away_box,
       count(*) FILTER (WHERE d.team_id <> cg.home_team_id AND d.team_id <> cg.visitor_team_id) AS other_team_rows,
       coalesce(CAST(sum(d.pts) FILTER (WHERE d.team_id = cg.home_team_id) AS BIGINT) = any_value(cg.pts_home)
                AND CAST(sum(d.pts) FILTER (WHERE d.team_id = cg.visitor_team_id) AS BIGINT) = any_value(cg.pts_away),
                false) AS matches
FROM (SELECT DISTINCT * FROM game_details) d JOIN cg ON cg.game_id = d.game_id GROUP BY d.game_id""")


def name_variants(details: DataFrame) -> DataFrame:
    """Player ids sent with several name spellings, and whether they agree
    after Unicode NFC normalization and white-space cleanup.

    Only the distinct (player_id, name) pairs reach the normalizer, and
    the normalization itself is an Arrow-batched pandas UDF.
    """
    pairs = details.select("player_id", "player_name").distinct()
    pairs = pairs.withColumn("_norm", normalize_spacing(unicode_nfc(F.col("player_name"))))
    out = pairs.groupBy("player_id").agg(
        F.sort_array(F.collect_list("player_name")).alias("names"),
        F.countDistinct("_norm").alias("normalized_names"))
    out = out.withColumn("n_names", F.size("names").cast("long")).where(F.col("n_names") >= 2)
    return out.select("player_id", "names", "n_names", "normalized_names",
                      (F.col("normalized_names") == 1).alias("same_person_spelling"))


def player_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player ids sent with several name spellings, and whether they agree after Unicode and white-space
    normalization."""
    return name_variants(details_df(spark, source_dir))


PLAYER_NAME_VARIANTS_SQL = """
WITH p AS (SELECT DISTINCT player_id, player_name FROM game_details)
SELECT player_id, list_sort(list(player_name)) AS names, count(*) AS n_names,
       count(DISTINCT regexp_replace(trim(nfc_normalize(player_name), ' \t\n\r'), '\\s+', ' ', 'g')) AS normalized_names,
       count(DISTINCT regexp_replace(trim(nfc_normalize(player_name), ' \t\n\r'), '\\s+', ' ', 'g')) = 1
         AS same_person_spelling
FROM p GROUP BY player_id HAVING count(*) >= 2
"""


def distinct_players(details: DataFrame, games: DataFrame) -> DataFrame:
    g = current_games(games).select("game_id", "season")
    rows = details.join(g, ["game_id"], "inner")
    return rows.groupBy("team_id", "season").agg(
        approx_distinct("player_id").alias("approx_players"))


def team_distinct_players_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct players per team and season (a HyperLogLog sketch, well within 5%, also for few players)."""
    return distinct_players(details_df(spark, source_dir), games_df(spark, source_dir))


def points_quantiles(details: DataFrame, games: DataFrame, accuracy: int = 10_000) -> DataFrame:
    g = current_games(games).select("game_id", "season")
    rows = distinct_details(details).where(F.col("pts").isNotNull()).join(g, ["game_id"], "inner")
    q = F.percentile_approx("pts", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("season", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in
                                        enumerate(["p50", "p90", "p99"])])


def season_points_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per player-game per season, with the exact
    count."""
    return points_quantiles(details_df(spark, source_dir), games_df(spark, source_dir))


def domain_report(games: DataFrame, details: DataFrame, players: DataFrame, credits: DataFrame) -> DataFrame:
    """Values outside their allowed domain in the raw tables (NULL never violates)."""
    minutes = r"\A[0-9]{1,2}:[0-5][0-9]\z"
    checks = [
        domain_violations(games, "games", "game_status_text",
                          ~F.col("game_status_text").isin("Final", "Final/OT", "PPD")),
        domain_violations(games, "games", "home_team_wins", ~F.col("home_team_wins").isin(0, 1)),
        domain_violations(details, "game_details", "start_position", ~F.col("start_position").isin("F", "C", "G")),
        domain_violations(details, "game_details", "min", ~F.col("min").rlike(minutes)),
        domain_violations(details, "game_details", "pts", F.col("pts") < 0),
        domain_violations(players, "players", "current_season", ~F.col("current_season").between(1996, 2022)),
        domain_violations(credits, "actor_films", "rating", ~F.col("rating").between(0, 10)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def input_domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of values outside their allowed domain in the raw game, box-score, panel and credit tables."""
    return domain_report(games_df(spark, source_dir), details_df(spark, source_dir),
                         read_table(spark, source_dir, "players"), read_table(spark, source_dir, "actor_films"))


INPUT_DOMAIN_VIOLATIONS_SQL = """
SELECT 'games' AS table_name, 'game_status_text' AS column_name, game_status_text AS value, count(*) AS rows
FROM games WHERE game_status_text NOT IN ('Final', 'Final/OT', 'PPD') GROUP BY ALL
UNION ALL SELECT 'games', 'home_team_wins', CAST(home_team_wins AS VARCHAR), count(*)
FROM games WHERE home_team_wins NOT IN (0, 1) GROUP BY ALL
UNION ALL SELECT 'game_details', 'start_position', start_position, count(*)
FROM game_details WHERE start_position NOT IN ('F', 'C', 'G') GROUP BY ALL
UNION ALL SELECT 'game_details', 'min', min, count(*)
FROM game_details WHERE NOT regexp_full_match(min, '[0-9]{1,2}:[0-5][0-9]') GROUP BY ALL
UNION ALL SELECT 'game_details', 'pts', CAST(pts AS VARCHAR), count(*) FROM game_details WHERE pts < 0 GROUP BY ALL
UNION ALL SELECT 'players', 'current_season', CAST(current_season AS VARCHAR), count(*)
FROM players WHERE current_season NOT BETWEEN 1996 AND 2022 GROUP BY ALL
UNION ALL SELECT 'actor_films', 'rating', CAST(rating AS VARCHAR), count(*)
FROM actor_films WHERE rating NOT BETWEEN 0 AND 10 GROUP BY ALL
"""


# ------------------------------------------------------------ team record history

TEAM_RECORD = ScdSpec(keys=("team_id",), tracked=("record",), label=None,
                      start="start_season", end="end_season", snapshot="current_season")


def record_history(games: DataFrame) -> DataFrame:
    """Type 2 history of each team's season record class: 'winning' (won more
    than half its decided games), 'even' or 'losing'.  Seasons without games
    are bridged; a version is a run of seasons with the same class."""
    st = standings(games)
    cls = (F.when(F.col("wins") * 2 > F.col("games"), "winning")
            .when(F.col("wins") * 2 == F.col("games"), "even").otherwise("losing"))
    seg = st.select("team_id", cls.alias("record"), F.col("season").alias("start_season"),
                    F.col("season").alias("end_season"))
    last = st.agg(F.max("season")).first()[0]
    return collapse_runs(seg, TEAM_RECORD, last if last is not None else 0).select(
        "team_id", "record", "start_season", "end_season", "current_season")


def team_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of each team's season record class (winning, even, losing)."""
    return record_history(games_df(spark, source_dir))


TEAM_RECORD_HISTORY_SQL = _with(SIDES_SQL + """,
st AS (SELECT season, team_id, CASE WHEN 2 * count(*) FILTER (WHERE won) > count(*) THEN 'winning'
                                   WHEN 2 * count(*) FILTER (WHERE won) = count(*) THEN 'even' ELSE 'losing' END AS record
       FROM sides GROUP BY season, team_id),
f AS (SELECT *, CASE WHEN lag(season) OVER w IS NULL OR record IS DISTINCT FROM lag(record) OVER w THEN 1 ELSE 0 END AS ch
      FROM st WINDOW w AS (PARTITION BY team_id ORDER BY season)),
r AS (SELECT *, sum(ch) OVER (PARTITION BY team_id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS run FROM f)""", """
SELECT team_id, record, CAST(min(season) AS INTEGER) AS start_season, CAST(max(season) AS INTEGER) AS end_season,
       CAST((SELECT max(season) FROM st) AS INTEGER) AS current_season
FROM r GROUP BY team_id, run, record""")
