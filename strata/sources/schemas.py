"""Declared schemas of the raw inputs and of the tables the jobs store.

Raw tables are always read with these schemas, never inferred, so a feed
that changes a type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

FILM = T.StructType([
    T.StructField("film", T.StringType()),
    T.StructField("film_id", T.StringType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
])
FILMS = T.ArrayType(FILM)

ACTOR_FILMS = T.StructType([
    T.StructField("actor", T.StringType()),
    T.StructField("actorid", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("filmid", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PLAYERS = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("height", T.StringType()),
    T.StructField("college", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("draft_year", T.StringType()),
    T.StructField("current_season", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
])

GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date_est", T.DateType()),
    T.StructField("game_status_text", T.StringType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("visitor_team_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("pts_home", T.IntegerType()),
    T.StructField("pts_away", T.IntegerType()),
    T.StructField("home_team_wins", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

GAME_DETAILS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("team_abbreviation", T.StringType()),
    T.StructField("team_city", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("start_position", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("min", T.StringType()),
    T.StructField("pts", T.IntegerType()),
    T.StructField("reb", T.IntegerType()),
    T.StructField("ast", T.IntegerType()),
    T.StructField("plus_minus", T.IntegerType()),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("arena", T.StringType()),
    T.StructField("year_founded", T.IntegerType()),
])

RAW = {
    "actor_films": ACTOR_FILMS,
    "players": PLAYERS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "teams": TEAMS,
}

ACTORS = T.StructType([
    T.StructField("actor", T.StringType()),
    T.StructField("actorid", T.StringType()),
    T.StructField("films", FILMS),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("current_year", T.IntegerType()),
])

ACTORS_HISTORY = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("end_year", T.IntegerType()),
    T.StructField("current_year", T.IntegerType()),
])

PLAYER_TRACKING = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("first_active_year", T.IntegerType()),
    T.StructField("last_active_year", T.IntegerType()),
    T.StructField("yearly_active_state", T.StringType()),
    T.StructField("years_active", T.ArrayType(T.IntegerType())),
    T.StructField("year", T.IntegerType()),
])


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
