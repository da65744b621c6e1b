"""Points per player and season from two streams, box scores and game deliveries,
that arrive in any order.

Both streams are merged by game.  Box-score rows wait in the state until their game
is known.  A game's contribution to its players' seasons is then kept, and when the
game changes, or more of its rows arrive, the old contribution is taken out of the
totals and the new one added.  So each run costs as much as the games it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key
from strata.plans.games import current_order
from strata.sources.keyed import KeyedTable, same_key
from strata.sources.schemas import GAME_DETAILS, GAMES
from strata.streaming.jobs import FILES_PER_BATCH, file_stream
from strata.streaming.restate import Restater, run_batches

EVENTS = T.StructType([T.StructField("game_id", T.LongType()), T.StructField("details", GAME_DETAILS),
                       T.StructField("game", GAMES)])
TOTALS = T.StructType([T.StructField("player_id", T.LongType()), T.StructField("season", T.IntegerType()),
                       *(T.StructField(c, T.LongType()) for c in ("games", "scored", "pts"))])
CREDITS = T.StructType([T.StructField("game_id", T.LongType()), *TOTALS.fields])
SEASON = ["player_id", "season"]


def as_events(rows: DataFrame, column: str) -> DataFrame:
    """Rows of one stream in the columns that both share."""
    other = next(f for f in EVENTS if f.name not in ("game_id", column))
    return rows.select("game_id", F.struct(*[f.name for f in EVENTS[column].dataType]).alias(column),
                       F.lit(None).cast(other.dataType).alias(other.name)).select(*EVENTS.fieldNames())


def waiting_rows(events: DataFrame) -> DataFrame:
    """The distinct box-score rows and the current row of every game."""
    games = events.where("game is not null").select("game.*")
    return (events.where("details is not null").repartition("game_id").dropDuplicates()
            .unionByName(as_events(latest_per_key(games, ["game_id"], current_order()), "game")))


def game_credits(events: DataFrame) -> DataFrame:
    """What each known game adds to its players' seasons."""
    season = events.where("game is not null").select("game_id", "game.season")
    return (events.where("details is not null").select("game_id", "details.player_id", "details.pts").join(season, "game_id")
            .groupBy("game_id", *SEASON).agg(F.lit(1).cast("long").alias("games"), F.count("pts").alias("scored"),
                                             F.coalesce(F.sum(F.col("pts").cast("long")), F.lit(0)).alias("pts")))


class SeasonTotals(Restater):
    """Merges batches by game, then corrects the totals of the players' seasons they touch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["game_id"], waiting_rows, game_credits, EVENTS, CREDITS)
        self.seasons = KeyedTable(spark, f"{root}/totals", SEASON, TOTALS)

    @property
    def totals(self) -> KeyedTable:
        """The stored totals, after all games touched since they were last read are counted."""
        self.count()  # what a stopped run left
        self.output
        self.count()
        return self.seasons

    def count(self) -> None:
        """Correct the totals by the last change of the games' credits, unless they have it."""
        number = self.results.next_number() - 1
        if number < self.seasons.next_number():
            return
        sums = ["games", "scored", "pts"]
        new = self.results.change(number).select("game_id", *SEASON, *sums)
        change = new
        if self.results.runs(before=number):
            old = self.results.read(before=number).join(new.select("game_id").distinct(), "game_id", "left_semi")
            change = new.unionByName(old.select("game_id", *SEASON, *[(-F.col(c)).alias(c) for c in sums]))
        total = [F.sum(c).alias(c) for c in sums]
        change = change.groupBy(*SEASON).agg(*total)
        if self.seasons.runs(before=number):
            before = self.seasons.read(before=number)
            known = before.join(change, same_key(before, change, SEASON), "left_semi")
            change = change.unionByName(known).groupBy(*SEASON).agg(*total)
        self.seasons.write(change, number)


def season_points_stream(spark: SparkSession, details: str, games: str, work: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Games and points per player and season, from folders that box scores and games are appended to.

    Points are NULL if no row has any.  Box scores of games that never arrive are in no row.
    """
    both = (as_events(file_stream(spark, details, GAME_DETAILS, files_per_batch), "details")
            .unionByName(as_events(file_stream(spark, games, GAMES, files_per_batch), "game")))
    merge = SeasonTotals(spark, work)
    run_batches(both, work, merge, "season_points")
    return merge.totals.read().where("games > 0").select(*SEASON, "games", F.when(F.col("scored") > 0, F.col("pts")).alias("pts"))
