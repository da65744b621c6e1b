"""Jobs that keep stored tables right when facts arrive late: the repair of the
actors tables, the merge of new game deliveries, and the rebuild of all tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import differs
from strata.operators.scd import ACTOR_HISTORY
from strata.plans import films, games, players
from strata.session import store_root
from strata.sources import store
from strata.sources.keyed import KeyedTable
from strata.sources.release import Publication, publish
from strata.sources.schemas import ACTORS, ACTORS_HISTORY, GAMES

# ------------------------------------------------------------ late credits

VALUES = ["quality_class", "is_active"]


def digests(actors: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Actor-years with their values as the struct ``name``.  A count and a digest stand for
    the films, so that histories can be compared without moving them."""
    films = F.when(F.col("films").isNotNull(), F.size("films")).alias("films")
    return actors.select(*keys, F.struct(films, F.md5(F.to_json("films").cast("binary")).alias("digest"), *VALUES).alias(name))


def repair_late_credits(spark: SparkSession, facts: DataFrame, cutoff: dt.datetime, actors: str,
                        history: str) -> DataFrame:
    """Bring the credits delivered from ``cutoff`` on into the stored ``actors`` and
    ``history`` tables, which hold the years up to the one before it.

    Only actors with such a credit are computed again, and only years from their first
    one on are written.  All other rows are kept as stored.  Returns one row for each
    actor-year that is new or has changed, with its values before and after.  After a
    stop the repair can be run again, unless a year is missing; then build the tables anew.
    """
    last = cutoff.year - 1
    facts = facts.where(F.col("year").between(films.FIRST_YEAR, last))
    late = facts.where(F.col("ingested_at") >= F.lit(cutoff))
    touched = store.materialize(late.groupBy("actorid").agg(F.min("year").alias("first_year")))
    first = touched.agg(F.min("first_year")).first()[0]
    known = facts.join(touched, "actorid", "left_semi")
    after = store.materialize(films.snapshots(known, films.FIRST_YEAR, last).join(touched, "actorid")
                              .where(F.col("current_year") >= F.col("first_year")).select(*films.SNAPSHOT_COLUMNS))
    years = range(last + 1 if first is None else first, last + 1)
    stored = store.read_periods(spark, actors, "current_year", ACTORS, years)
    keys = ["actorid", "current_year"]
    before = digests(stored, keys, "before").join(touched, "actorid", "left_semi")
    both = digests(after, keys, "after").join(before, keys, "left")
    values = ["films", "digest", *VALUES]
    changed = F.col("before").isNull() | differs([F.col(f"after.{c}") for c in values], [F.col(f"before.{c}") for c in values])
    report = store.materialize(both.where(changed).select(
        *keys, *[F.col(f"{side}.films").alias(f"films_{side}") for side in ("before", "after")],
        *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in VALUES for side in ("before", "after")]))
    if first is not None:
        replaced = (stored["actorid"] == touched["actorid"]) & (stored["current_year"] >= touched["first_year"])
        kept = stored.join(touched, replaced, "left_anti")  # few short rows, so the stored ones needn't move
        store.write_periods(kept.unionByName(after), actors, "current_year", years)
        others = store.read_period(spark, history, "current_year", last, ACTORS_HISTORY).join(touched, "actorid", "left_anti")
        store.write_periods(others.unionByName(films.history_as_of(known, last)), history, "current_year", [last])
    return report


def actor_late_credits_repair(spark: SparkSession, source_dir: str,
                              cutoff: dt.datetime = films.AS_INGESTED_CUTOFF) -> DataFrame:
    """Store the actors and history tables as known at ``cutoff``, bring the later credits into them, and
    return every actor-year that changed."""
    root, last = f"{store_root(spark, source_dir)}/as_known", cutoff.year - 1
    facts = films.credits(spark, source_dir)
    known = films.actor_cumulative_as_ingested(spark, source_dir, cutoff)
    store.write_periods(known, f"{root}/actors", "current_year", range(films.FIRST_YEAR, last + 1))
    versions = films.history_as_of(facts.where(F.col("ingested_at") < F.lit(cutoff)), last)
    store.write_periods(versions, f"{root}/actors_history_scd", "current_year", [last])
    return repair_late_credits(spark, facts, cutoff, f"{root}/actors", f"{root}/actors_history_scd")


ACTOR_LATE_CREDITS_REPAIR_SQL = f"""
WITH b AS ({films.ACTOR_CUMULATIVE_AS_INGESTED_SQL}),
a AS ({films.CUMULATIVE_SQL_TEMPLATE.format(start=films.FIRST_YEAR, end=films.AS_INGESTED_CUTOFF.year - 1, extra="")})
SELECT a.actorid, a.current_year, CAST(len(b.films) AS INTEGER) AS films_before, CAST(len(a.films) AS INTEGER) AS films_after,
       b.quality_class AS quality_class_before, a.quality_class AS quality_class_after,
       b.is_active AS is_active_before, a.is_active AS is_active_after
FROM a LEFT JOIN b ON b.actorid = a.actorid AND b.current_year = a.current_year
WHERE b.actorid IS NULL OR a.films IS DISTINCT FROM b.films OR a.quality_class IS DISTINCT FROM b.quality_class
   OR a.is_active IS DISTINCT FROM b.is_active
"""

# ------------------------------------------------------------ game deliveries

RECORD = ["games", "wins", "losses", "home_wins", "pts_for", "pts_against"]
#: Points count as unknown only while no game of the season has any, so those games are counted too.
COUNTED = [*RECORD, "games_with_pts_for", "games_with_pts_against"]
STANDINGS = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("team_id", T.LongType()),
                          *(T.StructField(c, T.LongType()) for c in COUNTED)])
REPORTED = ["games", "wins", "pts_for", "pts_against"]


class GamesStore:
    """The stored games table and season standings, which every delivery changes in proportion to its own size."""

    def __init__(self, spark: SparkSession, root: str):
        self.games = KeyedTable(spark, f"{root}/games", ["game_id"], GAMES)
        self.records = KeyedTable(spark, f"{root}/standings", ["season", "team_id"], STANDINGS)

    def standings(self) -> DataFrame:
        """Each team's season record; see :func:`strata.plans.games.standings`."""
        rows = known_points(self.records.read()).where("games > 0").select("season", "team_id", *RECORD)
        return rows.withColumn("win_pct", F.col("wins") / F.col("games"))

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Merge delivered games and restate the records they change.

        A changed game is taken out of its teams' old records and added to the new
        ones, so only changed games are counted.  Exact repeats change nothing.
        Returns every team season whose record changed, before and after.
        """
        stored = self.games.read()
        old = store.materialize(stored.join(deliveries, "game_id", "left_semi"))
        merged = games.merge_games(old, deliveries)
        changed = store.materialize(merged.exceptAll(old))
        old = old.join(changed, "game_id", "left_semi")
        signed = (games.team_sides(changed).withColumn("sign", F.lit(1))
                  .unionByName(games.team_sides(old).withColumn("sign", F.lit(-1))))
        sign = F.col("sign")
        change = signed.groupBy("season", "team_id").agg(
            F.sum(sign), F.sum(F.when(F.col("won"), sign)), F.sum(F.when(~F.col("won"), sign)),
            F.sum(F.when(F.col("won") & F.col("at_home"), sign)), F.sum(sign * F.col("pts_for").cast("long")),
            F.sum(sign * F.col("pts_against").cast("long")), F.sum(F.when(F.col("pts_for").isNotNull(), sign)),
            F.sum(F.when(F.col("pts_against").isNotNull(), sign))).toDF("season", "team_id", *COUNTED)
        before = self.records.read()
        both = (change.select("season", "team_id", F.struct(*COUNTED).alias("change"))
                .join(before.select("season", "team_id", F.struct(*COUNTED).alias("before")), ["season", "team_id"], "left"))
        number = lambda side, c: F.coalesce(F.col(f"{side}.{c}"), F.lit(0))
        both = store.materialize(both.withColumn(
            "after", F.struct(*[(number("before", c) + number("change", c)).alias(c) for c in COUNTED])))
        self.games.write(changed)
        self.records.write(both.select("season", "team_id", "after.*"))
        sides = [known_points(both.select("season", "team_id", f"{side}.*")).where("games > 0").select(
            "season", "team_id", *[F.col(c).alias(f"{c}_{side}") for c in REPORTED]) for side in ("before", "after")]
        report = sides[0].join(sides[1], ["season", "team_id"], "full_outer")
        pairs = [[F.col(f"{c}_{side}") for c in REPORTED] for side in ("before", "after")]
        return report.where(differs(*pairs)).select("season", "team_id", *[x for pair in zip(*pairs) for x in pair])


def known_points(records: DataFrame) -> DataFrame:
    """Records with NULL for sums of points that no game has."""
    return records.withColumns({c: F.when(F.col(f"games_with_{c}") > 0, F.col(c)) for c in ("pts_for", "pts_against")})


GAMES_SINCE = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def games_delivery_run(spark: SparkSession, source_dir: str, since: dt.datetime = GAMES_SINCE) -> DataFrame:
    """Store the games table and standings from the deliveries before ``since``, merge the later ones, and
    return every team season whose record changed."""
    tables = GamesStore(spark, f"{store_root(spark, source_dir)}/games_runs/{uuid.uuid4().hex}")
    rows = games.games_df(spark, source_dir)
    tables.merge(rows.where(F.col("ingested_at") < F.lit(since)))
    return tables.merge(rows.where(F.col("ingested_at") >= F.lit(since)))


def _standings_sql(deliveries: str) -> str:
    return games.TEAM_SEASON_STANDINGS_SQL.replace("FROM games)", f"FROM {deliveries})")


GAMES_DELIVERY_RUN_SQL = f"""
WITH b AS ({_standings_sql("(SELECT * FROM games WHERE ingested_at < TIMESTAMPTZ '2022-01-01 00:00:00+00')")}),
a AS ({games.TEAM_SEASON_STANDINGS_SQL})
SELECT coalesce(a.season, b.season) AS season, coalesce(a.team_id, b.team_id) AS team_id,
       b.games AS games_before, a.games AS games_after, b.wins AS wins_before, a.wins AS wins_after,
       b.pts_for AS pts_for_before, a.pts_for AS pts_for_after,
       b.pts_against AS pts_against_before, a.pts_against AS pts_against_after
FROM a FULL JOIN b ON a.season = b.season AND a.team_id = b.team_id
WHERE a.games IS DISTINCT FROM b.games OR a.wins IS DISTINCT FROM b.wins OR a.pts_for IS DISTINCT FROM b.pts_for
   OR a.pts_against IS DISTINCT FROM b.pts_against
"""

# ------------------------------------------------------------ rebuild

def all_tables(spark: SparkSession, source_dir: str) -> dict[str, Publication]:
    """The rows, key and period of every table made from the raw inputs."""
    credits = films.credits(spark, source_dir)
    return {
        "actors": Publication(films.snapshots(credits).select(*films.SNAPSHOT_COLUMNS), ["actorid", "current_year"],
                              "current_year"),
        "actors_history_scd": Publication(films.history_as_of(credits, films.LAST_YEAR),
                                          [*ACTOR_HISTORY.keys, "start_year", "current_year"], "current_year"),
        "players_retirement_status_tracking": Publication(players.tracking(players.panel(spark, source_dir)),
                                                          ["player_name", "year"], "year"),
        "grouped_tbl": Publication(games.levels_for(spark, source_dir, "all"),
                                   ["grouping_id", "player_id", "team_id", "season"]),
    }


def releases(spark: SparkSession, source_dir: str) -> str:
    return f"{store_root(spark, source_dir)}/releases"


def stored_tables_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all stored tables anew, check their keys, publish them together, and return the number of rows of
    each table and period."""
    return publish(spark, releases(spark, source_dir), all_tables(spark, source_dir))


STORED_TABLES_REBUILD_SQL = f"""
SELECT 'actors' AS table_name, current_year AS period, count(*) AS rows FROM ({films.ACTOR_CUMULATIVE_BACKFILL_SQL})
GROUP BY ALL
UNION ALL SELECT 'actors_history_scd', current_year, count(*) FROM ({films.ACTOR_SCD_BACKFILL_SQL}) GROUP BY ALL
UNION ALL SELECT 'players_retirement_status_tracking', year, count(*) FROM ({players.PLAYER_STATE_BACKFILL_SQL})
GROUP BY ALL
UNION ALL SELECT 'grouped_tbl', NULL, count(*) FROM ({games.GAME_MULTI_LEVEL_TOTALS_SQL})
"""
