"""Linking box-score player ids to the persons of the activity panel, which knows only names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import normalize_spacing, unicode_nfc
from strata.plans.games import CURRENT_GAMES_SQL, current_games, details_df, games_df
from strata.plans.players import panel

PERSON = ["player_name", "college", "country", "draft_year"]


def identity_links(rows: DataFrame, details: DataFrame, games: DataFrame) -> DataFrame:
    """One row per ``player_id``: the person it is linked to, or why there is none.

    A person and an id match if they share a name and an active season.  They are
    linked if both share more seasons with each other than with anyone else.  The join
    is on name and season, so only possible matches ever meet.
    """
    names = rows.select("player_name").union(details.select("player_name")).distinct()
    names = names.select("player_name", normalize_spacing(unicode_nfc(F.col("player_name"))).alias("name"))
    person = F.struct(F.col("name").alias("player_name"), *PERSON[1:])
    active = (rows.where("is_active").join(names, "player_name")
              .select("name", F.col("current_season").alias("season"), person.alias("person")).distinct())
    borne = details.select("player_id", "player_name").distinct().join(names, "player_name").select("player_id", "name").distinct()
    played = (details.where("pts is not null").select("player_id", "game_id").distinct()
              .join(current_games(games).select("game_id", "season"), "game_id").select("player_id", "season").distinct())
    matches = (borne.join(played, "player_id").join(active, ["name", "season"])
               .groupBy("player_id", "person").agg(F.countDistinct("season").alias("common_seasons")))
    # the best match of each side, and whether another is as good
    for side in ("player_id", "person"):
        rank = Window.partitionBy(side).orderBy(F.desc("common_seasons"))
        matches = matches.withColumns({
            f"best_{side}": F.rank().over(rank) == 1,
            f"next_{side}": F.coalesce(F.lead("common_seasons").over(rank) == F.col("common_seasons"), F.lit(False)),
            f"before_{side}": F.coalesce(F.lag("common_seasons").over(rank) == F.col("common_seasons"), F.lit(False))})
    linked = F.lit(True)
    for side in ("player_id", "person"):
        linked &= F.col(f"best_{side}") & ~F.col(f"next_{side}") & ~F.col(f"before_{side}")
    links = matches.groupBy("player_id").agg(F.max(F.when(linked, F.struct("common_seasons", "person"))).alias("link"))
    status = F.when(F.col("link").isNotNull(), "linked").when(F.col("matched"), "ambiguous").otherwise("unmatched")
    return (details.select("player_id").distinct().join(links.withColumn("matched", F.lit(True)), "player_id", "left")
            .select("player_id", status.alias("status"), *[F.col(f"link.person.{c}").alias(c) for c in PERSON],
                    F.col("link.common_seasons").alias("common_seasons")))


def player_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel's person behind each box-score player id, and the ids that need a manual decision."""
    return identity_links(panel(spark, source_dir), details_df(spark, source_dir), games_df(spark, source_dir))


_CLEAN = "trim(regexp_replace(nfc_normalize({}player_name), '\\s+', ' ', 'g'))"
PLAYER_IDENTITY_LINKS_SQL = f"""
WITH cg AS ({CURRENT_GAMES_SQL}),
a AS (SELECT DISTINCT {_CLEAN.format("")} AS player_name, college, country, draft_year, current_season AS season
      FROM players WHERE is_active),
i AS (SELECT DISTINCT d.player_id, cg.season FROM game_details d JOIN cg ON cg.game_id = d.game_id WHERE d.pts IS NOT NULL),
n AS (SELECT DISTINCT player_id, {_CLEAN.format("")} AS player_name FROM game_details),
m AS (SELECT n.player_id, a.player_name, a.college, a.country, a.draft_year, count(*) AS common_seasons
      FROM n JOIN i ON i.player_id = n.player_id JOIN a ON a.player_name = n.player_name AND a.season = i.season
      GROUP BY ALL),
l AS (SELECT * FROM m WHERE NOT EXISTS (
        SELECT 1 FROM m o WHERE o.common_seasons >= m.common_seasons
          AND (o.player_id = m.player_id) <> (o.player_name = m.player_name AND o.college IS NOT DISTINCT FROM m.college
               AND o.country IS NOT DISTINCT FROM m.country AND o.draft_year IS NOT DISTINCT FROM m.draft_year)))
SELECT p.player_id, CASE WHEN l.player_id IS NOT NULL THEN 'linked' WHEN p.player_id IN (SELECT player_id FROM m) THEN 'ambiguous'
                         ELSE 'unmatched' END AS status, l.player_name, l.college, l.country, l.draft_year, l.common_seasons
FROM (SELECT DISTINCT player_id FROM game_details) p LEFT JOIN l ON l.player_id = p.player_id
"""
