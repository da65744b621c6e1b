"""The co-star graph of the film credits: actors are linked when they have
credits for the same film.  Built on the actor--film membership edges, so
no actor pair is materialised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import bfs_hops, connected_components, memberships
from strata.plans.films import credits
from strata.session import checkpoint_dir
from strata.sources.store import materialize


def costar_components(facts: DataFrame) -> DataFrame:
    """Each actor's component (smallest actorid in it) and component size."""
    edges = memberships(facts, "actorid", "filmid")
    vertices = facts.where(F.col("actorid").isNotNull()).select(F.col("actorid").alias("v")).distinct()
    comp = materialize(connected_components(edges, vertices))
    # stored first, so that a giant component's rows can be split over several tasks in the join
    sizes = materialize(comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    return comp.join(sizes, "component").select(F.col("v").alias("actorid"), "component", "component_size")


def actor_costar_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each actor's co-star community (the smallest actor id in it) and the community's size."""
    checkpoint_dir(spark)
    return costar_components(credits(spark, source_dir))


ACTOR_COSTAR_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT actorid, filmid FROM actor_films),
p AS (SELECT DISTINCT a.actorid AS x, b.actorid AS y FROM e a JOIN e b ON a.filmid = b.filmid),
r(x, y) AS (SELECT x, y FROM p UNION SELECT r.x, p.y FROM r JOIN p ON p.x = r.y),
c AS (SELECT x AS actorid, min(y) AS component FROM r GROUP BY x)
SELECT actorid, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""


def most_credited_actor(facts: DataFrame) -> str | None:
    """The actorid with the most distinct films, ties to the smallest id."""
    row = (facts.groupBy("actorid").agg(F.countDistinct("filmid").alias("n"))
                .orderBy(F.col("n").desc(), F.col("actorid").asc()).select("actorid").first())
    return None if row is None else row[0]


def costar_distance(facts: DataFrame, source: str | None = None) -> DataFrame:
    """Degrees of separation from ``source`` (default: the most credited actor)."""
    spark = facts.sparkSession
    src = source if source is not None else most_credited_actor(facts)
    if src is None:
        return spark.createDataFrame([], "actorid string, hops int")
    out = bfs_hops(memberships(facts, "actorid", "filmid"), src)
    return out.select(F.col("v").alias("actorid"), F.col("hops").cast("int"))


def actor_costar_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Degrees of separation of every reachable actor from the most credited actor."""
    checkpoint_dir(spark)
    return costar_distance(credits(spark, source_dir))


ACTOR_COSTAR_DISTANCE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT actorid, filmid FROM actor_films),
src AS (SELECT actorid FROM e GROUP BY actorid ORDER BY count(*) DESC, actorid LIMIT 1),
p AS (SELECT DISTINCT a.actorid AS x, b.actorid AS y FROM e a JOIN e b ON a.filmid = b.filmid WHERE a.actorid <> b.actorid),
r(actorid, hops) AS (SELECT actorid, 0 FROM src UNION SELECT p.y, r.hops + 1 FROM r JOIN p ON p.x = r.actorid
                     WHERE r.hops < 60)
SELECT actorid, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY actorid
"""
