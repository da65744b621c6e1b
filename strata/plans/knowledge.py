"""The actors' history in other shapes: film histories stored as yearly additions, and
versions that also tell when they were believed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cumulative import FILM_CREDITS, compress_period
from strata.operators.scd import ScdSpec, collapse_runs, segments_from_active
from strata.plans.films import (
    ACTOR_CUMULATIVE_BACKFILL_SQL,
    ACTOR_YEAR_FILMS_SQL,
    FIRST_YEAR,
    LAST_YEAR,
    SNAPSHOT_COLUMNS,
    credits,
    snapshots,
)
from strata.session import store_root
from strata.sources import store
from strata.sources.schemas import ACTORS, ACTORS_HISTORY

# ------------------------------------------------------------ yearly additions

CHUNKS = T.StructType([*[ACTORS[c] for c in SNAPSHOT_COLUMNS if c != "current_year"],
                       T.StructField("is_full", T.BooleanType()), ACTORS["current_year"]])


def history_chunks(facts: DataFrame, every: int = 10, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    """Actors with their films to date in years divisible by ``every``, and otherwise
    only actors with credits of that year, with that year's films.

    A year's films are copied once for each full year, not for every later year.
    """
    is_full = F.col("current_year") % every == 0
    scalars = snapshots(facts, start, end, with_films=False).where(is_full | F.col("is_active"))
    films = compress_period(facts.where(F.col("year").between(start, end)), FILM_CREDITS).select("actorid", "year", "films")
    full = F.filter(F.sequence("year", F.lit(end)), lambda y: y % every == 0)
    own = F.when(F.col("year") % every != 0, F.array("year")).otherwise(F.array().cast("array<int>"))
    placed = films.withColumn("current_year", F.explode(F.concat(own, full)))
    joined = placed.groupBy("actorid", "current_year").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("year", "films")))["films"]).alias("films"))
    return scalars.join(joined, ["actorid", "current_year"]).withColumn("is_full", is_full).select(*CHUNKS.fieldNames())


def rebuilt_snapshot(spark: SparkSession, table: str, year: int, every: int = 10, start: int = FIRST_YEAR) -> DataFrame:
    """One year's actors table from the stored rows since the last full year."""
    first = max(start, year - year % every)
    rows = store.read_periods(spark, table, "current_year", CHUNKS, range(first, year + 1))
    latest = F.struct("current_year", "actor", "quality_class", "is_active")
    out = rows.groupBy("actorid").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("current_year", "films")))["films"]).alias("films"),
        F.max(latest).alias("last"))
    active = F.col("last.is_active") & (F.col("last.current_year") == year)
    return out.select("last.actor", "actorid", "films", "last.quality_class", active.alias("is_active"),
                      F.lit(year).cast("int").alias("current_year")).select(*SNAPSHOT_COLUMNS)


def chunks_table(spark: SparkSession, source_dir: str) -> str:
    return f"{store_root(spark, source_dir)}/actor_history_chunks"


def actor_history_chunks(spark: SparkSession, source_dir: str, every: int = 10) -> DataFrame:
    """Store the actors' film history as yearly additions with a full copy every tenth year, and return it."""
    table, years = chunks_table(spark, source_dir), range(FIRST_YEAR, LAST_YEAR + 1)
    store.write_periods(history_chunks(credits(spark, source_dir), every), table, "current_year", years)
    return store.read_periods(spark, table, "current_year", CHUNKS, years)


ACTOR_HISTORY_CHUNKS_SQL = f"""
WITH s AS ({ACTOR_CUMULATIVE_BACKFILL_SQL}), y AS ({ACTOR_YEAR_FILMS_SQL})
SELECT s.actor, s.actorid, CASE WHEN current_year % 10 = 0 THEN s.films ELSE y.films END AS films, s.quality_class,
       s.is_active, current_year % 10 = 0 AS is_full, s.current_year
FROM s LEFT JOIN y ON y.actorid = s.actorid AND y.year = s.current_year
WHERE current_year % 10 = 0 OR s.is_active
"""

# ------------------------------------------------------------ two time ranges

BELIEVED = T.StructType([*[ACTORS_HISTORY[c] for c in ("actorid", "quality_class", "is_active", "start_year", "end_year")],
                         T.StructField("known_from", T.DateType()), T.StructField("known_to", T.DateType())])
VERSION = ["actorid", "quality_class", "is_active", "start_year", "end_year"]
AS_KNOWN = ScdSpec(keys=("actorid", "day", "last_year"), label=None)
#: Actor-years of one task, each of which is repeated for every later day that its actor's history changed.
YEARS_PER_TASK = 50_000


def new_year(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def bitemporal_history(facts: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    """Versions of each actor's quality class and activity with the days on which they were believed.

    On a day, the credits delivered before it are known, and the years before its own
    are described, up to ``end``.  What is known of an actor changes only on the day
    after a delivery, or at new year: when a year with credits is first described, and a
    year later, when the actor may turn inactive.  The history is made for those days,
    and equal versions of successive ones are joined.  NULL in ``end_year`` marks a
    version still open then, and in ``known_to`` one still believed.
    """
    delivered = F.date_add(F.to_date("ingested_at"), 1)
    known = facts.where(F.col("year").between(start, end)).select(
        "actorid", "year", F.col("rating").cast("double").alias("rating"),
        F.greatest(delivered, new_year(F.col("year") + 1)).alias("day"))
    by_day = known.groupBy("actorid", "year", "day").agg(F.sum("rating").alias("total"), F.count("rating").alias("rated"))
    year = Window.partitionBy("actorid", "year").orderBy("day")
    mean = F.sum("total").over(year) / F.nullif(F.sum("rated").over(year), F.lit(0))
    stretches = by_day.select("actorid", "year", "day", mean.alias("mean"), F.lead("day").over(year).alias("until"))
    stretches = store.materialize(stretches)
    turns = stretches.where(F.col("year") + 2 <= end + 1).select("actorid", new_year(F.col("year") + 2).alias("day"))
    days = stretches.select("actorid", "day").union(turns).distinct()
    actor = Window.partitionBy("actorid").orderBy("day")
    days = store.materialize(days.select("actorid", "day", F.row_number().over(actor).alias("place"),
                                         F.lead("day").over(actor).alias("following"),
                                         F.least(F.year("day") - 1, F.lit(end)).alias("last_year")))
    # Spark sizes tasks by what they read, but this join makes many times that, so they are sized here
    by_actor = 1 + stretches.count() // YEARS_PER_TASK, "actorid"
    held = (days.select("actorid", "day", "last_year").repartition(*by_actor)
            .join(stretches.withColumnRenamed("day", "since").repartition(*by_actor), "actorid")
            .where((F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))))
    at = Window.partitionBy("actorid", "day", "last_year").orderBy("year")
    band = F.last(FILM_CREDITS.band(F.col("mean")), ignorenulls=True).over(at)
    active = held.select("actorid", "day", "last_year", "year", band.alias("quality_class"), F.lead("year").over(at).alias("next"))
    versions = collapse_runs(segments_from_active(active, "year", "next", F.col("last_year"), AS_KNOWN), AS_KNOWN, end)
    versions = versions.withColumn("end_year", F.when(F.col("end_year") < F.col("last_year"), F.col("end_year")))
    placed = versions.join(days.drop("last_year"), ["actorid", "day"])
    run = F.col("place") - F.row_number().over(Window.partitionBy(*VERSION).orderBy("place"))
    return placed.withColumn("run", run).groupBy(*VERSION, "run").agg(
        F.min("day").alias("known_from"), F.date_sub(F.max_by("following", "place"), 1).alias("known_to")
    ).select(*BELIEVED.fieldNames())


def known_on(history: DataFrame, day: Column) -> DataFrame:
    """The versions believed on a day."""
    return history.where((F.col("known_from") <= day) & (F.col("known_to").isNull() | (day <= F.col("known_to"))))


def actor_history_bitemporal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the actor history with two time ranges, the years described and the days it was believed, and
    return it."""
    table = f"{store_root(spark, source_dir)}/actors_history_bitemporal"
    store.write_version(bitemporal_history(credits(spark, source_dir)), table)
    return store.read_latest(spark, table, BELIEVED)
