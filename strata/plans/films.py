"""Film-credit jobs: yearly compression, the cumulative actors table, the
actor history (type 2), quality and career reports, and the credit load.

Inputs are raw ``actor_films`` rows as delivered: repeats count unless a
job says otherwise, ratings may be NULL or the sentinel -1.0, and rows may
arrive years after their release year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import approx_distinct
from strata.operators.cumulative import (
    FILM_CREDITS,
    active_periods,
    compress_period,
    cumulate_backfill,
    cumulate_step,
    history_text,
)
from strata.operators.dedup import latest_per_key
from strata.operators.scd import (
    ACTOR_HISTORY,
    assign_streaks,
    collapse_runs,
    expand_versions,
    flag_changes,
    scd2_delta,
    scd2_incremental,
    segments_from_active,
)
from strata.operators.states import classify_state
from strata.operators.validate import key_report, split_valid
from strata.session import store_root
from strata.sources import store
from strata.sources.csv import export_csv, read_csv
from strata.sources.schemas import ACTOR_FILMS, ACTORS, ACTORS_HISTORY, column_names
from strata.sources.tables import read_table

FIRST_YEAR = 1970
LAST_YEAR = 2021
AS_INGESTED_CUTOFF = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
SNAPSHOT_COLUMNS = column_names(ACTORS)
HISTORY_COLUMNS = column_names(ACTORS_HISTORY)


def credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "actor_films")


def actors_table(spark: SparkSession, source_dir: str) -> str:
    return f"{store_root(spark, source_dir)}/actors"


def history_table(spark: SparkSession, source_dir: str) -> str:
    return f"{store_root(spark, source_dir)}/actors_history_scd"


# ---------------------------------------------------------------- yearly rows

def year_films(facts: DataFrame) -> DataFrame:
    """One row per actor and year: that year's films (sorted), mean rating,
    greatest name and number of credits."""
    out = compress_period(facts, FILM_CREDITS)
    return out.select("actorid", "year", "actor", "films", F.col("avg_score").alias("avg_rating"),
                      F.col("n_items").alias("n_films"))


def actor_year_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per actor and year: the year's films as a sorted array, mean rating, greatest name and
    number of credits."""
    return year_films(credits(spark, source_dir))


ACTOR_YEAR_FILMS_SQL = """
SELECT actorid, year, max(actor) AS actor,
       list(struct_pack(film := film, film_id := filmid, votes := votes, rating := rating)
            ORDER BY film NULLS FIRST, filmid NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST) AS films,
       avg(CAST(rating AS DOUBLE)) AS avg_rating, count(*) AS n_films
FROM actor_films GROUP BY actorid, year
"""


def year_quality(facts: DataFrame) -> DataFrame:
    """Each actor-year's mean rating and its quality band."""
    out = compress_period(facts, FILM_CREDITS, with_items=False)
    return out.select("actorid", "year", F.col("avg_score").alias("avg_rating"),
                      FILM_CREDITS.band(F.col("avg_score")).alias("quality_class"))


def actor_year_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per actor and year: the mean rating and its quality band (star, good, average, bad)."""
    return year_quality(credits(spark, source_dir))


ACTOR_YEAR_QUALITY_SQL = """
SELECT actorid, year, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CASE WHEN avg(CAST(rating AS DOUBLE)) IS NULL THEN NULL
            WHEN avg(CAST(rating AS DOUBLE)) > 8 THEN 'star'
            WHEN avg(CAST(rating AS DOUBLE)) > 7 THEN 'good'
            WHEN avg(CAST(rating AS DOUBLE)) > 6 THEN 'average' ELSE 'bad' END AS quality_class
FROM actor_films GROUP BY actorid, year
"""

# ------------------------------------------------------------ cumulative table

def snapshots(facts: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR,
              with_films: bool = True) -> DataFrame:
    """The yearly actors snapshots ``start``..``end`` (films to date, latest
    class, activity).  Without films, the same rows with the array left out,
    which the history and state reports use."""
    out = cumulate_backfill(facts, start, end, FILM_CREDITS, with_items=with_films)
    return out if with_films else out.select(*[c for c in SNAPSHOT_COLUMNS if c != "films"])


def store_snapshots(spark: SparkSession, source_dir: str, start: int, end: int) -> None:
    """Write snapshots ``start``..``end`` (built from every year since the
    first) to the actors table, replacing only those years."""
    snap = snapshots(credits(spark, source_dir), FIRST_YEAR, end)
    if start > FIRST_YEAR:
        snap = snap.where(F.col("current_year") >= start)
    store.write_periods(snap.select(*SNAPSHOT_COLUMNS), actors_table(spark, source_dir), "current_year",
                        range(start, end + 1))


def actor_cumulative_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the actors table for every year, then return it."""
    store_snapshots(spark, source_dir, FIRST_YEAR, LAST_YEAR)
    return store.read_periods(spark, actors_table(spark, source_dir), "current_year", ACTORS,
                              range(FIRST_YEAR, LAST_YEAR + 1))


CUMULATIVE_SQL_TEMPLATE = """
WITH f AS (SELECT * FROM actor_films WHERE year BETWEEN {start} AND {end} {extra}),
yearly AS (
  SELECT actorid, year, max(actor) AS actor, avg(CAST(rating AS DOUBLE)) AS m FROM f GROUP BY actorid, year),
spine AS (
  SELECT actorid, CAST(y AS INTEGER) AS current_year
  FROM (SELECT actorid, min(year) AS y0 FROM f GROUP BY actorid) s, range(y0, {end} + 1) r(y)),
hist AS (
  SELECT s.actorid, s.current_year,
         list(struct_pack(film := f.film, film_id := f.filmid, votes := f.votes, rating := f.rating)
              ORDER BY f.year, f.film NULLS FIRST, f.filmid NULLS FIRST, f.votes NULLS FIRST,
                       f.rating NULLS FIRST) AS films
  FROM spine s JOIN f ON f.actorid = s.actorid AND f.year <= s.current_year
  GROUP BY s.actorid, s.current_year),
named AS (
  SELECT s.actorid, s.current_year, arg_max(y.actor, y.year) AS actor,
         bool_or(y.year = s.current_year) AS is_active
  FROM spine s JOIN yearly y ON y.actorid = s.actorid AND y.year <= s.current_year
  GROUP BY s.actorid, s.current_year),
banded AS (
  SELECT s.actorid, s.current_year, arg_max(y.m, y.year) AS m
  FROM spine s JOIN yearly y ON y.actorid = s.actorid AND y.year <= s.current_year AND y.m IS NOT NULL
  GROUP BY s.actorid, s.current_year)
SELECT n.actor, n.actorid, h.films,
       CASE WHEN b.m IS NULL THEN NULL WHEN b.m > 8 THEN 'star' WHEN b.m > 7 THEN 'good'
            WHEN b.m > 6 THEN 'average' ELSE 'bad' END AS quality_class,
       n.is_active, n.current_year
FROM named n JOIN hist h USING (actorid, current_year)
LEFT JOIN banded b USING (actorid, current_year)
"""

ACTOR_CUMULATIVE_BACKFILL_SQL = CUMULATIVE_SQL_TEMPLATE.format(start=FIRST_YEAR, end=LAST_YEAR, extra="")


def step_year(spark: SparkSession, source_dir: str, year: int) -> DataFrame:
    """Compute snapshot ``year`` from the stored ``year - 1`` partition and
    the year's credits, store it, and return the stored partition."""
    table = actors_table(spark, source_dir)
    previous = store.read_period(spark, table, "current_year", year - 1, ACTORS)
    facts = credits(spark, source_dir).where(F.col("year") == year)
    step = cumulate_step(previous, facts, year, FILM_CREDITS).select(*SNAPSHOT_COLUMNS)
    store.write_period(step, table, "current_year", year)
    return store.read_period(spark, table, "current_year", year, ACTORS)


def actor_cumulative_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the 2020 snapshot (built by backfill), then step 2021 from that
    stored partition alone."""
    store_snapshots(spark, source_dir, LAST_YEAR - 1, LAST_YEAR - 1)
    return step_year(spark, source_dir, LAST_YEAR)


ACTOR_CUMULATIVE_STEP_SQL = (
    "SELECT * FROM (" + ACTOR_CUMULATIVE_BACKFILL_SQL + f") WHERE current_year = {LAST_YEAR}")


def actor_cumulative_as_ingested(spark: SparkSession, source_dir: str,
                                 cutoff: dt.datetime = AS_INGESTED_CUTOFF) -> DataFrame:
    """The actors table as known at ``cutoff``: only credits delivered before
    it, years up to the cutoff's year minus one."""
    facts = credits(spark, source_dir).where(F.col("ingested_at") < F.lit(cutoff))
    return snapshots(facts, FIRST_YEAR, cutoff.year - 1).select(*SNAPSHOT_COLUMNS)


ACTOR_CUMULATIVE_AS_INGESTED_SQL = CUMULATIVE_SQL_TEMPLATE.format(
    start=FIRST_YEAR, end=AS_INGESTED_CUTOFF.year - 1,
    extra="AND ingested_at < TIMESTAMPTZ '2015-01-01 00:00:00+00'")


def actor_snapshot_csv_export(spark: SparkSession, source_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Write one year's snapshot as CSV (films as JSON text) and read it back."""
    snap = snapshots(credits(spark, source_dir), FIRST_YEAR, year).where(F.col("current_year") == year)
    out = snap.select("actor", "actorid",
                      history_text(F.col("films"), ["film", "film_id", "votes", "rating"]).alias("films_json"),
                      "quality_class", "is_active", "current_year")
    folder = f"{store_root(spark, source_dir)}/exports/actors_{year}_csv"
    export_csv(out, folder)
    return read_csv(spark, folder, out.schema)

# ------------------------------------------------------------- actor history

def dense_scalars(facts: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    return snapshots(facts, start, end, with_films=False)


def history_as_of(facts: DataFrame, as_of: int, start: int = FIRST_YEAR) -> DataFrame:
    """Type 2 versions of (quality_class, is_active) up to ``as_of``.

    Built from active actor-years only: each is one active segment plus one
    inactive segment up to the next active year; runs of equal segments
    collapse into versions.
    """
    active = active_periods(facts, start, as_of, FILM_CREDITS)
    seg = segments_from_active(active, "year", "_next", as_of, ACTOR_HISTORY)
    return collapse_runs(seg, ACTOR_HISTORY, as_of).select(*HISTORY_COLUMNS)


def store_history(spark: SparkSession, source_dir: str, as_of: int) -> None:
    store.write_period(history_as_of(credits(spark, source_dir), as_of),
                       history_table(spark, source_dir), "current_year", as_of)


def actor_scd_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the history as of 2021 in one run and store that partition."""
    store_history(spark, source_dir, LAST_YEAR)
    return store.read_period(spark, history_table(spark, source_dir), "current_year", LAST_YEAR,
                             ACTORS_HISTORY)


SCD_SQL_TEMPLATE = """
WITH snap AS ({snapshots}),
flagged AS (
  SELECT *, CASE WHEN lag(current_year) OVER w IS NULL THEN 0
                 WHEN quality_class IS DISTINCT FROM lag(quality_class) OVER w
                   OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS changed
  FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
runs AS (
  SELECT *, sum(changed) OVER (PARTITION BY actorid ORDER BY current_year
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM flagged)
SELECT actorid, max(actor) AS actor, quality_class, is_active,
       CAST(min(current_year) AS INTEGER) AS start_year, CAST(max(current_year) AS INTEGER) AS end_year,
       CAST({as_of} AS INTEGER) AS current_year
FROM runs GROUP BY actorid, streak, quality_class, is_active
"""

ACTOR_SCD_BACKFILL_SQL = SCD_SQL_TEMPLATE.format(snapshots=ACTOR_CUMULATIVE_BACKFILL_SQL, as_of=LAST_YEAR)
HISTORY_2020_SQL = SCD_SQL_TEMPLATE.format(
    snapshots=CUMULATIVE_SQL_TEMPLATE.format(start=FIRST_YEAR, end=LAST_YEAR - 1, extra=""), as_of=LAST_YEAR - 1)


def change_flags(facts: DataFrame) -> DataFrame:
    dense = dense_scalars(facts)
    flagged = flag_changes(dense, ["actorid"], "current_year", ["quality_class", "is_active"])
    return assign_streaks(flagged, ["actorid"], "current_year").select(
        "actorid", "current_year", "quality_class", "is_active", "changed", "streak")


def actor_scd_change_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each actor-year with a 0/1 change flag against the previous year and the running run number."""
    return change_flags(credits(spark, source_dir))


ACTOR_SCD_CHANGE_FLAGS_SQL = """
WITH snap AS (""" + ACTOR_CUMULATIVE_BACKFILL_SQL + """),
flagged AS (
  SELECT actorid, current_year, quality_class, is_active,
         CAST(CASE WHEN lag(current_year) OVER w IS NULL THEN 0
              WHEN quality_class IS DISTINCT FROM lag(quality_class) OVER w
                OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS INTEGER) AS changed
  FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY current_year))
SELECT *, CAST(sum(changed) OVER (PARTITION BY actorid ORDER BY current_year
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS streak
FROM flagged
"""


def actor_scd_open_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history as of 2021 with ``is_open`` (end year = snapshot year)."""
    h = history_as_of(credits(spark, source_dir), LAST_YEAR)
    return h.withColumn("is_open", F.col("end_year") == F.col("current_year"))


ACTOR_SCD_OPEN_VERSIONS_SQL = (
    "SELECT *, end_year = current_year AS is_open FROM (" + ACTOR_SCD_BACKFILL_SQL + ")")


def snapshot_of(facts: DataFrame, year: int) -> DataFrame:
    """One year's snapshot without films (the incoming rows of a history step)."""
    return dense_scalars(facts, FIRST_YEAR, year).where(F.col("current_year") == year)


def actor_scd_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actors new or changed in 2021 against their version open in 2020."""
    facts = credits(spark, source_dir)
    previous = history_as_of(facts, LAST_YEAR - 1).where(F.col("end_year") == LAST_YEAR - 1)
    incoming = snapshot_of(facts, LAST_YEAR).select("actorid", "actor", "quality_class", "is_active")
    return scd2_delta(previous, incoming, LAST_YEAR, ACTOR_HISTORY)


ACTOR_SCD_DELTA_SQL = """
WITH h AS (""" + HISTORY_2020_SQL + """),
o AS (SELECT * FROM h WHERE end_year = 2020),
t AS (SELECT * FROM (""" + ACTOR_CUMULATIVE_BACKFILL_SQL + """) WHERE current_year = 2021)
SELECT t.actorid, t.actor, t.quality_class, t.is_active, o.start_year AS previous_start_year,
       CAST(2021 AS INTEGER) AS end_year
FROM t LEFT JOIN o ON o.actorid = t.actorid
WHERE o.actorid IS NULL OR t.quality_class IS DISTINCT FROM o.quality_class
   OR t.is_active IS DISTINCT FROM o.is_active
"""


def advance_history(spark: SparkSession, source_dir: str, year: int) -> DataFrame:
    """History partition ``year`` from the stored ``year - 1`` history and the
    stored ``year`` actors snapshot; stores and returns it."""
    htable = history_table(spark, source_dir)
    previous = store.read_period(spark, htable, "current_year", year - 1, ACTORS_HISTORY)
    incoming = store.read_period(spark, actors_table(spark, source_dir), "current_year", year, ACTORS)
    incoming = incoming.select("actorid", "actor", "quality_class", "is_active")
    nxt = scd2_incremental(previous, incoming, year, ACTOR_HISTORY).select(*HISTORY_COLUMNS)
    store.write_period(nxt, htable, "current_year", year)
    return store.read_period(spark, htable, "current_year", year, ACTORS_HISTORY)


def actor_scd_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the 2020 history and the 2021 snapshot, then advance to 2021
    reading only those two partitions."""
    store_history(spark, source_dir, LAST_YEAR - 1)
    store_snapshots(spark, source_dir, LAST_YEAR, LAST_YEAR)
    return advance_history(spark, source_dir, LAST_YEAR)


def actor_yearly_run(spark: SparkSession, source_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Yearly entry job: step the actors table to ``year`` and advance the
    history to ``year``.

    Precondition: actors stored through ``year - 1`` and the history as of
    ``year - 1``; when either is missing it is first built by backfill.
    Both writes replace whole partitions that are marked complete only after
    they commit, so a stopped run is simply run again; earlier partitions are
    only read.
    """
    atable, htable = actors_table(spark, source_dir), history_table(spark, source_dir)
    if year - 1 not in store.stored_periods(spark, atable, "current_year"):
        store_snapshots(spark, source_dir, FIRST_YEAR, year - 1)
    if year - 1 not in store.stored_periods(spark, htable, "current_year"):
        store_history(spark, source_dir, year - 1)
    step_year(spark, source_dir, year)
    return advance_history(spark, source_dir, year)


def credit_quality(facts: DataFrame) -> DataFrame:
    """Each credit with the actor's version in force in its release year.

    Versions are expanded to one row per covered year, so the point-in-time
    lookup is an equi-join on (actorid, year): every credit finds exactly one
    version and no range predicate is evaluated per pair.
    """
    history = history_as_of(facts, LAST_YEAR)
    by_year = expand_versions(history, ACTOR_HISTORY, "year").select(
        "actorid", "year", "quality_class", "is_active", "start_year")
    rows = facts.where((F.col("year") >= FIRST_YEAR) & (F.col("year") <= LAST_YEAR))
    return rows.select("actorid", "filmid", "year", "rating").join(by_year, ["actorid", "year"], "inner").select(
        "actorid", "filmid", "year", "rating", "quality_class", "is_active", "start_year")


def credit_quality_at_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every credit of 1970-2021 with the actor's quality class, activity and version start in force in its
    release year."""
    return credit_quality(credits(spark, source_dir))


CREDIT_QUALITY_AT_RELEASE_SQL = """
WITH h AS (""" + ACTOR_SCD_BACKFILL_SQL + """)
SELECT c.actorid, c.filmid, c.year, c.rating, h.quality_class, h.is_active, h.start_year
FROM actor_films c JOIN h ON h.actorid = c.actorid AND c.year BETWEEN h.start_year AND h.end_year
WHERE c.year BETWEEN 1970 AND 2021
"""

# ------------------------------------------------------------- reports

def quality_transitions(facts: DataFrame) -> DataFrame:
    dense = dense_scalars(facts)
    w = Window.partitionBy("actorid").orderBy("current_year")
    pairs = dense.select("current_year", F.lag("quality_class").over(w).alias("from_class"),
                         F.col("quality_class").alias("to_class"),
                         F.lag("current_year").over(w).alias("_prev"))
    return (pairs.where(F.col("_prev") == F.col("current_year") - 1)
                 .groupBy("current_year", "from_class", "to_class").agg(F.count(F.lit(1)).alias("actors")))


def actor_quality_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, how many actors moved from each quality class (NULL included) to each class since the year
    before."""
    return quality_transitions(credits(spark, source_dir))


ACTOR_QUALITY_TRANSITIONS_SQL = """
WITH s AS (""" + ACTOR_CUMULATIVE_BACKFILL_SQL + """)
SELECT b.current_year, a.quality_class AS from_class, b.quality_class AS to_class, count(*) AS actors
FROM s b JOIN s a ON a.actorid = b.actorid AND a.current_year = b.current_year - 1
GROUP BY ALL
"""


def activity_states(facts: DataFrame) -> DataFrame:
    dense = dense_scalars(facts)
    w = Window.partitionBy("actorid").orderBy("current_year")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active_year = F.when(F.col("is_active"), F.col("current_year"))
    out = dense.select(
        "actorid", "current_year", "is_active",
        F.max(active_year).over(before).alias("_prior"),
        F.lag("current_year").over(w).isNotNull().alias("_has_prev"),
        F.max(active_year).over(upto).alias("last_active_year"),
        F.count(active_year).over(upto).alias("active_years"))
    return out.select("actorid", "current_year",
                      classify_state(F.col("_has_prev"), F.col("_prior"), F.col("is_active"),
                                     F.col("current_year")).alias("state"),
                      F.col("last_active_year").cast("int"), F.col("active_years").cast("long"))


def actor_activity_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each actor-year of the cumulative table with its career state, the last active year so far and the
    number of active years."""
    return activity_states(credits(spark, source_dir))


ACTOR_ACTIVITY_STATES_SQL = """
WITH s AS (""" + ACTOR_CUMULATIVE_BACKFILL_SQL + """),
x AS (
  SELECT actorid, current_year, is_active,
         max(CASE WHEN is_active THEN current_year END) OVER (PARTITION BY actorid ORDER BY current_year
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l,
         row_number() OVER (PARTITION BY actorid ORDER BY current_year) AS rn,
         max(CASE WHEN is_active THEN current_year END) OVER (PARTITION BY actorid ORDER BY current_year
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_active_year,
         count(CASE WHEN is_active THEN 1 END) OVER (PARTITION BY actorid ORDER BY current_year
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS active_years
  FROM s)
SELECT actorid, current_year,
       CASE WHEN rn = 1 AND is_active THEN 'New'
            WHEN rn > 1 AND l = current_year - 1 AND NOT is_active THEN 'Retired'
            WHEN rn > 1 AND l = current_year - 1 AND is_active THEN 'Continued Playing'
            WHEN rn > 1 AND l < current_year - 1 AND is_active THEN 'Returned from Retirement'
            WHEN rn > 1 AND l < current_year - 1 AND NOT is_active THEN 'Stayed Retired'
            ELSE 'Stale' END AS state,
       CAST(last_active_year AS INTEGER) AS last_active_year, CAST(active_years AS BIGINT) AS active_years
FROM x
"""


def career_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("actorid").agg(
        F.max("actor").alias("actor"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("credits"), F.countDistinct("filmid").alias("films"),
        F.countDistinct("year").alias("active_years"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.sum(F.col("votes").cast("long")).alias("total_votes"))


def actor_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per actor over all credits: name, first and last year, credits, distinct films and years,
    mean rating and total votes."""
    return career_summary(credits(spark, source_dir))


ACTOR_CAREER_SUMMARY_SQL = """
SELECT actorid, max(actor) AS actor, min(year) AS first_year, max(year) AS last_year,
       count(*) AS credits, count(DISTINCT filmid) AS films, count(DISTINCT year) AS active_years,
       avg(CAST(rating AS DOUBLE)) AS avg_rating, CAST(sum(votes) AS BIGINT) AS total_votes
FROM actor_films GROUP BY actorid
"""


def cast_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("filmid").agg(
        F.max("film").alias("film"), F.min("year").alias("year"),
        F.countDistinct("actorid").alias("cast_size"), F.count(F.lit(1)).alias("rows"),
        F.max("votes").alias("max_votes"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))


def film_cast_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per film: greatest title, first year, cast size, rows, most votes and mean rating."""
    return cast_summary(credits(spark, source_dir))


FILM_CAST_SUMMARY_SQL = """
SELECT filmid, max(film) AS film, min(year) AS year, count(DISTINCT actorid) AS cast_size,
       count(*) AS rows, max(votes) AS max_votes, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM actor_films GROUP BY filmid
"""


def name_conflicts(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("actorid").agg(F.sort_array(F.collect_set("actor")).alias("names"),
                                       F.count(F.lit(1)).alias("rows"))
    return (out.withColumn("n_names", F.size("names").cast("long")).where(F.col("n_names") >= 2)
               .select("actorid", "names", "n_names", "rows"))


def actor_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor ids whose credits carry more than one exact spelling of the name, with the sorted spellings."""
    return name_conflicts(credits(spark, source_dir))


ACTOR_NAME_CONFLICTS_SQL = """
SELECT actorid, list_sort(list(DISTINCT actor)) AS names, count(DISTINCT actor) AS n_names, count(*) AS rows
FROM actor_films GROUP BY actorid HAVING count(DISTINCT actor) >= 2
"""


def late_credits(facts: DataFrame) -> DataFrame:
    """Per release year: credits, late ones (delivered on or after 1 January
    of the next year, UTC), distinct late actors and the largest delay."""
    due = F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.col("ingested_at") >= due
    delay_days = F.floor((F.unix_micros("ingested_at") - F.unix_micros(due)) / F.lit(86_400_000_000))
    return facts.groupBy("year").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count(F.when(late, 1)).alias("late_credits"),
        F.countDistinct(F.when(late, F.col("actorid"))).alias("late_actors"),
        F.max(F.when(late, delay_days)).cast("int").alias("max_delay_days"))


def actor_late_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per release year: credits, credits delivered after the year's snapshot was due, late actors and the
    longest delay in days."""
    return late_credits(credits(spark, source_dir))


ACTOR_LATE_CREDITS_SQL = """
WITH c AS (SELECT *, make_timestamptz(year + 1, 1, 1, 0, 0, 0, 'UTC') AS due FROM actor_films)
SELECT year, count(*) AS credits, count(*) FILTER (WHERE ingested_at >= due) AS late_credits,
       count(DISTINCT actorid) FILTER (WHERE ingested_at >= due) AS late_actors,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(due)) / 86400000000.0))
            FILTER (WHERE ingested_at >= due) AS INTEGER) AS max_delay_days
FROM c GROUP BY year
"""


def distinct_actors_per_year(facts: DataFrame) -> DataFrame:
    """Estimate of distinct actors per year; mergeable sketches aggregate map-side."""
    return facts.groupBy("year").agg(approx_distinct("actorid").alias("approx_actors"))


def distinct_actors_per_year_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct actors per release year (a HyperLogLog sketch, well within 5%, also for few actors)."""
    return distinct_actors_per_year(credits(spark, source_dir))


def rating_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of ratings per year from a mergeable
    quantile sketch (rank error about 1 / ``accuracy``)."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    out = facts.where(F.col("rating").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("year", "n", F.col("_q")[0].cast("float").alias("p50"), F.col("_q")[1].cast("float").alias("p90"))


def actor_rating_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of credit ratings per release year, with the exact count."""
    return rating_quantiles(credits(spark, source_dir))

# ------------------------------------------------------------- credit load

def credit_rules():
    """Validation rules of a credit row, checked in order."""
    return [
        ("null_key", F.col("actorid").isNull() | F.col("filmid").isNull() | F.col("year").isNull()),
        ("rating_range", F.col("rating").isNotNull() & ((F.col("rating") < 0) | (F.col("rating") > 10))),
    ]


def credit_order():
    """Latest delivery first; ties to the greatest (rating, votes, actor, film, year), NULLs lowest."""
    return [F.col("ingested_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("rating", "votes", "actor", "film", "year")]


def clean_credits(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current credits, rejects)``: invalid rows are quarantined with a
    reason; of the rest, the latest delivery of each (actorid, filmid)."""
    valid, rejects = split_valid(facts, credit_rules())
    return latest_per_key(valid, ["actorid", "filmid"], credit_order()), rejects


def actor_films_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit rows that fail validation, with the reason (NULL key part, or a rating outside 0-10)."""
    return clean_credits(credits(spark, source_dir))[1]


ACTOR_FILMS_REJECTS_SQL = """
SELECT *, CASE WHEN actorid IS NULL OR filmid IS NULL OR year IS NULL THEN 'null_key'
               ELSE 'rating_range' END AS reason
FROM actor_films
WHERE actorid IS NULL OR filmid IS NULL OR year IS NULL OR rating < 0 OR rating > 10
"""


def actor_films_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load credits with the declared schema, store the quarantine and the
    clean credit table (each replaced on rerun), return the clean table."""
    root = store_root(spark, source_dir)
    current, rejects = clean_credits(credits(spark, source_dir))
    rejects.write.mode("overwrite").parquet(f"{root}/actor_films_quarantine")
    current.select(*column_names(ACTOR_FILMS)).write.mode("overwrite").parquet(f"{root}/actor_films_clean")
    return spark.read.schema(ACTOR_FILMS).parquet(f"{root}/actor_films_clean")


ACTOR_FILMS_INGEST_SQL = """
SELECT actor, actorid, film, year, votes, filmid, rating, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY actorid, filmid ORDER BY ingested_at DESC NULLS LAST,
           rating DESC NULLS LAST, votes DESC NULLS LAST, actor DESC NULLS LAST, film DESC NULLS LAST,
           year DESC NULLS LAST) AS rn
  FROM actor_films
  WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    AND (rating IS NULL OR rating BETWEEN 0 AND 10))
WHERE rn = 1
"""


def actor_films_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor-film keys seen more than once or with a NULL part, with row and distinct-row counts; ``exact``
    when every extra row is a repeat."""
    out = key_report(credits(spark, source_dir), ["actorid", "filmid"])
    return out.withColumn("exact", F.col("distinct_rows") == 1).select(
        "actorid", "filmid", "rows", "distinct_rows", "exact")


ACTOR_FILMS_KEY_CHECK_SQL = """
SELECT actorid, filmid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) = 1 AS exact
FROM (SELECT actor, actorid, film, year, votes, filmid, rating, ingested_at, count(*) AS n
      FROM actor_films GROUP BY ALL) g
GROUP BY actorid, filmid
HAVING sum(n) > 1 OR actorid IS NULL OR filmid IS NULL
"""


def actor_history_as_ingested(spark: SparkSession, source_dir: str,
                              cutoff: dt.datetime = AS_INGESTED_CUTOFF) -> DataFrame:
    """The type 2 actor history as known at ``cutoff``: only credits delivered
    before it, versions up to the cutoff's year minus one.  Comparing it with
    a later cutoff shows which versions late credits restated."""
    facts = credits(spark, source_dir).where(F.col("ingested_at") < F.lit(cutoff))
    return history_as_of(facts, cutoff.year - 1)


ACTOR_HISTORY_AS_INGESTED_SQL = SCD_SQL_TEMPLATE.format(
    snapshots=ACTOR_CUMULATIVE_AS_INGESTED_SQL, as_of=AS_INGESTED_CUTOFF.year - 1)
