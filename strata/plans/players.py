"""Player-panel jobs: the clean panel, the lifecycle tracking table (backfill,
one-season step and a resumable yearly run), state reports, a type 2
history of the activity flag and career spans.

The panel's only player key is the name, compared exactly.  Rows can be
missing, repeated (sometimes with the opposite flag) or carry a NULL flag;
a season's flag is true if any row is true, else false if any is false,
else NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import any_true_flag
from strata.functions.text import normalize_spacing, unicode_nfc
from strata.operators.scd import ScdSpec, collapse_runs
from strata.operators.states import PLAYER_PANEL, RETURNED, period_flags, state_backfill, state_step
from strata.operators.validate import split_valid
from strata.plans import games
from strata.session import store_root
from strata.sources import store
from strata.sources.csv import export_csv, read_csv
from strata.sources.schemas import PLAYER_TRACKING, PLAYERS, column_names
from strata.sources.tables import read_table

FIRST_SEASON = 1996
LAST_SEASON = 2022
TRACKING_COLUMNS = column_names(PLAYER_TRACKING)
ACTIVITY_HISTORY = ScdSpec(keys=("player_name",), tracked=("is_active",), label=None,
                           start="start_season", end="end_season", snapshot="current_season")


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "players")


def tracking_table(spark: SparkSession, source_dir: str) -> str:
    return f"{store_root(spark, source_dir)}/players_retirement_status_tracking"


# ------------------------------------------------------------ panel load

def clean_panel(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(one row per name and season, rows quarantined for a NULL key)``."""
    rules = [("null_key", F.col("player_name").isNull() | F.col("current_season").isNull())]
    ok, bad = split_valid(rows, rules)
    clean = ok.groupBy("player_name", "current_season").agg(
        *[F.max(c).alias(c) for c in ("height", "college", "country", "draft_year")],
        any_true_flag(F.col("is_active")).alias("is_active"))
    return clean.select(*column_names(PLAYERS)), bad


def players_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the quarantine and the clean panel partitioned by season."""
    root = store_root(spark, source_dir)
    clean, bad = clean_panel(panel(spark, source_dir))
    bad.write.mode("overwrite").parquet(f"{root}/players_quarantine")
    clean.write.mode("overwrite").partitionBy("current_season").parquet(f"{root}/players_clean")
    return spark.read.schema(PLAYERS).parquet(f"{root}/players_clean").select(*column_names(PLAYERS))


PLAYERS_INGEST_SQL = """
SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
       max(draft_year) AS draft_year, current_season, bool_or(is_active) AS is_active
FROM players WHERE player_name IS NOT NULL AND current_season IS NOT NULL
GROUP BY player_name, current_season
"""


def season_key_check(rows: DataFrame) -> DataFrame:
    keys = ["player_name", "current_season"]
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.max("is_active") & ~F.min("is_active"), F.lit(False)).alias("conflicting"))
    return out.where((F.col("rows") > 1) | F.col("player_name").isNull() | F.col("current_season").isNull())


def player_season_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player-season keys seen more than once or with a NULL part, and whether their activity flags
    conflict."""
    return season_key_check(panel(spark, source_dir))


PLAYER_SEASON_KEY_CHECK_SQL = """
SELECT player_name, current_season, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       coalesce(bool_or(is_active) AND NOT bool_and(is_active), false) AS conflicting
FROM (SELECT player_name, height, college, country, draft_year, current_season, is_active, count(*) AS n
      FROM players GROUP BY ALL)
GROUP BY player_name, current_season
HAVING sum(n) > 1 OR player_name IS NULL OR current_season IS NULL
"""

# ------------------------------------------------------------ lifecycle tracking

def tracking(rows: DataFrame, start: int = FIRST_SEASON, end: int = LAST_SEASON) -> DataFrame:
    return state_backfill(rows, start, end, PLAYER_PANEL).select(*TRACKING_COLUMNS)


def player_state_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store every season's tracking snapshot, then return them."""
    table = tracking_table(spark, source_dir)
    store.write_periods(tracking(panel(spark, source_dir)), table, "year", range(FIRST_SEASON, LAST_SEASON + 1))
    return store.read_periods(spark, table, "year", PLAYER_TRACKING, range(FIRST_SEASON, LAST_SEASON + 1))


PLAYER_STATE_BACKFILL_SQL = """
WITH f AS (SELECT player_name, current_season AS p, bool_or(is_active) AS flag FROM players
           WHERE current_season BETWEEN 1996 AND 2022 GROUP BY ALL),
s AS (SELECT player_name, CAST(y AS INTEGER) AS year, first
      FROM (SELECT player_name, min(p) AS first FROM f GROUP BY player_name) a, range(first, 2023) r(y)),
d AS (SELECT s.player_name, s.year, s.first, f.flag FROM s LEFT JOIN f ON f.player_name = s.player_name AND f.p = s.year),
w AS (SELECT *, max(CASE WHEN flag THEN year END) OVER (PARTITION BY player_name ORDER BY year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l,
                max(CASE WHEN flag THEN year END) OVER (PARTITION BY player_name ORDER BY year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_active_year,
                list(CASE WHEN flag THEN year END) OVER (PARTITION BY player_name ORDER BY year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ys
      FROM d)
SELECT player_name, CAST(first AS INTEGER) AS first_active_year, CAST(last_active_year AS INTEGER) AS last_active_year,
       CASE WHEN year = first AND flag THEN 'New'
            WHEN year > first AND l = year - 1 AND flag = false THEN 'Retired'
            WHEN year > first AND l = year - 1 AND flag THEN 'Continued Playing'
            WHEN year > first AND l < year - 1 AND flag THEN 'Returned from Retirement'
            WHEN year > first AND l < year - 1 AND flag = false THEN 'Stayed Retired'
            ELSE 'Stale' END AS yearly_active_state,
       CASE WHEN len(list_filter(ys, lambda x: x IS NOT NULL)) > 0
            THEN CAST(list_filter(ys, lambda x: x IS NOT NULL) AS INTEGER[]) END AS years_active,
       year
FROM w
"""


def step_season(spark: SparkSession, source_dir: str, season: int) -> DataFrame:
    """Tracking snapshot ``season`` from the stored previous season (none
    before the first season) and the season's panel rows; stored and returned."""
    table = tracking_table(spark, source_dir)
    if season == FIRST_SEASON:
        previous = spark.createDataFrame([], PLAYER_TRACKING)
    else:
        previous = store.read_period(spark, table, "year", season - 1, PLAYER_TRACKING)
    rows = panel(spark, source_dir).where(F.col("current_season") == season)
    nxt = state_step(previous, rows, season, PLAYER_PANEL).select(*TRACKING_COLUMNS)
    store.write_period(nxt, table, "year", season)
    return store.read_period(spark, table, "year", season, PLAYER_TRACKING)


def player_state_step(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Store the previous season's snapshot (built by backfill), then step
    ``season`` reading only that stored season."""
    if season > FIRST_SEASON:
        rows = tracking(panel(spark, source_dir), FIRST_SEASON, season - 1).where(F.col("year") == season - 1)
        store.write_periods(rows, tracking_table(spark, source_dir), "year", [season - 1])
    return step_season(spark, source_dir, season)


PLAYER_STATE_STEP_SQL = "SELECT * FROM (" + PLAYER_STATE_BACKFILL_SQL + ") WHERE year = 2022"


def players_yearly_run(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Bring the tracking table up to ``season``, one stored season at a time.

    Seasons already stored stay as they are, also after a gap.  Each season is written as a whole folder and marked complete
    only after it commits, so a stop leaves a season missing, never
    partial, and a second run finds nothing to do.
    """
    table = tracking_table(spark, source_dir)
    have = set(store.stored_periods(spark, table, "year"))
    for missing in range(FIRST_SEASON, season + 1):
        if missing not in have:
            step_season(spark, source_dir, missing)
    return store.read_periods(spark, table, "year", PLAYER_TRACKING, range(FIRST_SEASON, season + 1))


PLAYERS_YEARLY_RUN_SQL = PLAYER_STATE_BACKFILL_SQL


def state_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year", "yearly_active_state").agg(F.count(F.lit(1)).alias("players"))


def player_state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players in each lifecycle state per season."""
    return state_counts(tracking(panel(spark, source_dir)))


PLAYER_STATE_COUNTS_SQL = ("SELECT year, yearly_active_state, count(*) AS players FROM ("
                           + PLAYER_STATE_BACKFILL_SQL + ") GROUP BY ALL")


def state_transitions(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("player_name").orderBy("year")
    pairs = rows.select("year", F.lag("yearly_active_state").over(w).alias("from_state"),
                        F.col("yearly_active_state").alias("to_state"), F.lag("year").over(w).alias("_prev"))
    return (pairs.where(F.col("_prev") == F.col("year") - 1)
                 .groupBy("year", "from_state", "to_state").agg(F.count(F.lit(1)).alias("players")))


def player_state_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season, how many players moved from each lifecycle state to each state since the season before."""
    return state_transitions(tracking(panel(spark, source_dir)))


PLAYER_STATE_TRANSITIONS_SQL = """
WITH t AS (""" + PLAYER_STATE_BACKFILL_SQL + """)
SELECT b.year, a.yearly_active_state AS from_state, b.yearly_active_state AS to_state, count(*) AS players
FROM t b JOIN t a ON a.player_name = b.player_name AND a.year = b.year - 1 GROUP BY ALL
"""


def comebacks(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("player_name").orderBy("year")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_return = F.col("yearly_active_state") == RETURNED
    out = rows.select("player_name", "year", "yearly_active_state",
                      F.lag("last_active_year").over(w).alias("previous_active"),
                      F.count(F.when(is_return, 1)).over(run).alias("comeback_number"))
    return out.where(is_return).select(
        "player_name", "year", F.col("previous_active").cast("int"),
        (F.col("year") - F.col("previous_active") - 1).cast("int").alias("seasons_missed"),
        F.col("comeback_number").cast("long"))


def player_comebacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every return from retirement, with the seasons missed and the player's comeback count so far."""
    return comebacks(tracking(panel(spark, source_dir)))


PLAYER_COMEBACKS_SQL = """
WITH t AS (""" + PLAYER_STATE_BACKFILL_SQL + """),
x AS (SELECT *, lag(last_active_year) OVER (PARTITION BY player_name ORDER BY year) AS previous_active,
             count(*) FILTER (WHERE yearly_active_state = 'Returned from Retirement')
               OVER (PARTITION BY player_name ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS comeback_number
      FROM t)
SELECT player_name, year, CAST(previous_active AS INTEGER) AS previous_active,
       CAST(year - previous_active - 1 AS INTEGER) AS seasons_missed, CAST(comeback_number AS BIGINT) AS comeback_number
FROM x WHERE yearly_active_state = 'Returned from Retirement'
"""


def tracking_csv(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    out = rows.select("player_name", "first_active_year", "last_active_year", "yearly_active_state",
                      F.coalesce(F.to_json("years_active"), F.lit("null")).alias("years_active_json"), "year")
    export_csv(out, folder)
    return read_csv(spark, folder, out.schema)


def player_tracking_csv_export(spark: SparkSession, source_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Write one season of the tracking table as CSV and read it back."""
    rows = tracking(panel(spark, source_dir), FIRST_SEASON, season).where(F.col("year") == season)
    return tracking_csv(spark, rows, f"{store_root(spark, source_dir)}/exports/players_{season}_csv")


PLAYER_TRACKING_CSV_EXPORT_SQL = """
SELECT player_name, first_active_year, last_active_year, yearly_active_state,
       coalesce(replace(CAST(to_json(years_active) AS VARCHAR), ' ', ''), 'null') AS years_active_json, year
FROM (""" + PLAYER_STATE_BACKFILL_SQL + """) WHERE year = 2022
"""

# ------------------------------------------------------------ activity history and careers

def activity_history(rows: DataFrame, start: int = FIRST_SEASON, end: int = LAST_SEASON) -> DataFrame:
    """Type 2 versions of the season flag; seasons without a row count as a
    NULL flag.  Observed seasons are one segment each and each gap one NULL
    segment, so no per-season row is materialised."""
    flags = period_flags(rows.where(F.col("current_season").between(start, end)), PLAYER_PANEL)
    w = Window.partitionBy("player_name").orderBy("current_season")
    nxt = F.lead("current_season").over(w)
    seen = flags.withColumn("_next", nxt)
    stop = F.coalesce(F.col("_next") - 1, F.lit(end))
    on = F.struct(F.col("is_active"), F.col("current_season").alias("start_season"),
                  F.col("current_season").alias("end_season"))
    gap = F.struct(F.lit(None).cast("boolean").alias("is_active"), (F.col("current_season") + 1).alias("start_season"),
                   stop.alias("end_season"))
    segments = seen.select("player_name", F.inline(F.filter(F.array(on, gap),
                                                            lambda s: s["start_season"] <= s["end_season"])))
    return collapse_runs(segments, ACTIVITY_HISTORY, end).select(
        "player_name", "is_active", "start_season", "end_season", "current_season")


def player_activity_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of each player's season activity flag over 1996-2022; a season without rows counts as
    NULL."""
    return activity_history(panel(spark, source_dir))


PLAYER_ACTIVITY_SCD_SQL = """
WITH f AS (SELECT player_name, current_season AS p, bool_or(is_active) AS flag FROM players
           WHERE current_season BETWEEN 1996 AND 2022 GROUP BY ALL),
s AS (SELECT player_name, CAST(y AS INTEGER) AS season
      FROM (SELECT player_name, min(p) AS first FROM f GROUP BY player_name) a, range(first, 2023) r(y)),
d AS (SELECT s.player_name, s.season, f.flag FROM s LEFT JOIN f ON f.player_name = s.player_name AND f.p = s.season),
c AS (SELECT *, CASE WHEN lag(season) OVER w IS NULL THEN 0
                     WHEN flag IS DISTINCT FROM lag(flag) OVER w THEN 1 ELSE 0 END AS ch
      FROM d WINDOW w AS (PARTITION BY player_name ORDER BY season)),
r AS (SELECT *, sum(ch) OVER (PARTITION BY player_name ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS run FROM c)
SELECT player_name, flag AS is_active, CAST(min(season) AS INTEGER) AS start_season,
       CAST(max(season) AS INTEGER) AS end_season, CAST(2022 AS INTEGER) AS current_season
FROM r GROUP BY player_name, run, flag
"""


def career_spans(rows: DataFrame) -> DataFrame:
    flags = period_flags(rows, PLAYER_PANEL)
    active = flags.where(F.col("is_active") == F.lit(True))
    w = Window.partitionBy("player_name").orderBy("current_season")
    breaks = active.select("player_name", (F.col("current_season") - F.lag("current_season").over(w) - 1)
                           .alias("_gap"))
    longest = breaks.groupBy("player_name").agg(F.max("_gap").alias("_longest"))
    summary = flags.groupBy("player_name").agg(
        F.min("current_season").alias("first_seen"),
        F.min(F.when(F.col("is_active") == F.lit(True), F.col("current_season"))).alias("first_active"),
        F.max(F.when(F.col("is_active") == F.lit(True), F.col("current_season"))).alias("last_active"),
        F.count(F.when(F.col("is_active") == F.lit(True), 1)).alias("seasons_active"))
    out = summary.join(longest, ["player_name"], "left")
    return out.select("player_name", F.col("first_seen").cast("int"), F.col("first_active").cast("int"),
                      F.col("last_active").cast("int"), F.col("seasons_active").cast("long"),
                      F.coalesce(F.col("_longest"), F.lit(0)).cast("int").alias("longest_break"))


def player_career_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player: first season seen, first and last active season, seasons active and the longest break."""
    return career_spans(panel(spark, source_dir))


PLAYER_CAREER_SPANS_SQL = """
WITH f AS (SELECT player_name, current_season AS p, bool_or(is_active) AS flag FROM players GROUP BY ALL),
g AS (SELECT player_name, p - lag(p) OVER (PARTITION BY player_name ORDER BY p) - 1 AS gap FROM f WHERE flag)
SELECT f.player_name, CAST(min(p) AS INTEGER) AS first_seen, CAST(min(p) FILTER (WHERE flag) AS INTEGER) AS first_active,
       CAST(max(p) FILTER (WHERE flag) AS INTEGER) AS last_active, count(*) FILTER (WHERE flag) AS seasons_active,
       CAST(coalesce((SELECT max(gap) FROM g WHERE g.player_name = f.player_name), 0) AS INTEGER) AS longest_break
FROM f GROUP BY f.player_name
"""


def state_durations(rows: DataFrame) -> DataFrame:
    """Runs of consecutive seasons a player spends in one lifecycle state.

    ``row_number`` over the player minus ``row_number`` over (player, state)
    is constant along a run, so runs are plain groups.  Windows hold one
    player's seasons at most.
    """
    w_all = Window.partitionBy("player_name").orderBy("year")
    w_state = Window.partitionBy("player_name", "yearly_active_state").orderBy("year")
    run = F.row_number().over(w_all) - F.row_number().over(w_state)
    tagged = rows.select("player_name", "yearly_active_state", "year", run.alias("_run"))
    out = tagged.groupBy("player_name", "yearly_active_state", "_run").agg(
        F.min("year").alias("start_year"), F.max("year").alias("end_year"), F.count(F.lit(1)).alias("seasons"))
    return out.select("player_name", "yearly_active_state", F.col("start_year").cast("int"),
                      F.col("end_year").cast("int"), "seasons")


def player_state_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run of consecutive seasons a player spends in one lifecycle state."""
    return state_durations(tracking(panel(spark, source_dir)))


PLAYER_STATE_DURATIONS_SQL = """
WITH t AS (""" + PLAYER_STATE_BACKFILL_SQL + """),
r AS (SELECT player_name, yearly_active_state, year,
             row_number() OVER (PARTITION BY player_name ORDER BY year)
             - row_number() OVER (PARTITION BY player_name, yearly_active_state ORDER BY year) AS run
      FROM t)
SELECT player_name, yearly_active_state, CAST(min(year) AS INTEGER) AS start_year,
       CAST(max(year) AS INTEGER) AS end_year, count(*) AS seasons
FROM r GROUP BY player_name, yearly_active_state, run
"""


def cohort_retention(rows: DataFrame, start: int = FIRST_SEASON, end: int = LAST_SEASON) -> DataFrame:
    """Players by first active season, and how many of them are active in
    that and every later season up to ``end``."""
    flags = period_flags(rows.where(F.col("current_season").between(start, end)), PLAYER_PANEL)
    active = flags.where("is_active").withColumn(
        "cohort", F.min("current_season").over(Window.partitionBy("player_name")))
    counts = active.groupBy("cohort", "current_season").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where(F.col("current_season") == F.col("cohort")).select(
        "cohort", F.col("active").alias("players"),
        F.explode(F.sequence(F.col("cohort"), F.lit(end))).alias("current_season"))
    out = sizes.join(counts, ["cohort", "current_season"], "left").withColumn(
        "active", F.coalesce("active", F.lit(0)).cast("long"))
    return out.select("cohort", (F.col("current_season") - F.col("cohort")).cast("int").alias("seasons_since"),
                      "players", "active", (F.col("active") / F.col("players")).alias("retention"))


def player_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entry season, the share of its players active in that and each later season."""
    return cohort_retention(panel(spark, source_dir))


PLAYER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT player_name, current_season AS s FROM players WHERE current_season BETWEEN 1996 AND 2022
           GROUP BY ALL HAVING bool_or(is_active)),
c AS (SELECT player_name, min(s) AS cohort FROM a GROUP BY player_name),
g AS (SELECT c.cohort, r.y, c.player_name FROM c, range(c.cohort, 2023) r(y))
SELECT g.cohort, CAST(g.y - g.cohort AS INTEGER) AS seasons_since, count(*) AS players, count(a.s) AS active,
       count(a.s) / count(*) AS retention
FROM g LEFT JOIN a ON a.player_name = g.player_name AND a.s = g.y GROUP BY g.cohort, g.y
"""

# ------------------------------------------------------------ career length

def career_survival(rows: DataFrame) -> DataFrame:
    """Share of careers longer than each number of seasons (Kaplan-Meier), with
    Greenwood's standard error.  Careers still going on count until they leave view."""
    flags = period_flags(rows.where(F.col("current_season").between(FIRST_SEASON, LAST_SEASON)), PLAYER_PANEL)
    careers = flags.where("is_active").groupBy("player_name").agg(
        F.min("current_season").alias("first"), F.max("current_season").alias("last"))
    lengths = careers.groupBy((F.col("last") - F.col("first") + 1).alias("seasons")).agg(
        F.count("*").alias("n"), F.count_if(F.col("last") < LAST_SEASON).alias("ended"))
    every = lengths.agg(F.max("seasons").alias("most")).where("most is not null").select(
        F.explode(F.sequence(F.lit(1), F.col("most"))).alias("seasons"))
    up, down = Window.orderBy("seasons"), Window.orderBy(F.desc("seasons"))  # a row for each length
    risk = every.join(lengths, "seasons", "left").select(
        "seasons", F.sum(F.coalesce("n", F.lit(0))).over(down).alias("at_risk"), F.coalesce("ended", F.lit(0)).alias("ended"))
    so_far = F.collect_list(F.struct("at_risk", "ended")).over(up)
    stays = lambda total, x: total * (1 - x["ended"] / x["at_risk"])
    doubt = lambda total, x: total + F.when(x["ended"] < x["at_risk"], x["ended"] / (x["at_risk"] * (x["at_risk"] - x["ended"])))
    out = risk.withColumn("survival", F.aggregate(so_far, F.lit(1.0), stays))
    error = F.col("survival") * F.sqrt(F.aggregate(so_far, F.lit(0.0), doubt))
    return out.select("seasons", "at_risk", "ended", "survival", F.when(F.col("survival") > 0, error).alias("std_error"))


def player_career_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """What share of careers lasts longer than one, two and more seasons, allowing for careers still going on."""
    return career_survival(panel(spark, source_dir))


PLAYER_CAREER_SURVIVAL_SQL = """
WITH c AS (SELECT player_name, max(current_season) - min(current_season) + 1 AS length, max(current_season) < 2022 AS over
           FROM players WHERE is_active AND current_season BETWEEN 1996 AND 2022 GROUP BY player_name),
r AS (SELECT CAST(s AS INTEGER) AS seasons, (SELECT count(*) FROM c WHERE length >= s) AS at_risk,
             (SELECT count(*) FROM c WHERE length = s AND over) AS ended
      FROM range(1, (SELECT max(length) FROM c) + 1) t(s)),
p AS (SELECT *, product(1 - ended / at_risk) OVER (ORDER BY seasons) AS survival,
             sum(CASE WHEN ended < at_risk THEN ended / (at_risk * (at_risk - ended)) END) OVER (ORDER BY seasons) AS doubt
      FROM r)
SELECT seasons, at_risk, ended, survival, CASE WHEN survival > 0 THEN survival * sqrt(doubt) END AS std_error FROM p
"""

# ------------------------------------------------------------ panel against box scores

def activity_reconciliation(rows: DataFrame, details: DataFrame, all_games: DataFrame) -> DataFrame:
    """Per cleaned player name and season, the panel's flag against the games played.

    Only distinct names are normalized.  Seasons in which nobody played are left out.
    """
    played = (details.where("pts is not null").select("player_name", "player_id", "game_id").distinct()
              .join(games.current_games(all_games).select("game_id", "season"), "game_id"))
    names = rows.select("player_name").union(details.select("player_name")).distinct()
    names = names.select("player_name", normalize_spacing(unicode_nfc(F.col("player_name"))).alias("name"))
    key = ["name", "season"]
    flags = (rows.join(names, "player_name").groupBy("name", F.col("current_season").alias("season"))
             .agg(any_true_flag(F.col("is_active")).alias("is_active")))
    # first by game and player, so that a name with very many rows is counted in parts
    seen = played.join(names, "player_name").groupBy(*key, "game_id").agg(F.collect_set("player_id").alias("ids"))
    counts = seen.groupBy(*key).agg(F.count("*").alias("games"), F.size(F.array_distinct(F.flatten(F.collect_set("ids"))))
                                    .cast("long").alias("player_ids"))
    seasons = played.select("season").distinct()
    both = flags.join(counts, key, "full_outer").join(seasons, "season", "left_semi")
    number = F.coalesce("games", F.lit(0))
    return both.select(F.col("name").alias("player_name"), "season", "is_active", number.alias("games"),
                       F.coalesce("player_ids", F.lit(0)).alias("player_ids"), (F.col("is_active") == (number > 0)).alias("agrees"))


def player_activity_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the panel's activity flag agrees with the games played, for each player name and season."""
    return activity_reconciliation(panel(spark, source_dir), games.details_df(spark, source_dir),
                                   games.games_df(spark, source_dir))


PLAYER_ACTIVITY_RECONCILIATION_SQL = f"""
WITH cg AS ({games.CURRENT_GAMES_SQL}),
f AS (SELECT trim(regexp_replace(nfc_normalize(player_name), '\\s+', ' ', 'g')) AS player_name, current_season AS season,
             bool_or(is_active) AS is_active FROM players GROUP BY 1, 2),
g AS (SELECT trim(regexp_replace(nfc_normalize(d.player_name), '\\s+', ' ', 'g')) AS player_name, cg.season,
             count(DISTINCT d.game_id) AS games, count(DISTINCT d.player_id) AS player_ids
      FROM game_details d JOIN cg ON cg.game_id = d.game_id WHERE d.pts IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(f.player_name, g.player_name) AS player_name, coalesce(f.season, g.season) AS season, f.is_active,
       coalesce(g.games, 0) AS games, coalesce(g.player_ids, 0) AS player_ids, f.is_active = (coalesce(g.games, 0) > 0) AS agrees
FROM f FULL JOIN g ON f.player_name = g.player_name AND f.season = g.season
WHERE coalesce(f.season, g.season) IN (SELECT season FROM g)
"""
