"""What each feed delivered on each day, and what that means for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.schemas import ACTOR_FILMS, GAMES, column_names
from strata.sources.tables import read_table


def delivery_report(rows: DataFrame, feed: str, keys: Sequence[str], period: str, delivered: str = "ingested_at") -> DataFrame:
    """Per delivery day: all rows, new keys, corrections, exact repeats, and the first
    period to restate, counting the periods that a record leaves.

    Repeats are collapsed before anything else, so a row sent very often costs little.
    """
    content = [c for c in rows.columns if c != delivered]
    day = F.to_date(delivered).alias("delivery_date")
    sent = rows.groupBy(*content, day).agg(F.count("*").alias("rows"))
    first = sent.groupBy(*content).agg(F.min("delivery_date").alias("delivery_date"))
    of_key = Window.partitionBy(*keys).orderBy("delivery_date")  # days count whole, so rows of one day see each other
    arrived = first.select(
        "delivery_date", F.min(period).over(of_key).alias("restate_from"),
        (F.row_number().over(of_key) == 1).cast("long").alias("is_new"))
    by_day = arrived.groupBy("delivery_date").agg(
        F.count("*").alias("contents"), F.sum("is_new").alias("new_keys"), F.min("restate_from").alias("restate_from"))
    total = sent.groupBy("delivery_date").agg(F.sum("rows").alias("rows"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    return total.join(by_day, "delivery_date", "left").select(
        F.lit(feed).alias("feed"), "delivery_date", "rows", number("new_keys").alias("new_keys"),
        (number("contents") - number("new_keys")).alias("corrections"), (F.col("rows") - number("contents")).alias("repeats"),
        "restate_from")


def feed_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """New records, corrections and repeats of the credit and game feeds by delivery day, and from which year
    or season on stored tables need restating."""
    films = delivery_report(read_table(spark, source_dir, "actor_films"), "actor_films", ["actorid", "filmid"], "year")
    return films.unionByName(delivery_report(read_table(spark, source_dir, "games"), "games", ["game_id"], "season"))


def _report_sql(feed: str, columns: list[str], keys: str, period: str) -> str:
    content = ", ".join(c for c in columns if c != "ingested_at")
    return f"""
SELECT '{feed}' AS feed, r.d AS delivery_date, r.rows, coalesce(k.n, 0) AS new_keys,
       coalesce(c.n, 0) - coalesce(k.n, 0) AS corrections, r.rows - coalesce(c.n, 0) AS repeats, m.restate_from
FROM (SELECT CAST(ingested_at AS DATE) AS d, count(*) AS rows FROM {feed} GROUP BY 1) r
LEFT JOIN (SELECT d, count(*) AS n FROM {feed}_contents GROUP BY d) c ON c.d = r.d
LEFT JOIN (SELECT d, count(*) AS n FROM (SELECT {keys}, min(d) AS d FROM {feed}_contents GROUP BY {keys}) GROUP BY d) k ON k.d = r.d
LEFT JOIN (SELECT a.d, min(b.{period}) AS restate_from FROM {feed}_contents a JOIN {feed}_contents b
           ON {" AND ".join(f"a.{x.strip()} IS NOT DISTINCT FROM b.{x.strip()}" for x in keys.split(","))} AND b.d <= a.d
           GROUP BY a.d) m ON m.d = r.d""", f"""
{feed}_contents AS (SELECT {content}, CAST(min(ingested_at) AS DATE) AS d FROM {feed} GROUP BY {content})"""


_FILMS = _report_sql("actor_films", column_names(ACTOR_FILMS), "actorid, filmid", "year")
_GAMES = _report_sql("games", column_names(GAMES), "game_id", "season")
FEED_DELIVERY_REPORT_SQL = f"WITH {_FILMS[1]}, {_GAMES[1]} {_FILMS[0]} UNION ALL {_GAMES[0]}"
