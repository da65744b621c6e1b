"""Reruns over changed inputs, bounds of estimates, and edge cases of value checks."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import approx_distinct
from strata.plans import games
from strata.sources import store

ROWS = T.StructType([T.StructField("id", T.LongType()), T.StructField("year", T.IntegerType())])


def test_a_rerun_empties_a_period_without_rows(spark, scratch):
    table = f"{scratch}/table"
    store.write_periods(spark.createDataFrame([(1, 2000), (2, 2001)], ROWS), table, "year", [2000, 2001])
    store.write_periods(spark.createDataFrame([(3, 2001)], ROWS), table, "year", [2000, 2001])
    assert store.stored_periods(spark, table, "year") == [2000, 2001]
    assert [tuple(r) for r in store.read_periods(spark, table, "year", ROWS).collect()] == [(3, 2001)]


def test_estimates_hold_for_thousands_of_small_groups(spark):
    rows = spark.range(5000 * 15).select((F.col("id") % 5000).alias("g"), F.xxhash64("id").alias("v"))
    counts = rows.groupBy("g").agg(approx_distinct("v").alias("n"))
    assert counts.where(F.abs(F.col("n") - 15) > 0.75).count() == 0


def test_sequences_store_only_the_columns_they_use(spark, data_root):
    rows = games.scored_rows(games.details_df(spark, f"{data_root}/sf0.001"), games.games_df(spark, f"{data_root}/sf0.001"))
    assert set(rows.columns) == {"player_id", "player_name", "game_id", "team_id", "pts", "game_date"}
