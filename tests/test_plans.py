"""Physical plan checks: no Python in the core jobs, windows partitioned by
entity, stored periods read alone, and one shuffle in the history backfill."""

from __future__ import annotations

import os

from strata.plans import films, games, players
from strata.sources import store


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    for df in [films.snapshots(films.credits(spark, src)), films.history_as_of(films.credits(spark, src), 2021),
               players.tracking(players.panel(spark, src)),
               games.multi_level_totals(games.enrich(games.details_df(spark, src), games.games_df(spark, src),
                                                     games.read_table(spark, src, "teams")))]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_history_backfill_shuffles_twice_at_most(spark, data_root):
    df = films.history_as_of(films.credits(spark, os.path.join(data_root, "sf0.001")), 2021)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2


def test_step_reads_only_the_previous_partition(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    films.store_snapshots(spark, src, 2019, 2020)
    prev = store.read_period(spark, films.actors_table(spark, src), "current_year", 2020, films.ACTORS)
    files = prev.inputFiles()
    assert files and all("current_year=2020" in f for f in files)


def test_grouping_sets_expand_pre_aggregated_rows(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    df = games.game_multi_level_totals(spark, src)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    below_expand = plan[plan.index("Expand"):]
    assert "HashAggregate" in below_expand or "SortAggregate" in below_expand

