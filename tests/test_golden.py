"""Hand-derived expected results on small inputs built by the tests."""

from __future__ import annotations

import datetime as dt


from builders import credits_df, details_df, games_df, panel_df, teams_df
from strata.operators.scd import ScdSpec, scd2_backfill, scd2_incremental
from strata.operators.states import state_backfill, state_step
from strata.plans import films, games, players

SAMPLE = {
    "nm0000001": [(1974, 7.0), (1976, 5.3), (1977, 6.6), (1981, 6.3)],
    "nm0000002": [(1974, 7.3), (1976, 7.6), (1980, 5.7), (1981, 5.8), (1988, 6.2), (1988, 5.9), (1989, 5.9),
                  (1990, 7.8), (1991, 6.0), (1991, 5.5), (1994, 5.2), (1996, 6.7), (1996, 6.5), (1997, 1.6),
                  (1999, 5.5), (1999, 5.5)],
}
SAMPLE_VERSIONS = {
    "nm0000001": [("average", True, 1974, 1974), ("average", False, 1975, 1975), ("bad", True, 1976, 1976),
                  ("average", True, 1977, 1977), ("average", False, 1978, 1980), ("average", True, 1981, 1981),
                  ("average", False, 1982, 2021)],
    "nm0000002": [("good", True, 1974, 1974), ("good", False, 1975, 1975), ("good", True, 1976, 1976),
                  ("good", False, 1977, 1979), ("bad", True, 1980, 1981), ("bad", False, 1982, 1987),
                  ("average", True, 1988, 1988), ("bad", True, 1989, 1989), ("good", True, 1990, 1990),
                  ("bad", True, 1991, 1991), ("bad", False, 1992, 1993), ("bad", True, 1994, 1994),
                  ("bad", False, 1995, 1995), ("average", True, 1996, 1996), ("bad", True, 1997, 1997),
                  ("bad", False, 1998, 1998), ("bad", True, 1999, 1999), ("bad", False, 2000, 2021)],
}


def sample_credits(spark):
    return credits_df(spark, [(a, y, r) for a, rows in SAMPLE.items() for y, r in rows])


def test_sample_backfill_shape(spark):
    snap = films.snapshots(sample_credits(spark)).collect()
    assert len(snap) == 96
    last = {r.actorid: r for r in snap if r.current_year == 2021}
    assert len(last["nm0000001"].films) == 4 and len(last["nm0000002"].films) == 16
    assert sum(1 for r in snap if r.actorid == "nm0000001") == 48


def test_sample_history_versions(spark):
    h = films.history_as_of(sample_credits(spark), 2021).collect()
    got = {}
    for r in sorted(h, key=lambda r: (r.actorid, r.start_year)):
        got.setdefault(r.actorid, []).append((r.quality_class, r.is_active, r.start_year, r.end_year))
    assert got == SAMPLE_VERSIONS
    assert all(r.current_year == 2021 for r in h)


def test_sample_history_from_dense_rows_agrees(spark):
    dense = films.dense_scalars(sample_credits(spark))
    spec = ScdSpec()
    a = films.history_as_of(sample_credits(spark), 2021)
    b = scd2_backfill(dense, "current_year", 2021, spec).select(*a.columns)
    assert sorted(a.collect()) == sorted(b.collect())


def test_band_edges(spark):
    rows = [("a", 2000, 8.1), ("b", 2000, 8.0), ("c", 2000, 7.0), ("d", 2000, 6.0),
            ("e", 2000, 3.7), ("e", 2000, 8.3), ("f", 2000, -1.0), ("g", 2000, None)]
    got = {r.actorid: r.quality_class for r in films.year_quality(credits_df(spark, rows)).collect()}
    assert got == {"a": "star", "b": "good", "c": "average", "d": "bad", "e": "average", "f": "bad", "g": None}


def test_null_ratings_keep_class_and_activity(spark):
    rows = [("a", 2000, 8.5), ("a", 2001, None), ("b", 2001, None)]
    snap = {(r.actorid, r.current_year): r for r in films.snapshots(credits_df(spark, rows), 1970, 2002).collect()}
    assert snap[("a", 2001)].quality_class == "star" and snap[("a", 2001)].is_active
    assert len(snap[("a", 2001)].films) == 2
    assert snap[("b", 2001)].quality_class is None and snap[("b", 2001)].is_active
    assert snap[("a", 2002)].is_active is False and snap[("a", 2002)].quality_class == "star"


def test_versions_treat_null_as_a_value(spark):
    dense = spark.createDataFrame(
        [("x", "X", "good", True, 2000), ("x", "X", None, True, 2001), ("x", "X", "good", True, 2002),
         ("y", "Y", "bad", True, 2000), ("y", "Y", "bad", True, 2002)],
        "actorid string, actor string, quality_class string, is_active boolean, current_year int")
    out = scd2_backfill(dense, "current_year", 2002).collect()
    xs = sorted(((r.quality_class, r.start_year, r.end_year) for r in out if r.actorid == "x"), key=lambda t: t[1])
    assert xs == [("good", 2000, 2000), (None, 2001, 2001), ("good", 2002, 2002)]
    ys = [(r.start_year, r.end_year) for r in out if r.actorid == "y"]
    assert ys == [(2000, 2002)]


def test_namesakes_do_not_split_each_other(spark):
    rows = [("a", 2000, 8.5, "Same Name", "F1", "tt1", 1, builders_t0()),
            ("a", 2001, 8.5, "Same Name", "F2", "tt2", 1, builders_t0()),
            ("b", 2000, 8.5, "Same Name", "F3", "tt3", 1, builders_t0()),
            ("b", 2001, 5.0, "Same Name", "F4", "tt4", 1, builders_t0())]
    h = films.history_as_of(credits_df(spark, rows), 2001).collect()
    assert [(r.start_year, r.end_year) for r in h if r.actorid == "a" and r.is_active] == [(2000, 2001)]


def builders_t0():
    from builders import T0
    return T0


def test_empty_input_keeps_schema(spark):
    empty = credits_df(spark, [])
    assert films.snapshots(empty).columns == films.SNAPSHOT_COLUMNS
    assert films.snapshots(empty).count() == 0
    assert films.history_as_of(empty, 2021).columns == films.HISTORY_COLUMNS


def test_incremental_cases(spark):
    hist = spark.createDataFrame([
        ("a", "A", "good", True, 2018, 2020, 2020),
        ("b", "B", "bad", True, 2015, 2018, 2020), ("b", "B", "good", True, 2019, 2020, 2020),
        ("d", "D", "good", False, 2020, 2020, 2020),
        ("e", "E", None, True, 2020, 2020, 2020),
        ("f", "F", None, True, 2020, 2020, 2020)], films.ACTORS_HISTORY)
    incoming = spark.createDataFrame([
        ("a", "A2", "good", True), ("b", "B2", "star", True), ("c", "C", "bad", True),
        ("e", "E", None, True), ("f", "F", "good", True)],
        "actorid string, actor string, quality_class string, is_active boolean")
    out = scd2_incremental(hist, incoming, 2021).collect()
    assert len(out) == 9 and all(r.current_year == 2021 for r in out)
    got = sorted((r.actorid, r.quality_class or "", r.is_active, r.start_year, r.end_year) for r in out)
    assert got == sorted([
        ("a", "good", True, 2018, 2021),
        ("b", "bad", True, 2015, 2018), ("b", "good", True, 2019, 2020), ("b", "star", True, 2021, 2021),
        ("c", "bad", True, 2021, 2021), ("d", "good", False, 2020, 2020), ("e", "", True, 2020, 2021),
        ("f", "", True, 2020, 2020), ("f", "good", True, 2021, 2021)])
    names = {(r.actorid, r.start_year): r.actor for r in out}
    assert names[("a", 2018)] == "A2" and names[("b", 2019)] == "B2" and names[("b", 2015)] == "B"


STATE_PANEL = [
    ("a", 1996, True), ("a", 1997, True), ("a", 1998, False), ("a", 1999, False), ("a", 2000, True),
    ("b", 1996, True), ("b", 1998, True), ("b", 1999, True), ("b", 2000, False),
    ("c", 1996, False), ("c", 1997, True), ("c", 1998, True), ("c", 1999, False), ("c", 2000, False),
]
STATES = {
    "a": ["New", "Continued Playing", "Retired", "Stayed Retired", "Returned from Retirement"],
    "b": ["New", "Stale", "Returned from Retirement", "Continued Playing", "Retired"],
    "c": ["Stale", "Stale", "Continued Playing", "Retired", "Stayed Retired"],
}
FINAL = {"a": (1996, 2000, [1996, 1997, 2000]), "b": (1996, 1999, [1996, 1998, 1999]), "c": (1996, 1998, [1997, 1998])}


def test_states_backfill(spark):
    out = state_backfill(panel_df(spark, STATE_PANEL), 1996, 2000).collect()
    by = {}
    for r in sorted(out, key=lambda r: (r.player_name, r.year)):
        by.setdefault(r.player_name, []).append(r)
    assert {k: [r.yearly_active_state for r in v] for k, v in by.items()} == STATES
    assert {k: (v[-1].first_active_year, v[-1].last_active_year, v[-1].years_active) for k, v in by.items()} == FINAL


def test_states_stepping_equals_backfill(spark):
    pan = panel_df(spark, STATE_PANEL)
    prev = spark.createDataFrame([], players.PLAYER_TRACKING)
    stepped = []
    for season in range(1996, 2001):
        prev = spark.createDataFrame(state_step(prev, pan, season).collect(), players.PLAYER_TRACKING)
        stepped += prev.collect()
    back = state_backfill(pan, 1996, 2000).select(*players.TRACKING_COLUMNS).collect()
    key = lambda r: (r.player_name, r.year)
    assert sorted(stepped, key=key) == sorted(back, key=key)


def game_inputs(spark, with_orphans=False):
    d = dt.date
    g = games_df(spark, [(1, d(2019, 11, 1), 2019, 1, 2, 1), (2, d(2019, 11, 3), 2019, 1, 2, 0),
                         (3, d(2019, 11, 5), 2019, 1, 2, 0), (4, d(2020, 11, 1), 2020, 1, 2, 1),
                         (5, d(2020, 11, 3), 2020, 1, 2, 0)])
    pts = {1: (12, 2, 15), 2: (5, 2, 15), 3: (11, 2, 15), 4: (None, 2, 4), 5: (20, 2, 4)}
    rows = []
    for gid, (p10, p11, p20) in pts.items():
        rows += [(gid, 1, 10, "Ten", p10), (gid, 1, 11, "Eleven", p11), (gid, 2, 20, "Twenty", p20)]
    if with_orphans:
        rows += [(98, 1, 30, "Thirty", 40), (99, 2, 30, "Thirty", 40)]
    return details_df(spark, rows), g, teams_df(spark)


def test_multi_level_totals(spark):
    det, g, t = game_inputs(spark)
    lv = games.multi_level_totals(games.enrich(det, g, t)).collect()
    assert len(lv) == 11
    team1 = [r for r in lv if r.grouping_id == 5 and r.team_id == 1][0]
    assert team1.total_team_wins == 2 and team1.total_player_wins == 4
    assert games.top_team(games.multi_level_totals(games.enrich(det, g, t))).collect()[0][:] == (2, "Twos", 3)
    home = games.multi_level_totals(games.enrich(det, g, t, wins="home"))
    assert games.top_team(home).collect()[0][:] == (1, "Ones", 2)


def test_leaders_ignore_missing_game_totals_for_team_question(spark):
    det, g, t = game_inputs(spark, with_orphans=True)
    lv = games.multi_level_totals(games.enrich(det, g, t))
    assert games.top_player_team(lv).collect()[0][:] == ("Twenty", 20, 2, 53)
    top_season = games.top_player_season(lv, ["player_id", "season", "total_points"]).collect()[0]
    assert top_season[:] == (30, None, 80)
    det2, g2, t2 = game_inputs(spark)
    lv2 = games.multi_level_totals(games.enrich(det2, g2, t2))
    assert games.top_player_season(lv2, ["player_id", "season", "total_points"]).collect()[0][:] == (20, 2019, 45)


def test_rolling_and_best_stretch(spark):
    det, g, _ = game_inputs(spark)
    tg = games.team_games(det, g)
    rw = games.rolling_wins(tg, 2).collect()
    seq = {t: [r.wins_in_window for r in sorted((r for r in rw if r.team_id == t), key=lambda r: r.game_id)]
           for t in (1, 2)}
    assert seq == {1: [1, 1, 0, 1, 1], 2: [0, 1, 2, 1, 1]}
    assert games.best_stretch(games.rolling_wins(tg, 2)).collect()[0][:] == (2, 2)


def test_islands_and_streaks(spark):
    det, g, _ = game_inputs(spark)
    isl = games.scoring_islands(games.scored_rows(det, g))
    p10 = sorted((r.game_id, r.island) for r in isl.collect() if r.player_id == 10)
    assert p10 == [(1, 0), (2, 1), (3, 1), (5, 1)]
    got = {r.player_id: r.streak_length for r in games.longest_streaks(isl).collect()}
    assert got == {10: 2, 11: 0, 20: 3}
    got = {r.player_id: r.streak_length for r in games.longest_streaks(isl, count_breaker=True).collect()}
    assert got == {10: 3, 11: 1, 20: 3}


def test_increment_is_closed_plus_three_branches(spark, data_root):
    import os

    from strata.operators.scd import scd2_changed, scd2_new, scd2_split, scd2_unchanged

    facts = films.credits(spark, os.path.join(data_root, "odd"))
    hist = films.history_as_of(facts, 2020)
    incoming = films.snapshot_of(facts, 2021).select("actorid", "actor", "quality_class", "is_active")
    fused = scd2_incremental(hist, incoming, 2021).drop("current_year")
    open_v, closed = scd2_split(hist, 2020)
    cols = fused.columns
    parts = (closed.select(*cols).unionByName(scd2_unchanged(open_v, incoming, 2021))
             .unionByName(scd2_changed(open_v, incoming, 2021)).unionByName(scd2_new(open_v, incoming, 2021)))
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(parts.collect(), key=key) == sorted(fused.collect(), key=key)
