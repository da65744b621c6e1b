"""Forecasts: home-win probability of a game and retirement probability of
an active player, each from information available before the predicted event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.models import choose_reg, fit_and_score
from strata.operators.sequences import running_totals
from strata.plans import games as g
from strata.plans import players as p
from strata.operators.states import period_flags

TRAIN_FIRST_SEASON, TRAIN_LAST_SEASON = 2003, 2019
PREDICT_SEASONS = (2020, 2021, 2022)
RETIRE_TRAIN_LAST = 2019
RETIRE_PREDICT = (2020, 2021)


# ------------------------------------------------------------ game outcomes

def team_form(games: DataFrame) -> DataFrame:
    """Per team and game day: the team's record over every earlier day.

    Results are first summed per (team, day); running totals over days then
    exclude the day itself (so a team's other game that day is not seen),
    computed with the two-level scan so a busy team is spread over tasks.
    """
    sides = g.team_sides(games).join(
        g.decided_games(games).select("game_id", F.col("game_date_est").alias("day")), "game_id")
    daily = sides.groupBy("team_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("won"), 1)).alias("w"),
        F.sum(F.coalesce(F.col("pts_for") - F.col("pts_against"), F.lit(0))).alias("margin"),
        F.count(F.when(F.col("won") & F.col("at_home"), 1)).alias("hw"),
        F.count(F.when(F.col("at_home"), 1)).alias("hn"))
    tot = running_totals(daily, ["team_id"], [F.col("day").asc()], g.month_chunk(F.col("day")),
                         {"cn": F.col("n"), "cw": F.col("w"), "cm": F.col("margin"),
                          "chw": F.col("hw"), "chn": F.col("hn")})
    prior = lambda c, d: (F.col(c) - F.col(d))
    return tot.select("team_id", "day",
                      prior("cn", "n").alias("games_before"), prior("cw", "w").alias("wins_before"),
                      prior("cm", "margin").alias("margin_before"), prior("chw", "hw").alias("home_wins_before"),
                      prior("chn", "hn").alias("home_games_before"))


def game_features(games: DataFrame) -> DataFrame:
    cur = g.decided_games(games).select("game_id", "season", F.col("game_date_est").alias("day"),
                                        "home_team_id", "visitor_team_id", "home_team_wins")
    form = team_form(games)
    h = form.select(F.col("team_id").alias("home_team_id"), "day",
                    *[F.col(c).alias(f"h_{c}") for c in form.columns if c not in ("team_id", "day")])
    v = form.select(F.col("team_id").alias("visitor_team_id"), "day",
                    *[F.col(c).alias(f"v_{c}") for c in form.columns if c not in ("team_id", "day")])
    x = cur.join(h, ["home_team_id", "day"], "left").join(v, ["visitor_team_id", "day"], "left")
    rate = lambda w, n: (F.coalesce(F.col(w), F.lit(0)) + 1) / (F.coalesce(F.col(n), F.lit(0)) + 2)
    per = lambda m, n: F.coalesce(F.col(m), F.lit(0)) / (F.coalesce(F.col(n), F.lit(0)) + 1)
    return x.select(
        "game_id", "season", "home_team_wins",
        rate("h_wins_before", "h_games_before").alias("home_rate"),
        rate("v_wins_before", "v_games_before").alias("visitor_rate"),
        per("h_margin_before", "h_games_before").alias("home_margin"),
        per("v_margin_before", "v_games_before").alias("visitor_margin"),
        rate("h_home_wins_before", "h_home_games_before").alias("home_home_rate"),
        F.log1p(F.coalesce(F.col("h_games_before"), F.lit(0))).alias("home_experience"),
        F.log1p(F.coalesce(F.col("v_games_before"), F.lit(0))).alias("visitor_experience"))


GAME_FEATURES = ["home_rate", "visitor_rate", "home_margin", "visitor_margin", "home_home_rate",
                 "home_experience", "visitor_experience"]


def outcome_model(games: DataFrame) -> DataFrame:
    x = game_features(games)
    train = x.where(F.col("season").between(TRAIN_FIRST_SEASON, TRAIN_LAST_SEASON))
    test = x.where(F.col("season").isin(*PREDICT_SEASONS))
    train = train.cache()
    reg = choose_reg(train, GAME_FEATURES, "home_team_wins", "season", 2)
    scored = fit_and_score(train, test, GAME_FEATURES, "home_team_wins", "home_win_prob", reg)
    train.unpersist()
    return scored.select("game_id", F.col("home_win_prob").cast("double"))


def game_outcome_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the seasons 2003 to 2019, predict every decided game of 2020-2022."""
    return outcome_model(g.games_df(spark, source_dir))


# ------------------------------------------------------------ player retirement

def height_inches(h) -> F.Column:
    parts = F.split(h, "-")
    return parts.getItem(0).try_cast("int") * 12 + parts.getItem(1).try_cast("int")


def retirement_examples(panel: DataFrame) -> DataFrame:
    """One example per active (player, season s <= 2021) with label "not
    active in s + 1" and features from panel rows of seasons <= s only."""
    flags = period_flags(panel, p.PLAYER_PANEL)
    attrs = panel.groupBy("player_name", "current_season").agg(
        F.max("height").alias("height"), F.max("college").alias("college"),
        F.max("country").alias("country"), F.max("draft_year").alias("draft_year"))
    rows = flags.join(attrs, ["player_name", "current_season"], "left")
    w = Window.partitionBy("player_name").orderBy("current_season")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on = F.col("is_active") == F.lit(True)
    feats = rows.select(
        "player_name", F.col("current_season").alias("season"), "is_active",
        (F.col("current_season") - F.min("current_season").over(upto)).alias("years_seen"),
        F.count(F.when(on, 1)).over(upto).alias("seasons_active"),
        (F.lag("current_season").over(w) == F.col("current_season") - 1).alias("_prev_adjacent"),
        F.lag("is_active").over(w).alias("_prev_active"),
        F.max(F.when(~on, F.col("current_season"))).over(upto).alias("_last_off"),
        height_inches(F.col("height")).alias("height_in"),
        F.col("college").isNull().cast("double").alias("no_college"),
        (F.col("draft_year") == "Undrafted").cast("double").alias("undrafted"),
        (F.col("current_season") - F.col("draft_year").try_cast("int")).alias("since_draft"),
        F.lead("current_season").over(w).alias("_next_season"), F.lead("is_active").over(w).alias("_next_active"))
    label = F.when((F.col("_next_season") == F.col("season") + 1) & (F.col("_next_active") == F.lit(True)), 0).otherwise(1)
    out = feats.where(on & (F.col("season") <= 2021)).select(
        "player_name", "season", label.alias("label"),
        F.col("years_seen").cast("double"), F.col("seasons_active").cast("double"),
        F.coalesce((F.col("_prev_adjacent") & (F.col("_prev_active") == F.lit(True))).cast("double"), F.lit(0.0))
         .alias("active_last_season"),
        (F.col("season") - F.coalesce(F.col("_last_off"), F.col("season") - F.col("years_seen") - 1))
         .cast("double").alias("current_run"),
        F.coalesce(F.col("height_in"), F.lit(79)).cast("double").alias("height_in"),
        "no_college", F.coalesce("undrafted", F.lit(0.0)).alias("undrafted"),
        F.coalesce(F.col("since_draft"), F.col("years_seen")).cast("double").alias("since_draft"))
    return out


RETIRE_FEATURES = ["years_seen", "seasons_active", "active_last_season", "current_run", "height_in",
                   "no_college", "undrafted", "since_draft"]


def retirement_model(panel: DataFrame) -> DataFrame:
    x = retirement_examples(panel)
    train = x.where(F.col("season") <= RETIRE_TRAIN_LAST)
    test = x.where(F.col("season").isin(*RETIRE_PREDICT))
    train = train.cache()
    reg = choose_reg(train, RETIRE_FEATURES, "label", "season", 2)
    scored = fit_and_score(train, test, RETIRE_FEATURES, "label", "retire_prob", reg)
    train.unpersist()
    return scored.select("player_name", "season", F.col("retire_prob").cast("double"))


def player_retirement_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the seasons 2003 to 2019, score active players of 2020 and 2021."""
    return retirement_model(p.panel(spark, source_dir))
