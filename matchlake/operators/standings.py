"""Standings and expected-goals analysis: the project's own questions.

Which teams score more or fewer goals than expected, and how do real points
compare with the points their chances were worth? Every figure here is a
grouped aggregate over per-team match rows: each match becomes two rows (one
per side) with ``inline``, so no self-join is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import competition_rank, starts_with_finished
from matchlake.operators.predictions import with_both_sides

MAX_GOALS = 20  # Poisson score grid runs 0..MAX_GOALS for each side.
RANK_SCORES = ["points", "goal_diff", "goals_for"]


def with_predictions(matches: DataFrame, chosen: DataFrame) -> DataFrame:
    """Attach each side's chosen prediction (null when unscored) to match rows."""
    return with_both_sides(matches, chosen, "xg_home", "xg_away")


def _points(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def team_rows(matches: DataFrame,
              keep: tuple[str, ...] = ("idfixture", "idleague", "season", "kickoff_ts")) -> DataFrame:
    """Two rows per match, one per side: own and opposing goals (and xG when present)."""
    has_xg = "xg_home" in matches.columns
    def side(team, opp, gf, ga, xf, xa, home):
        fields = [F.col(team).alias("idteam"), F.col(opp).alias("opponent"),
                  F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"),
                  F.lit(home).alias("is_home")]
        if has_xg:
            fields += [F.col(xf).alias("xg_for"), F.col(xa).alias("xg_against")]
        return F.struct(*fields)
    home = side("idhometeam", "idawayteam", "goalshometeam", "goalsawayteam", "xg_home", "xg_away", True)
    away = side("idawayteam", "idhometeam", "goalsawayteam", "goalshometeam", "xg_away", "xg_home", False)
    kept = [c for c in keep if c in matches.columns]
    rows = matches.select(*kept, F.inline(F.array(home, away)))
    return rows.withColumn("points", _points(F.col("goals_for"), F.col("goals_against")))


def league_table(results: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals, points and competition rank per league and season."""
    rows = team_rows(results)
    agg = rows.groupBy("idleague", "season", "idteam").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("points") == 3).alias("won"),
        F.count_if(F.col("points") == 1).alias("drawn"),
        F.count_if(F.col("points") == 0).alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"))
    agg = agg.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    ranked = competition_rank(agg, ["idleague", "season"], RANK_SCORES)
    return ranked.select("idleague", "season", "idteam", "played", "won", "drawn", "lost",
                         "goals_for", "goals_against", "goal_diff", "points", "rank")


def matchweek_start(kickoff_ts: Column) -> Column:
    """The Tuesday opening the Tuesday-to-Monday week of the kick-off's UTC date."""
    d = F.to_date(kickoff_ts)
    return F.date_sub(F.next_day(d, "Tue"), 7)


def standings_by_round(results: DataFrame) -> DataFrame:
    """Cumulative table after every matchweek of each competition and season.

    A competition's weeks form a short array (bounded by the calendar), and so
    do a team's weekly sums. They are joined once; each week from the team's
    first on then adds up the sums so far.
    """
    rows = team_rows(results.withColumn("week_start", matchweek_start(F.col("kickoff_ts"))),
                     keep=("idleague", "season", "week_start"))
    weekly = rows.groupBy("idleague", "season", "idteam", "week_start").agg(
        F.count(F.lit(1)).alias("w_played"), F.sum("points").alias("w_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("w_gd"),
        F.sum("goals_for").alias("w_gf"))
    weeks = (weekly.groupBy("idleague", "season")
             .agg(F.array_sort(F.collect_set("week_start")).alias("weeks")))
    teams = weekly.groupBy("idleague", "season", "idteam").agg(
        F.min("week_start").alias("first_week"),
        F.collect_list(F.struct("week_start", "w_played", "w_points", "w_gd", "w_gf")).alias("by_week"))
    grid = (teams.join(weeks, ["idleague", "season"], "inner")
            .select("idleague", "season", "idteam", "by_week",
                    F.explode(F.filter("weeks", lambda w: w >= F.col("first_week"))).alias("week_start"))
            .withColumn("so_far", F.filter("by_week", lambda w: w["week_start"] <= F.col("week_start"))))

    def total(name: str) -> Column:
        return F.aggregate("so_far", F.lit(0).cast("bigint"), lambda total, w: total + w[name])

    cum = grid.select("idleague", "season", "idteam", "week_start", total("w_played").alias("played"),
                      total("w_points").alias("points"), total("w_gd").alias("goal_diff"),
                      total("w_gf").alias("goals_for"))
    return competition_rank(cum, ["idleague", "season", "week_start"], RANK_SCORES).select(
        "idleague", "season", "idteam", "week_start", "played", "points", "goal_diff",
        "goals_for", "rank")


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every pair that met, smaller team id first, whoever was at home."""
    a_home = F.col("idhometeam") < F.col("idawayteam")
    pair = results.select(
        F.least("idhometeam", "idawayteam").alias("team_a"),
        F.greatest("idhometeam", "idawayteam").alias("team_b"),
        F.when(a_home, F.col("goalshometeam")).otherwise(F.col("goalsawayteam")).alias("ga"),
        F.when(a_home, F.col("goalsawayteam")).otherwise(F.col("goalshometeam")).alias("gb"))
    return pair.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("gb") > F.col("ga")).alias("b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("a_goals"), F.sum("gb").cast("bigint").alias("b_goals"))


def home_advantage(results_xg: DataFrame) -> DataFrame:
    """Shares of home wins, draws and away wins, and average goals and xG per side."""
    n = F.count(F.lit(1))
    both = F.col("xg_home").isNotNull() & F.col("xg_away").isNotNull()
    return results_xg.groupBy("idleague", "season").agg(
        n.alias("matches"),
        (F.count_if(F.col("goalshometeam") > F.col("goalsawayteam")) / n).alias("home_win_share"),
        (F.count_if(F.col("goalshometeam") == F.col("goalsawayteam")) / n).alias("draw_share"),
        (F.count_if(F.col("goalshometeam") < F.col("goalsawayteam")) / n).alias("away_win_share"),
        F.avg(F.col("goalshometeam").cast("double")).alias("avg_home_goals"),
        F.avg(F.col("goalsawayteam").cast("double")).alias("avg_away_goals"),
        F.avg(F.when(both, F.col("xg_home"))).alias("avg_home_xg"),
        F.avg(F.when(both, F.col("xg_away"))).alias("avg_away_xg"))


def goals_vs_expected(results_xg: DataFrame) -> DataFrame:
    """Goals and xG, for and against, per competition, season and team.

    xG sums run over matches where both sides were scored, so both figures
    compare like with like.
    """
    rows = team_rows(results_xg)
    both = F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull()
    return rows.groupBy("idleague", "season", "idteam").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.count_if(both).alias("xg_matches"),
        F.coalesce(F.sum(F.when(both, F.col("xg_for"))), F.lit(0.0)).alias("xg_for"),
        F.coalesce(F.sum(F.when(both, F.col("xg_against"))), F.lit(0.0)).alias("xg_against"))


def _poisson_pmf(lam: Column) -> Column:
    # P(k) = exp(-lambda) lambda^k / k! for k = 0..MAX_GOALS; 0^0 is 1.
    fact = F.array(*[F.lit(float(math.factorial(k))) for k in range(MAX_GOALS + 1)])
    return F.transform(F.sequence(F.lit(0), F.lit(MAX_GOALS)),
                       lambda k: F.exp(-lam) * F.pow(lam, k) / F.get(fact, k))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def _below(p: Column) -> Column:
    # below[i] = P(X < i) = p[0] + ... + p[i-1]
    return F.transform(p, lambda _, i: F.aggregate(F.slice(p, 1, i), F.lit(0.0),
                                                   lambda acc, x: acc + x))


def outcome_probabilities(results_xg: DataFrame) -> DataFrame:
    """Win, draw and loss chances under independent Poisson scores with the xG as means.

    Negative xG counts as 0; each side's goals are truncated to 0..20 and the
    probabilities are not renormalised. Expected points are 3 p(win) + p(draw).
    """
    both = results_xg.where(F.col("xg_home").isNotNull() & F.col("xg_away").isNotNull())
    lam_h = F.greatest(F.col("xg_home"), F.lit(0.0))
    lam_a = F.greatest(F.col("xg_away"), F.lit(0.0))
    probs = both.select(
        "idfixture", "idleague", "season", "idhometeam", "idawayteam",
        "goalshometeam", "goalsawayteam",
        lam_h.alias("lambda_home"), lam_a.alias("lambda_away"),
        _poisson_pmf(lam_h).alias("_ph"), _poisson_pmf(lam_a).alias("_pa"))
    out = probs.select(
        "*",
        _dot(F.col("_ph"), _below(F.col("_pa"))).alias("p_home"),
        _dot(F.col("_ph"), F.col("_pa")).alias("p_draw"),
        _dot(F.col("_pa"), _below(F.col("_ph"))).alias("p_away")).drop("_ph", "_pa")
    return out.withColumn("xp_home", 3 * F.col("p_home") + F.col("p_draw")) \
              .withColumn("xp_away", 3 * F.col("p_away") + F.col("p_draw"))


def points_vs_expected(probabilities: DataFrame) -> DataFrame:
    """Real points against expected points per competition, season and team."""
    home = F.struct(F.col("idhometeam").alias("idteam"),
                    _points(F.col("goalshometeam"), F.col("goalsawayteam")).alias("pts"),
                    F.col("xp_home").alias("xp"))
    away = F.struct(F.col("idawayteam").alias("idteam"),
                    _points(F.col("goalsawayteam"), F.col("goalshometeam")).alias("pts"),
                    F.col("xp_away").alias("xp"))
    rows = probabilities.select("idleague", "season", F.inline(F.array(home, away)))
    return (rows.groupBy("idleague", "season", "idteam")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("pts").cast("bigint").alias("points"),
                 F.sum("xp").alias("expected_points"))
            .withColumn("diff", F.col("points") - F.col("expected_points")))


def xg_over_under(results_xg: DataFrame, top: int = 10, min_matches: int = 5) -> DataFrame:
    """The ``top`` teams per competition and season most above and most below their xG."""
    rows = team_rows(results_xg).where(F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull())
    per = (rows.groupBy("idleague", "season", "idteam")
           .agg(F.count(F.lit(1)).alias("xg_matches"),
                F.sum("goals_for").cast("bigint").alias("goals"),
                F.sum("xg_for").alias("xg_for"))
           .where(F.col("xg_matches") >= min_matches)
           .withColumn("delta", F.col("goals") - F.col("xg_for")))
    out = []
    for direction, order in (("over", F.col("delta").desc()), ("under", F.col("delta").asc())):
        w = Window.partitionBy("idleague", "season").orderBy(order, F.col("idteam"))
        out.append(per.withColumn("position", F.row_number().over(w))
                   .where(F.col("position") <= top)
                   .withColumn("direction", F.lit(direction)))
    return out[0].unionByName(out[1]).select(
        "idleague", "season", "direction", "position", "idteam", "xg_matches", "goals", "xg_for",
        "delta")


def team_form(results_xg: DataFrame, games: int = 5,
              within: tuple[str, ...] = ()) -> DataFrame:
    """Points, goals and xG over each team's last ``games`` matches, after every match.

    ``within`` names columns (such as competition and season) that restart
    the window: form then counts only earlier matches sharing those values.
    """
    rows = team_rows(results_xg)
    w = (Window.partitionBy(*within, "idteam").orderBy("kickoff_ts", "idfixture")
         .rowsBetween(-(games - 1), 0))
    return rows.select(
        *within, "idteam", "idfixture", "kickoff_ts",
        F.count(F.lit(1)).over(w).cast("int").alias("games"),
        F.sum("points").over(w).cast("bigint").alias("points_last5"),
        F.sum("goals_for").over(w).cast("bigint").alias("goals_for_last5"),
        F.sum("goals_against").over(w).cast("bigint").alias("goals_against_last5"),
        F.sum("xg_for").over(w).alias("xg_for_last5"))


def shot_conversion(team_match_rows: DataFrame) -> DataFrame:
    """Goals per shot, per shot on goal, and shot totals per team and season, which the rows carry."""
    rows = team_match_rows.where(F.col("goals").isNotNull())
    def ratio(den: str) -> Column:
        num = F.sum(F.when(F.col(den).isNotNull(), F.col("goals")))
        d = F.sum(F.col(den))
        return F.when(d > 0, num / d)
    return rows.groupBy("season", "idteam").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.coalesce(F.sum("totalshots"), F.lit(0)).cast("bigint").alias("shots"),
        F.coalesce(F.sum("shotsongoal"), F.lit(0)).cast("bigint").alias("shots_on_goal"),
        F.coalesce(F.sum("shotsinsidebox"), F.lit(0)).cast("bigint").alias("shots_inside"),
        ratio("totalshots").alias("goals_per_shot"),
        ratio("shotsongoal").alias("goals_per_on_goal"))


def weekly_fixture_windows(current: DataFrame, first_run: str = "2021-01-05",
                           last_run: str = "2024-06-04") -> DataFrame:
    """Fixtures per weekly run's 14-day window (run day - 7 .. run day + 6) and competition.

    A date lies in the windows of exactly two consecutive Tuesdays, computed
    directly from the date, so no run-day table has to be joined.
    """
    d = F.try_to_date(F.substring("date", 1, 10))
    first_tuesday = F.next_day(F.date_sub(d, 7), "Tue")  # first Tuesday >= d - 6
    runs = F.array(first_tuesday, F.date_add(first_tuesday, 7))
    rows = (current.select("idleague", "status", F.explode(runs).alias("run_day"))
            .where(F.col("run_day").between(F.lit(first_run).cast("date"),
                                            F.lit(last_run).cast("date"))))
    return (rows.groupBy("run_day", "idleague")
            .agg(F.count(F.lit(1)).alias("fixtures"),
                 F.count_if(starts_with_finished("status")).alias("finished"))
            .select("run_day", F.date_sub("run_day", 7).alias("window_start"),
                    F.date_add("run_day", 6).alias("window_end"), "idleague", "fixtures",
                    "finished"))
