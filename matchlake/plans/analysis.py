"""Standings and expected-goals reports over the current state of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import predictions, standings, strengths
from matchlake.plans.shared import LakeViews, with_lake_views


def goals_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    """Goals and expected goals, for and against, per competition, season and team."""
    return standings.goals_vs_expected(LakeViews(spark, root).results_with_statistics_xg)


def league_table(spark: SparkSession, root: str) -> DataFrame:
    """Standings per competition and season: 3 points a win, 1 a draw, with rank."""
    return standings.league_table(LakeViews(spark, root).results)


def standings_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative points and rank of every team after each matchweek."""
    return standings.standings_by_round(LakeViews(spark, root).results)


def match_outcome_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Poisson win, draw and loss chances of each match from both sides' xG."""
    probs = standings.outcome_probabilities(LakeViews(spark, root).results_with_statistics_xg)
    return probs.select("idfixture", "lambda_home", "lambda_away", "p_home", "p_draw", "p_away",
                        "xp_home", "xp_away")


def points_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    """Real points against expected points per competition, season and team."""
    probs = standings.outcome_probabilities(LakeViews(spark, root).results_with_statistics_xg)
    return standings.points_vs_expected(probs)


def xg_over_under_performers(spark: SparkSession, root: str) -> DataFrame:
    """Top ten teams per competition and season above and below their xG."""
    return standings.xg_over_under(LakeViews(spark, root).results_with_statistics_xg)


def team_form_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Each team's points, goals and xG over its last five matches, after every match."""
    v = LakeViews(spark, root)
    return standings.team_form(standings.with_predictions(v.results, v.chosen_predictions))


def team_form_by_competition(spark: SparkSession, root: str) -> DataFrame:
    """Form over the last five matches, restarted for every competition and season."""
    v = LakeViews(spark, root)
    return standings.team_form(standings.with_predictions(v.results, v.chosen_predictions),
                               within=("idleague", "season"))


def team_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence of every team per competition and season, adjusted for its opponents."""
    return strengths.team_strengths(LakeViews(spark, root).results)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record of every pair of teams that met."""
    return standings.head_to_head(LakeViews(spark, root).results)


def home_advantage_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Home and away win shares, goals and xG per competition and season."""
    v = LakeViews(spark, root)
    return standings.home_advantage(standings.with_predictions(v.results, v.chosen_predictions))


def shot_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Goals per shot and per shot on goal per team and season."""
    v = LakeViews(spark, root)
    return standings.shot_conversion(v.team_match_seasons)


def xg_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Real against predicted goals in bins of 0.25 expected goals."""
    v = LakeViews(spark, root)
    rows = (v.team_match.where(F.col("goals").isNotNull())
            .join(v.chosen_predictions, ["idfixture", "idteam"], "inner"))
    return predictions.xg_calibration(rows)


def validation_mse(spark: SparkSession, root: str) -> DataFrame:
    """MSE of the landed predictions on the validation split, with the mean baseline."""
    v = LakeViews(spark, root)
    return predictions.validation_mse(v.labelled, v.chosen_predictions)


def weekly_fixture_windows(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures and finished fixtures per weekly run's request window and competition."""
    return standings.weekly_fixture_windows(LakeViews(spark, root).current_fixtures)


# DuckDB check SQL for the reports above, over the landed tables.

_TEAM_ROWS = """
team_rows AS (
  SELECT idfixture, idleague, season, kickoff_ts, idhometeam AS idteam,
    goalshometeam AS gf, goalsawayteam AS ga, xg_home AS xf, xg_away AS xa FROM {src}
  UNION ALL
  SELECT idfixture, idleague, season, kickoff_ts, idawayteam, goalsawayteam, goalshometeam,
    xg_away, xg_home FROM {src}),
"""

GOALS_VS_EXPECTED_SQL = with_lake_views("," + _TEAM_ROWS.format(src="stats_results_xg") + """
  x AS (SELECT 1)
  SELECT idleague, season, idteam, count(*) AS matches, sum(gf) AS goals_for,
    sum(ga) AS goals_against,
    count(*) FILTER (xf IS NOT NULL AND xa IS NOT NULL) AS xg_matches,
    coalesce(sum(xf) FILTER (xf IS NOT NULL AND xa IS NOT NULL), 0) AS xg_for,
    coalesce(sum(xa) FILTER (xf IS NOT NULL AND xa IS NOT NULL), 0) AS xg_against
  FROM team_rows GROUP BY 1, 2, 3""")

LEAGUE_TABLE_SQL = with_lake_views("," + _TEAM_ROWS.format(src="results_xg") + """
  t AS (
    SELECT idleague, season, idteam, count(*) AS played,
      count(*) FILTER (gf > ga) AS won, count(*) FILTER (gf = ga) AS drawn,
      count(*) FILTER (gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against,
      sum(gf) - sum(ga) AS goal_diff,
      3 * count(*) FILTER (gf > ga) + count(*) FILTER (gf = ga) AS points
    FROM team_rows GROUP BY 1, 2, 3)
  SELECT *, rank() OVER (PARTITION BY idleague, season
      ORDER BY points DESC, goal_diff DESC, goals_for DESC) AS rank FROM t""")

HEAD_TO_HEAD_SQL = with_lake_views("""
  SELECT least(idhometeam, idawayteam) AS team_a, greatest(idhometeam, idawayteam) AS team_b,
    count(*) AS meetings,
    count(*) FILTER ((idhometeam < idawayteam AND goalshometeam > goalsawayteam)
                  OR (idhometeam > idawayteam AND goalsawayteam > goalshometeam)) AS a_wins,
    count(*) FILTER ((idhometeam < idawayteam AND goalshometeam < goalsawayteam)
                  OR (idhometeam > idawayteam AND goalsawayteam < goalshometeam)) AS b_wins,
    count(*) FILTER (goalshometeam = goalsawayteam) AS draws,
    sum(CASE WHEN idhometeam < idawayteam THEN goalshometeam ELSE goalsawayteam END) AS a_goals,
    sum(CASE WHEN idhometeam < idawayteam THEN goalsawayteam ELSE goalshometeam END) AS b_goals
  FROM results GROUP BY 1, 2""")

HOME_ADVANTAGE_BY_LEAGUE_SQL = with_lake_views("""
  SELECT idleague, season, count(*) AS matches,
    count(*) FILTER (goalshometeam > goalsawayteam) / count(*) AS home_win_share,
    count(*) FILTER (goalshometeam = goalsawayteam) / count(*) AS draw_share,
    count(*) FILTER (goalshometeam < goalsawayteam) / count(*) AS away_win_share,
    avg(goalshometeam) AS avg_home_goals, avg(goalsawayteam) AS avg_away_goals,
    avg(xg_home) FILTER (xg_home IS NOT NULL AND xg_away IS NOT NULL) AS avg_home_xg,
    avg(xg_away) FILTER (xg_home IS NOT NULL AND xg_away IS NOT NULL) AS avg_away_xg
  FROM results_xg GROUP BY 1, 2""")

_PROBABILITIES = """
probs AS (
  SELECT m.*, greatest(xg_home, 0) AS lambda_home, greatest(xg_away, 0) AS lambda_away
  FROM stats_results_xg m WHERE xg_home IS NOT NULL AND xg_away IS NOT NULL),
grid AS (
  SELECT p.idfixture, i.i, j.j,
    exp(-lambda_home) * pow(lambda_home, i.i) / gamma(i.i + 1)
      * exp(-lambda_away) * pow(lambda_away, j.j) / gamma(j.j + 1) AS p
  FROM probs p, range(0, 21) AS i(i), range(0, 21) AS j(j)),
outcome AS (
  SELECT p.idfixture, p.idleague, p.season, p.idhometeam, p.idawayteam, p.goalshometeam,
    p.goalsawayteam, p.lambda_home, p.lambda_away,
    sum(g.p) FILTER (g.i > g.j) AS p_home, sum(g.p) FILTER (g.i = g.j) AS p_draw,
    sum(g.p) FILTER (g.i < g.j) AS p_away
  FROM probs p JOIN grid g USING (idfixture) GROUP BY ALL),
"""

MATCH_OUTCOME_PROBABILITIES_SQL = with_lake_views("," + _PROBABILITIES + """
  x AS (SELECT 1)
  SELECT idfixture, lambda_home, lambda_away, p_home, p_draw, p_away,
    3 * p_home + p_draw AS xp_home, 3 * p_away + p_draw AS xp_away FROM outcome""")

POINTS_VS_EXPECTED_SQL = with_lake_views("," + _PROBABILITIES + """
  rows AS (
    SELECT idleague, season, idhometeam AS idteam,
      CASE WHEN goalshometeam > goalsawayteam THEN 3 WHEN goalshometeam = goalsawayteam THEN 1
           ELSE 0 END AS pts, 3 * p_home + p_draw AS xp FROM outcome
    UNION ALL
    SELECT idleague, season, idawayteam,
      CASE WHEN goalsawayteam > goalshometeam THEN 3 WHEN goalshometeam = goalsawayteam THEN 1
           ELSE 0 END, 3 * p_away + p_draw FROM outcome)
  SELECT idleague, season, idteam, count(*) AS matches, sum(pts) AS points,
    sum(xp) AS expected_points, sum(pts) - sum(xp) AS diff FROM rows GROUP BY 1, 2, 3""")

XG_OVER_UNDER_PERFORMERS_SQL = with_lake_views("," + _TEAM_ROWS.format(src="stats_results_xg") + """
  per AS (
    SELECT idleague, season, idteam, count(*) AS xg_matches, sum(gf) AS goals,
      sum(xf) AS xg_for, sum(gf) - sum(xf) AS delta
    FROM team_rows WHERE xf IS NOT NULL AND xa IS NOT NULL GROUP BY 1, 2, 3
    HAVING count(*) >= 5),
  ranked AS (
    SELECT *, 'over' AS direction, row_number() OVER (PARTITION BY idleague, season
        ORDER BY delta DESC, idteam) AS position FROM per
    UNION ALL
    SELECT *, 'under', row_number() OVER (PARTITION BY idleague, season
        ORDER BY delta ASC, idteam) FROM per)
  SELECT idleague, season, direction, position, idteam, xg_matches, goals, xg_for, delta
  FROM ranked WHERE position <= 10""")

TEAM_FORM_ROLLING_SQL = with_lake_views("," + _TEAM_ROWS.format(src="results_xg") + """
  w AS (SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts FROM team_rows)
  SELECT idteam, idfixture, kickoff_ts,
    count(*) OVER win AS games, sum(pts) OVER win AS points_last5,
    sum(gf) OVER win AS goals_for_last5, sum(ga) OVER win AS goals_against_last5,
    sum(xf) OVER win AS xg_for_last5
  FROM w WINDOW win AS (PARTITION BY idteam ORDER BY kickoff_ts, idfixture
                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""")

TEAM_FORM_BY_COMPETITION_SQL = with_lake_views("," + _TEAM_ROWS.format(src="results_xg") + """
  w AS (SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts FROM team_rows)
  SELECT idleague, season, idteam, idfixture, kickoff_ts,
    count(*) OVER win AS games, sum(pts) OVER win AS points_last5,
    sum(gf) OVER win AS goals_for_last5, sum(ga) OVER win AS goals_against_last5,
    sum(xf) OVER win AS xg_for_last5
  FROM w WINDOW win AS (PARTITION BY idleague, season, idteam ORDER BY kickoff_ts, idfixture
                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""")

SHOT_CONVERSION_SQL = with_lake_views("""
  SELECT f.season, t.idteam, count(*) AS matches, sum(t.goals) AS goals,
    coalesce(sum(t.totalshots), 0) AS shots, coalesce(sum(t.shotsongoal), 0) AS shots_on_goal,
    coalesce(sum(t.shotsinsidebox), 0) AS shots_inside,
    CASE WHEN sum(t.totalshots) > 0
      THEN sum(t.goals) FILTER (t.totalshots IS NOT NULL) / sum(t.totalshots) END AS goals_per_shot,
    CASE WHEN sum(t.shotsongoal) > 0
      THEN sum(t.goals) FILTER (t.shotsongoal IS NOT NULL) / sum(t.shotsongoal) END
      AS goals_per_on_goal
  FROM team_match t JOIN current_fixtures f USING (idfixture)
  WHERE t.goals IS NOT NULL GROUP BY 1, 2""")

XG_CALIBRATION_SQL = with_lake_views("""
  SELECT CAST(floor(p.xgoals / 0.25) AS INTEGER) AS bin, floor(p.xgoals / 0.25) * 0.25 AS bin_low,
    count(*) AS rows, avg(p.xgoals) AS mean_xg, avg(t.goals) AS mean_goals,
    avg(t.goals) - avg(p.xgoals) AS error
  FROM team_match t JOIN chosen_predictions p USING (idfixture, idteam)
  WHERE t.goals IS NOT NULL GROUP BY 1, 2""")

VALIDATION_MSE_SQL = with_lake_views("""
  , s AS (
    SELECT *, CASE WHEN ('0x' || substr(md5(CAST(idfixture AS VARCHAR)), 1, 8))::UBIGINT % 100 < 20
        THEN 'validation' ELSE 'train' END AS split
    FROM team_match WHERE goals IS NOT NULL),
  m AS (SELECT avg(goals) AS m FROM s WHERE split = 'train'),
  v AS (SELECT s.goals, p.xgoals FROM s JOIN chosen_predictions p USING (idfixture, idteam)
        WHERE split = 'validation')
  SELECT count(*) AS rows,
    CASE WHEN count(*) > 0 THEN avg((xgoals - goals) ^ 2) END AS mse,
    CASE WHEN count(*) > 0 THEN avg((m.m - goals) ^ 2) END AS baseline_mse
  FROM v, m""")

WEEKLY_FIXTURE_WINDOWS_SQL = with_lake_views("""
  , runs AS (SELECT CAST(d AS DATE) AS run_day
             FROM range(DATE '2021-01-05', DATE '2024-06-05', INTERVAL 7 DAY) AS r(d))
  SELECT r.run_day, r.run_day - 7 AS window_start, r.run_day + 6 AS window_end, f.idleague,
    count(*) AS fixtures,
    count(*) FILTER (coalesce(starts_with(f.status, 'Match Finished'), false)) AS finished
  FROM runs r JOIN current_fixtures f
    ON try_cast(substr(f.date, 1, 10) AS DATE) BETWEEN r.run_day - 7 AND r.run_day + 6
  GROUP BY 1, 2, 3, 4""")

STANDINGS_BY_ROUND_SQL = with_lake_views("," + _TEAM_ROWS.format(src="results_xg") + """
  w AS (
    SELECT idleague, season, idteam,
      CAST(kickoff_ts AS DATE) - CAST((dayofweek(CAST(kickoff_ts AS DATE)) + 5) % 7 AS INTEGER)
        AS week_start,
      gf, ga, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts
    FROM team_rows),
  weeks AS (SELECT DISTINCT idleague, season, week_start FROM w),
  firsts AS (SELECT idleague, season, idteam, min(week_start) AS first_week FROM w GROUP BY 1, 2, 3),
  grid AS (
    SELECT f.idleague, f.season, f.idteam, k.week_start FROM firsts f
    JOIN weeks k ON k.idleague = f.idleague AND k.season = f.season AND k.week_start >= f.first_week),
  cum AS (
    SELECT g.idleague, g.season, g.idteam, g.week_start,
      (SELECT count(*) FROM w WHERE w.idleague = g.idleague AND w.season = g.season
         AND w.idteam = g.idteam AND w.week_start <= g.week_start) AS played,
      (SELECT coalesce(sum(pts), 0) FROM w WHERE w.idleague = g.idleague AND w.season = g.season
         AND w.idteam = g.idteam AND w.week_start <= g.week_start) AS points,
      (SELECT coalesce(sum(gf - ga), 0) FROM w WHERE w.idleague = g.idleague AND w.season = g.season
         AND w.idteam = g.idteam AND w.week_start <= g.week_start) AS goal_diff,
      (SELECT coalesce(sum(gf), 0) FROM w WHERE w.idleague = g.idleague AND w.season = g.season
         AND w.idteam = g.idteam AND w.week_start <= g.week_start) AS goals_for
    FROM grid g)
  SELECT *, rank() OVER (PARTITION BY idleague, season, week_start
      ORDER BY points DESC, goal_diff DESC, goals_for DESC) AS rank FROM cum""")
