"""Intermediate tables that many plans build on, derived lazily from one lake."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import fixtures as fx
from matchlake.operators import marts, predictions, standings
from matchlake.operators import statistics as st
from matchlake.schemas import SNAPSHOTS
from matchlake.sources import files, versions
from matchlake.sources.lake import Lake


class LakeViews:
    """Named derived tables of a lake (snapshots, current state, predictions, marts).

    Each property is a lazy DataFrame; nothing runs until an action. Using a
    property twice inside one plan reuses the same logical subtree, which
    Spark's exchange reuse then computes once.

    ``root`` holds either the landed documents or the tables that the
    ingestion jobs stored from them (their output folder). The second saves
    parsing every document again for each report. ``rescored`` is the folder of
    scoring lines that later rescoring runs landed, by default one in ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, landed_before: datetime | None = None, rescored: str | None = None):
        self.lake = Lake(spark, root, landed_before)
        self.spark = self.lake.spark
        self.rescored = rescored or f"{self.lake.root}/rescored_lines"

    @cached_property
    def older_results(self) -> DataFrame:
        return self.lake.stored("older_results") if self.lake.is_stored else st.older_results(self.lake.backfill_fixtures)

    @cached_property
    def older_pivots(self) -> DataFrame:
        """Older-layout statistics before they are paired with their fixture's teams."""
        if self.lake.is_stored:
            return self.lake.stored("older_statistics")
        return st.pivot_statistics_backfill(self.lake.backfill_statistics, keep_doc=True)

    @cached_property
    def snapshots(self) -> DataFrame:
        if self.lake.is_stored:
            return self.lake.stored("fixtures", "snapshot_ts", SNAPSHOTS)
        return fx.union_snapshots(self.lake.fixture_responses, self.lake.backfill_fixtures)

    @cached_property
    def snapshot_candidates(self) -> DataFrame:
        """What the current state is picked from: the snapshots, copies of a document not collapsed."""
        if self.lake.is_stored:
            return self.snapshots
        return fx.snapshot_candidates(self.lake.fixture_responses, self.lake.backfill_fixtures)

    @cached_property
    def current_fixtures(self) -> DataFrame:
        return fx.current_fixtures(self.snapshot_candidates)

    @cached_property
    def weekly_statistics(self) -> DataFrame:
        if self.lake.is_stored:
            return self.lake.stored("statistics")
        return st.weekly_statistics_rows(self.lake.statistics_responses)

    @cached_property
    def backfill_statistics(self) -> DataFrame:
        return st.paired_statistics(self.older_pivots, self.older_results)

    @cached_property
    def current_statistics(self) -> DataFrame:
        return st.current_statistics(self.weekly_statistics, self.backfill_statistics)

    @cached_property
    def parsed_predictions(self) -> DataFrame:
        further = [files.read_if_there(self.spark, self.rescored)]
        if self.lake.is_stored:
            landed = self.lake.stored("predictions")
            further.append(versions.read_latest(self.spark, f"{self.lake.root}/scored_lines"))
        else:
            landed = predictions.parse_prediction_lines(self.lake.xg_lines)
        for lines in further:
            if lines is not None:
                landed = landed.unionByName(predictions.parse_prediction_lines(lines))
        return landed

    @cached_property
    def chosen_predictions(self) -> DataFrame:
        return predictions.chosen_predictions(self.parsed_predictions)

    @cached_property
    def team_match(self) -> DataFrame:
        return marts.team_match(self.current_fixtures, self.current_statistics)

    @cached_property
    def team_match_seasons(self) -> DataFrame:
        """team_match rows with the season of their fixture."""
        return marts.team_match(self.current_fixtures, self.current_statistics, keep=("season",))

    @cached_property
    def labelled(self) -> DataFrame:
        """team_match rows with a result, with their train/validation split."""
        rows = self.team_match.where("goals IS NOT NULL")
        return predictions.split_train_validation(rows)

    @cached_property
    def training_set(self) -> DataFrame:
        return marts.training_set(self.team_match)

    @cached_property
    def results(self) -> DataFrame:
        """Played matches of the current fixtures (the league table's matches)."""
        return fx.finished_results(self.current_fixtures)

    @cached_property
    def results_with_statistics_xg(self) -> DataFrame:
        """Played matches that have statistics, with both sides' chosen xG."""
        with_stats = self.results.join(self.current_statistics.select("idfixture"),
                                       "idfixture", "left_semi")
        return standings.with_predictions(with_stats, self.chosen_predictions)

    @cached_property
    def match_candidates(self) -> DataFrame:
        return marts.match_candidates(self.current_fixtures, self.current_statistics,
                                      self.chosen_predictions)


# ---------------------------------------------------------------------------
# DuckDB check SQL for the same derived tables, written from the
# table descriptions independently of the DataFrame code. Tests run it over
# the landed tables, registered as views under their own names, and compare.
# ---------------------------------------------------------------------------

def sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def sql_whole(x: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({sql_trim(x)}, '^[+-]?[0-9]+$') THEN try_cast({sql_trim(x)} AS {t}) END"


def sql_good(errors: str) -> str:
    return f"coalesce({sql_trim(errors)} = '[]', false)"


def sql_metrics(home: str, away: str) -> str:
    names = [("shotsongoal", "Shots on Goal"), ("shotsinsidebox", "Shots insidebox"),
             ("totalshots", "Total Shots"), ("ballpossession", "Ball Possession")]
    out = []
    for stem, name in names:
        for side, fn in (("hometeam", home), ("awayteam", away)):
            v = fn(name)
            out.append(f"{v if stem == 'ballpossession' else sql_whole(v)} AS {stem}{side}")
    return ",\n      ".join(out)


def sql_weekly_metric(entry: str):
    return lambda name: f"list_filter({entry}.statistics, lambda s: s.type = '{name}')[1].value"


def sql_backfill_metric(side: str):
    return lambda name: f"list_filter(api.statistics, lambda s: s.name = '{name}')[1].{side}"


SQL_FIRST_ORDER = ("as_of DESC NULLS LAST, snapshot_ts DESC NULLS LAST, "
                   "coalesce(starts_with(status, 'Match Finished'), false) DESC, "
                   "(source = 'weekly') DESC, file_key DESC")

LAKE_VIEWS_SQL = f"""
weekly_snapshots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.file_key, r.fixture.id AS idfixture, r.fixture.status.long AS status,
      substr(r.fixture.date, 1, 10) AS date, substr(r.fixture.date, 12, 5) AS time,
      r.teams.home.id AS idhometeam, r.teams.away.id AS idawayteam,
      r.goals.home AS goalshometeam, r.goals.away AS goalsawayteam,
      r.league.id AS idleague, r.league.season AS season, r.league.round AS round,
      try_strptime(r.fixture.date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS kickoff_ts,
      f.landed_ts AS snapshot_ts, 'weekly' AS source,
      try_cast(f.parameters."from" AS DATE) + 7 AS as_of, r.fixture.date AS iso,
      row_number() OVER (PARTITION BY f.file_key, f.landed_ts, r.fixture.id ORDER BY pos) AS rn
    FROM fixture_responses f, unnest(f.response) WITH ORDINALITY AS u(r, pos)
    WHERE {sql_good('f.errors')}) WHERE rn = 1),
backfill_snapshots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.file_key, r.fixture_id AS idfixture, r.status AS status,
      substr(r.event_date, 1, 10) AS date, substr(r.event_date, 12, 5) AS time,
      r.homeTeam.team_id AS idhometeam, r.awayTeam.team_id AS idawayteam,
      r.goalsHomeTeam AS goalshometeam, r.goalsAwayTeam AS goalsawayteam,
      b.idleague, b.season, r.round AS round,
      try_strptime(r.event_date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS kickoff_ts,
      b.landed_ts AS snapshot_ts, 'backfill' AS source, CAST(b.landed_ts AS DATE) AS as_of,
      r.event_date AS iso,
      row_number() OVER (PARTITION BY b.file_key, b.landed_ts, r.fixture_id ORDER BY pos) AS rn
    FROM backfill_fixtures b, unnest(b.api.fixtures) WITH ORDINALITY AS u(r, pos)) WHERE rn = 1),
snapshots AS (SELECT * FROM weekly_snapshots UNION ALL SELECT * FROM backfill_snapshots),
current_fixtures AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY idfixture ORDER BY {SQL_FIRST_ORDER}) AS rn
    FROM snapshots WHERE idfixture IS NOT NULL) WHERE rn = 1),
weekly_statistics AS (
  SELECT DISTINCT ON (file_key, landed_ts) file_key, landed_ts,
      {sql_whole('parameters.fixture', 'BIGINT')} AS idfixture,
      response[1].team.id AS idhometeam, response[2].team.id AS idawayteam,
      {sql_metrics(sql_weekly_metric('response[1]'), sql_weekly_metric('response[2]'))}
  FROM statistics_responses WHERE {sql_good('errors')} AND len(response) >= 2),
backfill_finished AS (
  SELECT r.fixture_id AS idfixture, min({{'h': r.homeTeam.team_id, 'a': r.awayTeam.team_id}}) AS t
  FROM backfill_fixtures, unnest(api.fixtures) AS u(r)
  WHERE r.status = 'Match Finished' GROUP BY 1),
backfill_statistics_rows AS (
  SELECT b.file_key, b.landed_ts, k.idfixture, k.t.h AS idhometeam, k.t.a AS idawayteam,
      {sql_metrics(sql_backfill_metric('home'), sql_backfill_metric('away'))}
  FROM (SELECT *, CASE WHEN regexp_extract(file_key, '-statistics-([0-9]+)\\.json$', 1) <> ''
          THEN try_cast(regexp_extract(file_key, '-statistics-([0-9]+)\\.json$', 1) AS BIGINT)
          END AS fid FROM backfill_statistics) b
  JOIN backfill_finished k ON k.idfixture = b.fid),
current_statistics AS (
  SELECT * EXCLUDE (rn, file_key) FROM (
    SELECT *, row_number() OVER (PARTITION BY idfixture
        ORDER BY landed_ts DESC NULLS LAST, (source = 'weekly') DESC, file_key DESC) AS rn
    FROM (SELECT *, 'weekly' AS source FROM weekly_statistics
          UNION ALL BY NAME SELECT *, 'backfill' AS source FROM backfill_statistics_rows)
    WHERE idfixture IS NOT NULL) WHERE rn = 1),
prediction_lines AS (
  SELECT file_key, line_no, landed_ts, regexp_replace(line, '\\r+$', '') AS l FROM xg_lines),
parsed_predictions AS (
  SELECT * FROM (
    SELECT file_key, line_no,
      try_cast(regexp_extract(l, '{{re}}', 1) AS BIGINT) AS idfixture,
      try_cast(regexp_extract(l, '{{re}}', 2) AS BIGINT) AS idteam,
      try_cast(regexp_extract(l, '{{re}}', 3) AS DOUBLE) AS xgoals, landed_ts
    FROM prediction_lines WHERE regexp_matches(l, '{{re}}'))
  WHERE idfixture IS NOT NULL AND idteam IS NOT NULL),
chosen_predictions AS (
  SELECT idfixture, idteam, xgoals FROM (
    SELECT *, row_number() OVER (PARTITION BY idfixture, idteam
        ORDER BY landed_ts DESC, file_key DESC, line_no DESC) AS rn FROM parsed_predictions)
  WHERE rn = 1),
team_match AS (
  SELECT f.idfixture, f.idhometeam AS idteam, f.goalshometeam AS goals,
      s.shotsongoalhometeam AS shotsongoal, s.shotsinsideboxhometeam AS shotsinsidebox,
      s.totalshotshometeam AS totalshots, s.ballpossessionhometeam AS ballpossession
  FROM current_fixtures f JOIN current_statistics s USING (idfixture, idhometeam, idawayteam)
  UNION ALL
  SELECT f.idfixture, f.idawayteam, f.goalsawayteam, s.shotsongoalawayteam,
      s.shotsinsideboxawayteam, s.totalshotsawayteam, s.ballpossessionawayteam
  FROM current_fixtures f JOIN current_statistics s USING (idfixture, idhometeam, idawayteam)),
results AS (
  SELECT * FROM current_fixtures
  WHERE coalesce(starts_with(status, 'Match Finished'), false)
    AND goalshometeam IS NOT NULL AND goalsawayteam IS NOT NULL),
results_xg AS (
  SELECT r.*, h.xgoals AS xg_home, a.xgoals AS xg_away FROM results r
  LEFT JOIN chosen_predictions h ON h.idfixture = r.idfixture AND h.idteam = r.idhometeam
  LEFT JOIN chosen_predictions a ON a.idfixture = r.idfixture AND a.idteam = r.idawayteam),
stats_results_xg AS (
  SELECT * FROM results_xg WHERE idfixture IN (SELECT idfixture FROM current_statistics))
"""


def with_lake_views(query: str) -> str:
    """A full DuckDB query: the shared views above, then ``query``."""
    from matchlake.operators.predictions import LINE_RE
    return "WITH " + LAKE_VIEWS_SQL.replace("{re}", LINE_RE) + query
