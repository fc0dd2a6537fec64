"""Normalising landed documents: fixtures, statistics and predictions as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import fixtures as fx
from matchlake.operators import marts, predictions
from matchlake.operators import statistics as st
from matchlake.plans.shared import (
    LakeViews,
    sql_backfill_metric,
    sql_good,
    sql_metrics,
    sql_trim,
    sql_weekly_metric,
    sql_whole,
    with_lake_views,
)
from matchlake.sources.lake import Lake


def flatten_fixtures_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Every listed fixture of every weekly document as an eight-column row."""
    return fx.flatten_fixtures_weekly(Lake(spark, root).fixture_responses)


def flatten_fixtures_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every fixture of every older-layout document as the same eight columns."""
    return fx.flatten_fixtures_backfill(Lake(spark, root).backfill_fixtures)


def finished_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Weekly fixture rows whose status equals 'Match Finished' exactly."""
    return fx.filter_finished(fx.flatten_fixtures_weekly(Lake(spark, root).fixture_responses))


def filter_status_prefix(spark: SparkSession, root: str, pattern: str = "Match Finished",
                         literal: bool = True) -> DataFrame:
    """Weekly fixture rows whose status starts with a pattern."""
    return fx.filter_status_prefix(
        fx.flatten_fixtures_weekly(Lake(spark, root).fixture_responses), pattern, literal)


def ingest_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """The weekly fixtures snapshot table of good documents."""
    return fx.ingest_fixtures(Lake(spark, root).fixture_responses)


def union_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of both layouts in one table."""
    return LakeViews(spark, root).snapshots


def current_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of every fixture."""
    return LakeViews(spark, root).current_fixtures


def kickoff_times(spark: SparkSession, root: str) -> DataFrame:
    """Date and time text and the UTC kick-off instant of every snapshot."""
    lake = Lake(spark, root)
    snaps = fx.union_snapshots(lake.fixture_responses, lake.backfill_fixtures, keep_iso=True)
    return snaps.select("file_key", "idfixture", "iso", "date", "time", "kickoff_ts",
                        F.to_date("kickoff_ts").alias("utc_date"))


def pivot_statistics_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly statistics documents with two teams as home/away metric rows."""
    return st.pivot_statistics_weekly(Lake(spark, root).statistics_responses)


def pivot_statistics_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout statistics documents as home/away metric rows."""
    return st.pivot_statistics_backfill(Lake(spark, root).backfill_statistics)


def ingest_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The weekly statistics table of good documents."""
    return st.ingest_statistics(Lake(spark, root).statistics_responses)


def quarantine_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics documents that cannot give a home and away row, with the reason."""
    return st.quarantine_statistics(Lake(spark, root).statistics_responses)


def backfill_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout statistics paired with their finished fixture (the backfill's rows)."""
    return LakeViews(spark, root).backfill_statistics.select(*st.STATISTICS_COLUMNS)


def current_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The newest good statistics per fixture across both layouts."""
    return LakeViews(spark, root).current_statistics


def possession_pct(spark: SparkSession, root: str) -> DataFrame:
    """Possession text as numbers for both sides of every current statistics row."""
    return st.possession_pct(LakeViews(spark, root).current_statistics)


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Metric names with how often their values are counts, percents, empty or null."""
    lake = Lake(spark, root)
    return st.metric_catalog(st.metric_values(lake.statistics_responses, lake.backfill_statistics))


def split_mixed_types(spark: SparkSession, root: str) -> DataFrame:
    """Weekly metric values split into whole-number, percent and text columns."""
    return st.split_mixed_types(Lake(spark, root).statistics_responses)


def parse_prediction_lines(spark: SparkSession, root: str) -> DataFrame:
    """The scoring service's lines as typed predictions."""
    return LakeViews(spark, root).parsed_predictions


def prediction_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Fixture and team pairs scored more than once."""
    return predictions.prediction_conflicts(LakeViews(spark, root).parsed_predictions)


def build_team_match(spark: SparkSession, root: str) -> DataFrame:
    """Two side-neutral feature rows per match."""
    return LakeViews(spark, root).team_match


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """team_match rows with a result, label first, without ids."""
    return LakeViews(spark, root).training_set


def split_train_validation(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable train/validation split by fixture."""
    return LakeViews(spark, root).labelled.select("idfixture", "idteam", "split")


def fixture_team_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures whose statistics teams differ from the fixture's teams."""
    v = LakeViews(spark, root)
    return marts.fixture_team_mismatch(v.current_fixtures, v.current_statistics)


# DuckDB check SQL for the queries above, over the landed tables.

_WEEKLY_ROWS = """
  SELECT r.fixture.id AS idfixture, r.fixture.status.long AS status,
    substr(r.fixture.date, 1, 10) AS date, substr(r.fixture.date, 12, 5) AS time,
    r.teams.home.id AS idhometeam, r.teams.away.id AS idawayteam,
    r.goals.home AS goalshometeam, r.goals.away AS goalsawayteam
  FROM fixture_responses, unnest(response) AS u(r)"""

FLATTEN_FIXTURES_WEEKLY_SQL = _WEEKLY_ROWS
FLATTEN_FIXTURES_BACKFILL_SQL = """
  SELECT r.fixture_id AS idfixture, r.status AS status,
    substr(r.event_date, 1, 10) AS date, substr(r.event_date, 12, 5) AS time,
    r.homeTeam.team_id AS idhometeam, r.awayTeam.team_id AS idawayteam,
    r.goalsHomeTeam AS goalshometeam, r.goalsAwayTeam AS goalsawayteam
  FROM backfill_fixtures, unnest(api.fixtures) AS u(r)"""
FINISHED_FIXTURES_SQL = f"SELECT * FROM ({_WEEKLY_ROWS}) WHERE status = 'Match Finished'"
FILTER_STATUS_PREFIX_SQL = (f"SELECT * FROM ({_WEEKLY_ROWS}) "
                            "WHERE regexp_matches(status, '^(?:Match Finished)')")
INGEST_FIXTURES_SQL = with_lake_views("""
  SELECT file_key, idfixture, status, date, time, idhometeam, idawayteam, goalshometeam,
    goalsawayteam, idleague, season, round, kickoff_ts, snapshot_ts FROM weekly_snapshots""")
UNION_SNAPSHOTS_SQL = with_lake_views("""
  SELECT idfixture, status, date, time, idhometeam, idawayteam, goalshometeam, goalsawayteam, idleague, season, round, kickoff_ts, snapshot_ts, source, file_key, as_of
  FROM snapshots""")
CURRENT_FIXTURES_SQL = with_lake_views("""
  SELECT idfixture, status, date, time, idhometeam, idawayteam, goalshometeam, goalsawayteam, idleague, season, round, kickoff_ts, snapshot_ts, source, file_key, as_of
  FROM current_fixtures""")
KICKOFF_TIMES_SQL = with_lake_views("""
  SELECT file_key, idfixture, iso, date, time, kickoff_ts, CAST(kickoff_ts AS DATE) AS utc_date
  FROM snapshots""")
PIVOT_STATISTICS_WEEKLY_SQL = f"""
  SELECT {sql_whole('parameters.fixture', 'BIGINT')} AS idfixture,
    response[1].team.id AS idhometeam, response[2].team.id AS idawayteam,
    {sql_metrics(sql_weekly_metric('response[1]'), sql_weekly_metric('response[2]'))}
  FROM statistics_responses WHERE len(response) >= 2"""
INGEST_STATISTICS_SQL = with_lake_views("SELECT * FROM weekly_statistics")
CURRENT_STATISTICS_SQL = with_lake_views("SELECT * EXCLUDE (landed_ts, source), landed_ts, source FROM current_statistics")
BACKFILL_STATISTICS_SQL = with_lake_views(
    "SELECT * EXCLUDE (file_key, landed_ts) FROM backfill_statistics_rows")
QUARANTINE_STATISTICS_SQL = f"""
  SELECT DISTINCT ON (file_key, landed_ts) file_key, landed_ts,
    {sql_whole('parameters.fixture', 'BIGINT')} AS idfixture, len(response)::INTEGER AS teams,
    CASE WHEN NOT {sql_good('errors')} THEN 'error' WHEN len(response) = 0 THEN 'no_teams'
         ELSE 'one_team' END AS reason
  FROM statistics_responses WHERE NOT {sql_good('errors')} OR len(response) < 2"""
_PCT = "CASE WHEN regexp_matches({t}, '^[0-9]+(\\.[0-9]+)?%$') THEN try_cast(rtrim({t}, '%') AS DOUBLE) END"
POSSESSION_PCT_SQL = with_lake_views(f"""
  SELECT idfixture, home_pct, away_pct,
    CASE WHEN home_pct IS NOT NULL AND away_pct IS NOT NULL THEN home_pct + away_pct = 100 END AS sum_ok
  FROM (SELECT idfixture,
    {_PCT.format(t=sql_trim('ballpossessionhometeam'))} AS home_pct,
    {_PCT.format(t=sql_trim('ballpossessionawayteam'))} AS away_pct FROM current_statistics)""")
METRIC_CATALOG_SQL = f"""
  WITH v AS (
    SELECT s.type AS metric, s.value AS value
    FROM statistics_responses, unnest(response) AS e(e), unnest(e.statistics) AS x(s)
    UNION ALL SELECT s.name, s.home FROM backfill_statistics, unnest(api.statistics) AS x(s)
    UNION ALL SELECT s.name, s.away FROM backfill_statistics, unnest(api.statistics) AS x(s)),
  c AS (SELECT metric, value, {sql_trim('value')} AS t FROM v)
  SELECT metric, count(*) AS values,
    count(*) FILTER (regexp_matches(t, '^[+-]?[0-9]+$')) AS as_count,
    count(*) FILTER (regexp_matches(t, '^[0-9]+(\\.[0-9]+)?%$')) AS as_percent,
    count(*) FILTER (value IS NOT NULL AND t = '') AS empty,
    count(*) FILTER (value IS NULL) AS nulls,
    count(*) FILTER (value IS NOT NULL AND t <> '' AND NOT regexp_matches(t, '^[+-]?[0-9]+$')
                     AND NOT regexp_matches(t, '^[0-9]+(\\.[0-9]+)?%$')) AS other
  FROM c GROUP BY metric"""
PARSE_PREDICTION_LINES_SQL = with_lake_views("SELECT * FROM parsed_predictions")
PREDICTION_CONFLICTS_SQL = with_lake_views("""
  SELECT idfixture, idteam, count(*) AS lines, count(DISTINCT file_key) AS files,
    min(xgoals) AS min_xg, max(xgoals) AS max_xg,
    arg_max(xgoals, {'a': landed_ts, 'b': file_key, 'c': line_no}) AS kept_xg
  FROM parsed_predictions GROUP BY 1, 2 HAVING count(*) > 1""")
BUILD_TEAM_MATCH_SQL = with_lake_views("SELECT * FROM team_match")
BUILD_TRAINING_SET_SQL = with_lake_views("""
  SELECT goals, shotsongoal, shotsinsidebox, totalshots, ballpossession FROM team_match
  WHERE goals IS NOT NULL""")
SPLIT_TRAIN_VALIDATION_SQL = with_lake_views("""
  SELECT idfixture, idteam,
    CASE WHEN ('0x' || substr(md5(CAST(idfixture AS VARCHAR)), 1, 8))::UBIGINT % 100 < 20
         THEN 'validation' ELSE 'train' END AS split
  FROM team_match WHERE goals IS NOT NULL""")
FIXTURE_TEAM_MISMATCH_SQL = with_lake_views("""
  SELECT f.idfixture, f.idhometeam AS fixture_home, f.idawayteam AS fixture_away,
    s.idhometeam AS stats_home, s.idawayteam AS stats_away,
    CASE WHEN s.idhometeam IS NOT DISTINCT FROM f.idawayteam
          AND s.idawayteam IS NOT DISTINCT FROM f.idhometeam THEN 'swapped' ELSE 'different' END AS kind
  FROM current_fixtures f JOIN current_statistics s USING (idfixture)
  WHERE s.idhometeam IS DISTINCT FROM f.idhometeam OR s.idawayteam IS DISTINCT FROM f.idawayteam""")

PIVOT_STATISTICS_BACKFILL_SQL = f"""
  SELECT CASE WHEN regexp_extract(file_key, '-statistics-([0-9]+)\\.json$', 1) <> ''
      THEN try_cast(regexp_extract(file_key, '-statistics-([0-9]+)\\.json$', 1) AS BIGINT)
      END AS idfixture,
    {sql_metrics(sql_backfill_metric('home'), sql_backfill_metric('away'))}
  FROM backfill_statistics"""

_T = sql_trim("s.value")
_PCT_TEXT = sql_trim(f"regexp_extract({_T}, '^(.*)%$', 1)")
SPLIT_MIXED_TYPES_SQL = f"""
  WITH e AS (
    SELECT DISTINCT ON (d.file_key, d.landed_ts, e.pos, x.pos2) d.file_key, d.landed_ts,
      CAST(e.pos - 1 AS INTEGER) AS entry, CAST(x.pos2 - 1 AS INTEGER) AS position,
      x.s.type AS type, x.s.value AS value
    FROM statistics_responses d, unnest(d.response) WITH ORDINALITY AS e(e, pos),
      unnest(e.e.statistics) WITH ORDINALITY AS x(s, pos2)),
  t AS (SELECT *, {sql_whole('value', 'BIGINT')} AS value_int,
          CASE WHEN ends_with({sql_trim('value')}, '%') AND regexp_matches(
            {sql_trim(f"regexp_extract({sql_trim('value')}, '^(.*)%$', 1)")},
            '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
          THEN try_cast({sql_trim(f"regexp_extract({sql_trim('value')}, '^(.*)%$', 1)")} AS DOUBLE)
          END AS pct FROM e)
  SELECT file_key, landed_ts, entry, position, type, value_int,
    CASE WHEN value_int IS NULL THEN pct END AS value_pct,
    CASE WHEN value IS NOT NULL AND value_int IS NULL AND pct IS NULL THEN value END AS value_string
  FROM t"""
