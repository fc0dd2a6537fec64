"""Data-quality and lineage reports over the landed lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import audit
from matchlake.operators import fixtures as fx
from matchlake.plans.shared import LakeViews, sql_good, with_lake_views
from matchlake.sources import events
from matchlake.sources.catalog import discover_schemas as discover
from matchlake.sources.lake import LANDED_TABLES, Lake


def validate_fixture_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per landed fixtures document: error, empty, count_mismatch or ok."""
    return audit.validate_fixture_payloads(Lake(spark, root).fixture_responses)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Keys stored more than once in the three document tables."""
    lake = Lake(spark, root)
    return audit.duplicate_documents({n: lake.read(n) for n in
                                      ("fixture_responses", "statistics_responses",
                                       "backfill_fixtures")})


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Documents that landed a day or more after their run."""
    lake = Lake(spark, root)
    return audit.late_landings(lake.fixture_responses, lake.statistics_responses)


def fixture_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Statuses each fixture went through across snapshots."""
    return audit.fixture_status_history(LakeViews(spark, root).snapshots)


def rescheduled_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Fixtures whose kick-off moved between snapshots."""
    return audit.rescheduled_fixtures(LakeViews(spark, root).snapshots)


def statistics_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Finished fixtures with usable statistics, and orphaned statistics, per league and season."""
    v = LakeViews(spark, root)
    return audit.statistics_coverage(v.current_fixtures, v.current_statistics)


def statistics_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Finished fixtures that still need a statistics request, with the key to land it under."""
    v = LakeViews(spark, root)
    return audit.statistics_fetch_plan(v.current_fixtures, v.current_statistics)


def team_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """API team names that differ from the seed's names for the same id."""
    lake = Lake(spark, root)
    return audit.team_name_mismatches(lake.fixture_responses, lake.team_codes)


def approx_teams_per_league(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct teams and fixtures per competition and season."""
    snaps = LakeViews(spark, root).snapshots
    teams = (snaps.select("idleague", "season", F.explode(F.array("idhometeam", "idawayteam"))
                          .alias("idteam")))
    t = audit.approx_distinct(teams, ["idleague", "season"], {"approx_teams": F.col("idteam")})
    f = audit.approx_distinct(snaps, ["idleague", "season"], {"approx_fixtures": F.col("idfixture")},
                              with_rows=True)
    return (f.join(t, ["idleague", "season"], "left")
            .select("idleague", "season", F.col("approx_teams").cast("bigint"),
                    F.col("approx_fixtures").cast("bigint"), F.col("rows").alias("snapshots")))


def decode_file_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every distinct file-arrival event, key decoded."""
    return events.decode_file_events(Lake(spark, root).object_events)


def event_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which announced keys landed, which are missing, which landings were never announced."""
    lake = Lake(spark, root)
    return events.event_coverage(events.decode_file_events(lake.object_events),
                                 lake.fixture_responses)


def discover_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Register each landed table as a view and list its column paths and types.

    Tables are described as the lake registers them (landing times as instants).
    """
    lake = Lake(spark, root)
    return discover(spark, {n: lake.read(n) for n in LANDED_TABLES})


def fixture_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Failed weekly fixtures calls, one row per landed document."""
    return fx.fixture_rejects(Lake(spark, root).fixture_responses)


# DuckDB check SQL over the landed tables.

VALIDATE_FIXTURE_PAYLOADS_SQL = f"""
  SELECT file_key, landed_ts, count(*) AS copies, any_value(len(response))::INTEGER AS items,
    CASE WHEN NOT {sql_good('any_value(errors)')} THEN 'error'
         WHEN any_value(len(response)) = 0 THEN 'empty'
         WHEN any_value(results) IS NULL OR any_value(results) <> any_value(len(response))
           THEN 'count_mismatch' ELSE 'ok' END AS verdict,
    any_value(parameters.league) AS league, any_value(parameters."from") AS date_from
  FROM fixture_responses GROUP BY file_key, landed_ts"""

FIXTURE_STATUS_HISTORY_SQL = with_lake_views("""
  , o AS (
    SELECT idfixture, status, row_number() OVER w AS rn,
      lag(status) OVER w AS prev, count(*) OVER (PARTITION BY idfixture) AS snapshots
    FROM snapshots WINDOW w AS (PARTITION BY idfixture
        ORDER BY as_of NULLS FIRST, snapshot_ts NULLS FIRST, source, file_key)),
  k AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM status)
  SELECT idfixture, list(status ORDER BY rn) AS statuses, any_value(snapshots) AS snapshots,
    CAST(count(*) - 1 AS INTEGER) AS changes, arg_max(status, rn) AS final_status
  FROM k GROUP BY idfixture""")

RESCHEDULED_FIXTURES_SQL = with_lake_views("""
  , o AS (SELECT *, row_number() OVER (PARTITION BY idfixture
        ORDER BY as_of NULLS FIRST, snapshot_ts NULLS FIRST, source, file_key) AS rn,
      count(*) OVER (PARTITION BY idfixture) AS n FROM snapshots)
  SELECT idfixture, any_value(kickoff_ts) FILTER (rn = 1) AS first_kickoff,
    any_value(kickoff_ts) FILTER (rn = n) AS last_kickoff,
    count(DISTINCT kickoff_ts) AS kickoffs,
    CAST(trunc((epoch(any_value(kickoff_ts) FILTER (rn = n))
                - epoch(any_value(kickoff_ts) FILTER (rn = 1))) / 86400) AS INTEGER) AS days_moved
  FROM o GROUP BY idfixture HAVING count(DISTINCT kickoff_ts) > 1""")

STATISTICS_COVERAGE_SQL = with_lake_views("""
  SELECT f.idleague, f.season, count(*) AS fixtures,
    count(*) FILTER (fin) AS finished,
    count(*) FILTER (fin AND s.idfixture IS NOT NULL) AS with_statistics,
    count(*) FILTER (fin AND s.idfixture IS NOT NULL AND s.idhometeam IS NOT DISTINCT FROM f.idhometeam
                     AND s.idawayteam IS NOT DISTINCT FROM f.idawayteam) AS joinable,
    count(*) FILTER (NOT fin AND s.idfixture IS NOT NULL) AS orphan_statistics
  FROM (SELECT *, coalesce(starts_with(status, 'Match Finished'), false) AS fin
        FROM current_fixtures) f
  LEFT JOIN current_statistics s USING (idfixture) GROUP BY 1, 2""")

STATISTICS_FETCH_PLAN_SQL = with_lake_views("""
  SELECT idfixture, idleague, season, kickoff_ts,
    'raw-data/provider/statistics/statistics-' || CAST(idfixture AS VARCHAR) || '.json' AS target_key
  FROM current_fixtures WHERE status = 'Match Finished'
    AND idfixture NOT IN (SELECT idfixture FROM current_statistics)""")

TEAM_NAME_MISMATCHES_SQL = """
  WITH p AS (
    SELECT file_key, r.teams.home.id AS idteam, r.teams.home.name AS api_name
    FROM fixture_responses, unnest(response) AS u(r)
    UNION ALL SELECT file_key, r.teams.away.id, r.teams.away.name
    FROM fixture_responses, unnest(response) AS u(r)),
  s AS (SELECT idteam, list(teamname) AS names, min(teamname) AS seed_name
        FROM team_codes GROUP BY 1)
  SELECT p.idteam, p.api_name, s.seed_name, count(DISTINCT p.file_key) AS documents
  FROM p JOIN s USING (idteam)
  WHERE p.api_name IS NOT NULL AND NOT list_contains(s.names, p.api_name)
  GROUP BY 1, 2, 3"""

DECODE_FILE_EVENTS_SQL = """
  SELECT event_id, CAST(pos - 1 AS INTEGER) AS position, event_ts, r.s3.bucket.name AS bucket,
    r.s3.object.key AS raw_key, url_decode(replace(r.s3.object.key, '+', ' ')) AS object_key,
    r.s3.object.size AS size
  FROM (SELECT DISTINCT ON (event_id) * FROM object_events) e,
    unnest(e.records) WITH ORDINALITY AS u(r, pos)"""

EVENT_COVERAGE_SQL = f"""
  WITH d AS ({DECODE_FILE_EVENTS_SQL}),
  ev AS (SELECT object_key, count(DISTINCT (event_id, position)) AS events FROM d
         WHERE object_key IS NOT NULL GROUP BY 1),
  docs AS (SELECT DISTINCT file_key AS object_key FROM fixture_responses)
  SELECT coalesce(ev.object_key, docs.object_key) AS object_key,
    CASE WHEN ev.object_key IS NOT NULL AND docs.object_key IS NOT NULL THEN 'matched'
         WHEN ev.object_key IS NOT NULL THEN 'missing_object' ELSE 'unannounced' END AS status,
    coalesce(ev.events, 0) AS events
  FROM ev FULL OUTER JOIN docs ON ev.object_key = docs.object_key"""

LATE_LANDINGS_SQL = """
  WITH fx AS (
    SELECT DISTINCT file_key, landed_ts, try_cast(parameters."to" AS DATE) - 6 AS run_day
    FROM fixture_responses),
  st AS (
    SELECT DISTINCT file_key, landed_ts,
      CAST(min(landed_ts) OVER (PARTITION BY parameters.fixture) AS DATE) AS run_day
    FROM statistics_responses),
  a AS (
    SELECT 'fixture_responses' AS table_name, * FROM fx
    UNION ALL SELECT 'statistics_responses', * FROM st)
  SELECT table_name, file_key, landed_ts, run_day,
    CAST(floor((epoch(landed_ts) - epoch(CAST(run_day AS TIMESTAMP) + INTERVAL 8 HOUR)) / 3600)
         AS BIGINT) AS hours_late
  FROM a WHERE epoch(landed_ts) - epoch(CAST(run_day AS TIMESTAMP) + INTERVAL 8 HOUR) >= 86400"""

DUPLICATE_DOCUMENTS_SQL = """
  WITH r AS (
    SELECT 'fixture_responses' AS table_name, file_key, landed_ts, f::VARCHAR AS content
    FROM fixture_responses f
    UNION ALL SELECT 'statistics_responses', file_key, landed_ts, s::VARCHAR
    FROM statistics_responses s
    UNION ALL SELECT 'backfill_fixtures', file_key, landed_ts, b::VARCHAR FROM backfill_fixtures b)
  SELECT table_name, file_key, count(*) AS rows, count(DISTINCT landed_ts) AS versions,
    count(DISTINCT content) = 1 AS identical
  FROM r GROUP BY 1, 2 HAVING count(*) > 1"""

FIXTURE_REJECTS_SQL = f"""
  SELECT DISTINCT file_key, landed_ts, 'error' AS reason, errors
  FROM fixture_responses WHERE NOT {sql_good('errors')}"""
