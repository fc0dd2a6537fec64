"""Serving: match facts and teams checked against their constraints and loaded.

The served tables have fixed widths and 32-bit keys. Rows breaking a rule
are listed in a violations table instead of failing the load. Loads are
idempotent: a later run appends only keys the table lacks, and late xG
values are merged into a new version of the table by key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import marts
from matchlake.plans.shared import LakeViews, sql_good, with_lake_views
from matchlake.session import work_dir
from matchlake.sources import files, jdbc, versions
from matchlake.sources.lake import Lake

FIRST_LOAD_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)
LATE_XG_CUTOFF = datetime(2023, 12, 1, tzinfo=timezone.utc)
BETWEEN_LANDINGS = datetime(2024, 2, 6, 9, tzinfo=timezone.utc)


def serve_match_facts(spark: SparkSession, root: str, scale: int = 4) -> DataFrame:
    """Finished matches with statistics and both sides' xG that meet the served constraints."""
    return marts.served_match_facts(LakeViews(spark, root).match_candidates, scale)


def match_facts_violations(spark: SparkSession, root: str) -> DataFrame:
    """Candidate match rows breaking a served constraint, one row per rule."""
    return marts.match_facts_violations(LakeViews(spark, root).match_candidates)


def serve_team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Team seed rows that fit the served teams table."""
    return marts.team_dimension(Lake(spark, root).team_codes)


def team_seed_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rule of the teams table each seed row breaks."""
    return marts.team_seed_violations(Lake(spark, root).team_codes)


def run_match_facts(spark: SparkSession, root: str, out: str, scale: int = 4,
                    jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The serving job: write violations, then load new match rows to the lake and database.

    Returns the rows this run appended; a repeated run appends none. The
    database gets every served row that it lacks, so a run makes good what an
    earlier one failed to load.
    """
    views = LakeViews(spark, root)
    cands = views.match_candidates
    versions.write_version(marts.match_facts_violations(cands), f"{out}/violations")
    served = marts.served_match_facts(cands, scale)
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    appended = files.append_new_rows(served, f"{out}/match_facts", ["idfixture"],
                                     f"{out}/staging/{run}")
    if jdbc_url:
        jdbc.append_new_rows(spark.read.parquet(f"{out}/match_facts"), jdbc_url, "match_facts", "idfixture", jdbc_properties,
                             create_column_types=jdbc.MATCH_FACTS_DDL)
    return appended


def run_team_dimension(spark: SparkSession, root: str, out: str, jdbc_url: str | None = None,
                       jdbc_properties: dict | None = None) -> DataFrame:
    """The team job: write seed violations and load new teams; a rerun adds none."""
    seed = Lake(spark, root).team_codes
    versions.write_version(marts.team_seed_violations(seed), f"{out}/team_violations")
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    appended = files.append_new_rows(marts.team_dimension(seed), f"{out}/teams", ["idteam"],
                                     f"{out}/staging/teams-{run}")
    if jdbc_url:
        jdbc.append_new_rows(spark.read.parquet(f"{out}/teams"), jdbc_url, "teams", "idteam", jdbc_properties,
                             create_column_types=jdbc.TEAMS_DDL)
    return appended


def run_complete_teams(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the seed's teams and all others that play; a rerun adds none.

    Names too long for the served column are written as violations and served as null.
    """
    lake = Lake(spark, root)
    seeded = marts.team_dimension(lake.team_codes)
    added = marts.missing_teams(marts.playing_teams(lake.fixture_responses, lake.backfill_fixtures), seeded)
    fits = F.char_length("name") <= marts.TEAM_WIDTHS["name"]
    versions.write_version(added.where(~fits).select("idteam", F.lit("name_width").alias("rule"), "name"), f"{out}/name_violations")
    teams = seeded.unionByName(added.withColumn("name", F.when(fits, F.col("name"))))
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return files.append_new_rows(teams, f"{out}/teams", ["idteam"], f"{out}/staging/teams-{run}")


def complete_team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every team that is seeded or plays, loaded into a fresh folder."""
    return run_complete_teams(spark, root, work_dir(spark, "complete_teams"))


def load_match_facts(spark: SparkSession, root: str) -> DataFrame:
    """Run the serving job over a lake into a fresh folder; return the rows it loaded."""
    return run_match_facts(spark, root, work_dir(spark, "match_facts"))


def load_team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Run the team job over a lake into a fresh folder; return the rows it loaded."""
    return run_team_dimension(spark, root, work_dir(spark, "teams"))


def load_new_rows(spark: SparkSession, root: str, cutoff: datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    """Rows a later serving run appends to a table already holding an earlier run's rows.

    The earlier run is the same job over the lake as it stood at ``cutoff``.
    """
    out = work_dir(spark, "load_new_rows")
    table = f"{out}/match_facts"
    earlier = marts.served_match_facts(LakeViews(spark, root, cutoff).match_candidates)
    files.append_new_rows(earlier, table, ["idfixture"], f"{out}/staging/earlier")
    later = marts.served_match_facts(LakeViews(spark, root).match_candidates)
    return files.append_new_rows(later, table, ["idfixture"], f"{out}/staging/later")


def run_late_xg(spark: SparkSession, root: str, out: str, cutoff: datetime, jdbc_url: str | None = None,
                connect=None, jdbc_properties: dict | None = None) -> DataFrame:
    """Merge xG that became known or changed since ``cutoff`` into the table served then.

    The merged table is a new version beside the old one; the database, if
    given (see ``jdbc.make_equal``), is corrected to match it. Returns the
    changed matches with their old and new values.
    """
    earlier = marts.served_match_facts(LakeViews(spark, root, cutoff).match_candidates)
    served = spark.read.parquet(versions.write_version(earlier, f"{out}/match_facts"))
    later = marts.served_match_facts(LakeViews(spark, root).match_candidates)
    marts.changed_xg(served, later).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    updates = changes.select("idfixture", "xgoalshometeam", "xgoalsawayteam")
    merged = spark.read.parquet(versions.write_version(marts.merge_by_key(served, updates), f"{out}/match_facts"))
    if jdbc_url:
        jdbc.make_equal(merged, jdbc_url, "match_facts", "idfixture", connect, jdbc_properties,
                        create_column_types=jdbc.MATCH_FACTS_DDL)
    return changes


def refresh_late_xg(spark: SparkSession, root: str, cutoff: datetime = LATE_XG_CUTOFF) -> DataFrame:
    """Served matches whose xG was missing or different at first load, merged by key."""
    return run_late_xg(spark, root, work_dir(spark, "refresh_late_xg"), cutoff)


def refresh_late_xg_by_cutoff(spark: SparkSession, root: str, cutoff: datetime = BETWEEN_LANDINGS) -> DataFrame:
    """The same merge for a table loaded between a week's statistics and its predictions."""
    return refresh_late_xg(spark, root, cutoff)


# DuckDB check SQL over the landed tables.

_SERVE_QUERY = """
, cand AS (
  SELECT f.idfixture, f.idhometeam, f.idawayteam, f.date, f.time, f.goalshometeam,
    f.goalsawayteam, h.xgoals AS xh, a.xgoals AS xa,
    s.shotsongoalhometeam, s.shotsongoalawayteam, s.shotsinsideboxhometeam,
    s.shotsinsideboxawayteam, s.totalshotshometeam, s.totalshotsawayteam,
    s.ballpossessionhometeam, s.ballpossessionawayteam
  FROM current_fixtures f JOIN current_statistics s USING (idfixture)
  LEFT JOIN chosen_predictions h ON h.idfixture = f.idfixture AND h.idteam = f.idhometeam
  LEFT JOIN chosen_predictions a ON a.idfixture = f.idfixture AND a.idteam = f.idawayteam
  WHERE coalesce(starts_with(f.status, 'Match Finished'), false))
SELECT CAST(idfixture AS INTEGER) AS idfixture, CAST(idhometeam AS INTEGER) AS idhometeam,
  CAST(idawayteam AS INTEGER) AS idawayteam, date, time, goalshometeam, goalsawayteam,
  CAST(round(CAST(CAST(xh AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DECIMAL(10, 4)) AS xgoalshometeam,
  CAST(round(CAST(CAST(xa AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DECIMAL(10, 4)) AS xgoalsawayteam,
  shotsongoalhometeam, shotsongoalawayteam, shotsinsideboxhometeam, shotsinsideboxawayteam,
  totalshotshometeam, totalshotsawayteam, ballpossessionhometeam, ballpossessionawayteam
FROM cand
WHERE idfixture BETWEEN -2147483648 AND 2147483647
  AND idhometeam BETWEEN -2147483648 AND 2147483647
  AND idawayteam BETWEEN -2147483648 AND 2147483647
  AND coalesce(length(date) <= 10, true) AND coalesce(length(time) <= 5, true)
  AND coalesce(length(ballpossessionhometeam) <= 4, true)
  AND coalesce(length(ballpossessionawayteam) <= 4, true)
"""

SERVE_MATCH_FACTS_SQL = with_lake_views(_SERVE_QUERY)

SERVE_TEAM_DIMENSION_SQL = """
  WITH seed AS (SELECT DISTINCT idteam, teamcode, teamname FROM team_codes),
  n AS (SELECT idteam, count(*) AS k FROM seed GROUP BY 1)
  SELECT CAST(idteam AS INTEGER) AS idteam, teamcode AS code, teamname AS name
  FROM seed JOIN n USING (idteam)
  WHERE k = 1 AND idteam BETWEEN -2147483648 AND 2147483647
    AND coalesce(length(teamcode) <= 4, true) AND coalesce(length(teamname) <= 45, true)"""

COMPLETE_TEAM_DIMENSION_SQL = f"""
  WITH seeded AS ({SERVE_TEAM_DIMENSION_SQL}),
  items AS (
    SELECT landed_ts, unnest([r.teams.home.id, r.teams.away.id]) AS id, unnest([r.teams.home.name, r.teams.away.name]) AS name
    FROM (SELECT landed_ts, unnest(response) AS r FROM fixture_responses WHERE {sql_good('errors')})
    UNION ALL
    SELECT landed_ts, unnest([r.homeTeam.team_id, r.awayTeam.team_id]), unnest([r.homeTeam.team_name, r.awayTeam.team_name])
    FROM (SELECT landed_ts, unnest(api.fixtures) AS r FROM backfill_fixtures)),
  named AS (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY name IS NULL, landed_ts DESC, name) AS rn FROM items)
  SELECT * FROM seeded
  UNION ALL
  SELECT CAST(id AS INTEGER), NULL, CASE WHEN length(name) <= 45 THEN name END FROM named
  WHERE rn = 1 AND id BETWEEN -2147483648 AND 2147483647 AND id NOT IN (SELECT idteam FROM seeded)"""

TEAM_SEED_VIOLATIONS_SQL = """
  WITH seed AS (SELECT DISTINCT idteam, teamcode, teamname FROM team_codes),
  n AS (SELECT idteam, count(*) AS k FROM seed GROUP BY 1),
  r AS (
    SELECT idteam, 'duplicate_key' AS rule FROM seed JOIN n USING (idteam) WHERE k > 1
    UNION ALL SELECT idteam, 'id_range' FROM seed
      WHERE idteam NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL SELECT idteam, 'code_width' FROM seed WHERE length(teamcode) > 4
    UNION ALL SELECT idteam, 'name_width' FROM seed WHERE length(teamname) > 45
    UNION ALL SELECT idteam, 'null_id' FROM seed WHERE idteam IS NULL)
  SELECT idteam, rule, count(*) AS rows FROM r GROUP BY 1, 2"""

