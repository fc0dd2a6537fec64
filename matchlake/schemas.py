"""Schemas of the lake's derived tables (column order is the served order)."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TEAM_MATCH = _schema(
    ("idfixture", LongType()), ("idteam", LongType()), ("goals", IntegerType()),
    ("shotsongoal", IntegerType()), ("shotsinsidebox", IntegerType()),
    ("totalshots", IntegerType()), ("ballpossession", StringType()))

# Fixture snapshots as the ingestion jobs store them.
SNAPSHOTS = _schema(
    ("idfixture", LongType()), ("status", StringType()), ("date", StringType()), ("time", StringType()),
    ("idhometeam", LongType()), ("idawayteam", LongType()), ("goalshometeam", IntegerType()),
    ("goalsawayteam", IntegerType()), ("idleague", LongType()), ("season", IntegerType()), ("round", StringType()),
    ("kickoff_ts", TimestampType()), ("snapshot_ts", TimestampType()), ("source", StringType()),
    ("file_key", StringType()), ("as_of", DateType()))

TRAINING_SET = _schema(*[(f.name, f.dataType) for f in TEAM_MATCH.fields[2:]])

PREDICTIONS = _schema(("idfixture", LongType()), ("idteam", LongType()), ("xgoals", DoubleType()))

STATISTICS = _schema(
    ("idfixture", LongType()), ("idhometeam", LongType()), ("idawayteam", LongType()),
    *[(f"{m}{s}", IntegerType()) for m in ("shotsongoal", "shotsinsidebox", "totalshots")
      for s in ("hometeam", "awayteam")],
    ("ballpossessionhometeam", StringType()), ("ballpossessionawayteam", StringType()))


def match_facts(scale: int = 4) -> StructType:
    """The served match table; xG scale is a parameter."""
    return _schema(
        ("idfixture", IntegerType()), ("idhometeam", IntegerType()), ("idawayteam", IntegerType()),
        ("date", StringType()), ("time", StringType()),
        ("goalshometeam", IntegerType()), ("goalsawayteam", IntegerType()),
        ("xgoalshometeam", DecimalType(10, scale)), ("xgoalsawayteam", DecimalType(10, scale)),
        *[(f.name, f.dataType) for f in STATISTICS.fields[3:]])


TEAMS = _schema(("idteam", IntegerType()), ("code", StringType()), ("name", StringType()))


# Landed document tables as the lake stores them (landing times as instants).
LANDED_DDL = {
    "fixture_responses": (
        "file_key string, landed_ts timestamp, get string, "
        "parameters struct<league:string,`from`:string,`to`:string,season:string>, errors string, "
        "results int, paging struct<current:int,total:int>, "
        "response array<struct<fixture:struct<id:bigint,referee:string,timezone:string,date:string,"
        "timestamp:bigint,periods:struct<first:bigint,second:bigint>,"
        "venue:struct<id:bigint,name:string,city:string>,"
        "status:struct<long:string,short:string,elapsed:int>>,"
        "league:struct<id:bigint,name:string,country:string,logo:string,flag:string,season:int,"
        "round:string>,teams:struct<home:struct<id:bigint,name:string,logo:string,winner:boolean>,"
        "away:struct<id:bigint,name:string,logo:string,winner:boolean>>,"
        "goals:struct<home:int,away:int>,score:struct<halftime:struct<home:int,away:int>,"
        "fulltime:struct<home:int,away:int>,extratime:struct<home:int,away:int>,"
        "penalty:struct<home:int,away:int>>>>"),
    "statistics_responses": (
        "file_key string, landed_ts timestamp, idleague bigint, season int, get string, "
        "parameters struct<fixture:string>, errors string, results int, "
        "paging struct<current:int,total:int>, response array<struct<team:struct<id:bigint,"
        "name:string,logo:string>,statistics:array<struct<type:string,value:string>>>>"),
    "backfill_fixtures": (
        "file_key string, landed_ts timestamp, idleague bigint, season int, "
        "api struct<results:int,fixtures:array<struct<fixture_id:bigint,league_id:bigint,"
        "event_date:string,event_timestamp:bigint,round:string,status:string,statusShort:string,"
        "homeTeam:struct<team_id:bigint,team_name:string,logo:string>,"
        "awayTeam:struct<team_id:bigint,team_name:string,logo:string>,goalsHomeTeam:int,"
        "goalsAwayTeam:int,score:struct<halftime:string,fulltime:string,extratime:string,"
        "penalty:string>>>>"),
    "backfill_statistics": (
        "file_key string, landed_ts timestamp, "
        "api struct<results:int,statistics:array<struct<name:string,home:string,away:string>>>"),
    "xg_lines": "file_key string, line_no int, line string, landed_ts timestamp",
}


def landed_schema(name: str) -> StructType:
    """The fixed schema of a landed document table (needs an active session to parse)."""
    return StructType.fromDDL(LANDED_DDL[name])
