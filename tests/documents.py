"""Small landed documents built by the tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tests.conftest import data_root


def lake_schema(spark: SparkSession, table: str):
    return spark.read.parquet(f"{data_root()}/sf0.001/{table}.parquet").schema


def fixture_item(fid, status, date, home, away, gh=None, ga=None, league=1, season=2023,
                 round_="Regular Season - 1"):
    return {
        "fixture": {"id": fid, "referee": None, "timezone": "UTC", "date": date, "timestamp": 0,
                    "periods": {"first": None, "second": None},
                    "venue": {"id": None, "name": "Ground", "city": "Town"},
                    "status": {"long": status, "short": "FT", "elapsed": 90}},
        "league": {"id": league, "name": "League", "country": "Land", "logo": "", "flag": "",
                   "season": season, "round": round_},
        "teams": {"home": {"id": home, "name": f"Team {home}", "logo": "", "winner": None},
                  "away": {"id": away, "name": f"Team {away}", "logo": "", "winner": None}},
        "goals": {"home": gh, "away": ga},
        "score": {"halftime": {"home": None, "away": None}, "fulltime": {"home": gh, "away": ga},
                  "extratime": {"home": None, "away": None},
                  "penalty": {"home": None, "away": None}},
    }


def fixtures_doc(key, landed: datetime, items, date_from="2023-01-03", errors="[]", results=None,
                 league="1"):
    return {"file_key": key, "landed_ts": landed, "get": "fixtures",
            "parameters": {"league": league, "from": date_from, "to": "2023-01-16",
                           "season": "2022"},
            "errors": errors, "results": len(items) if results is None else results,
            "paging": {"current": 1, "total": 1}, "response": items}


def fixtures_frame(spark: SparkSession, docs) -> DataFrame:
    schema = lake_schema(spark, "fixture_responses")
    return spark.createDataFrame(docs, schema)


def team_stats(team, metrics: list[tuple[str, str | None]]):
    return {"team": {"id": team, "name": f"Team {team}", "logo": ""},
            "statistics": [{"type": t, "value": v} for t, v in metrics]}


def statistics_doc(fid, landed: datetime, entries, errors="[]", key=None):
    return {"file_key": key or f"raw-data/provider/statistics/statistics-{fid}.json",
            "landed_ts": landed, "idleague": 1, "season": 2023, "get": "fixtures/statistics",
            "parameters": {"fixture": str(fid)}, "errors": errors, "results": len(entries),
            "paging": {"current": 1, "total": 1}, "response": entries}


def statistics_frame(spark: SparkSession, docs) -> DataFrame:
    schema = lake_schema(spark, "statistics_responses")
    return spark.createDataFrame(docs, schema)

