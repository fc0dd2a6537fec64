"""Fetching API documents as a Spark job.

A request table (one row per call) is spread over ``partitions`` tasks;
each task calls the API through an injected transport, spacing its calls so
that all tasks together stay within the global per-minute budget (each task
gets 1/n of it). Answers come back as rows (request, status, body, error) and
are landed as one JSON document per line, keyed by the request, so a retried
task rewrites the same keys rather than adding documents.

The transport is a factory called once per task, so connections are made on
the executors; tests pass one that replays generated documents.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.audit import STATISTICS_KEY_PREFIX
from matchlake.sources.versions import new_version

FETCH_SCHEMA = ("request_id string, path string, params map<string,string>, target_key string, "
                "status int, body string, error string, fetched_ts timestamp")


class Transport(Protocol):
    def get(self, path: str, params: dict[str, str]) -> tuple[int, str]:
        """Perform one GET; return the HTTP status and the body text."""


class HttpTransport:
    """GET requests against a base URL with a key header (for a real API)."""

    def __init__(self, base_url: str, key_header: str, key: str, timeout: float = 30.0):
        self.base_url, self.key_header, self.key, self.timeout = base_url, key_header, key, timeout

    def get(self, path: str, params: dict[str, str]) -> tuple[int, str]:
        url = f"{self.base_url.rstrip('/')}/{path}?{urllib.parse.urlencode(params)}"
        req = urllib.request.Request(url, headers={self.key_header: self.key})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return resp.status, resp.read().decode("utf-8")


def fetch(requests: DataFrame, transport: Callable[[], Transport], per_minute: float = 30.0,
          partitions: int = 1) -> DataFrame:
    """Call the API once per request row within a global per-minute budget.

    ``requests`` has request_id, path, params (map) and target_key. With n
    partitions each task waits 60 * n / per_minute seconds between calls.
    """
    interval = 60.0 * partitions / per_minute
    columns = ["request_id", "path", "params", "target_key", "status", "body", "error",
               "fetched_ts"]

    # Runs on executors: it uses only the standard library and pandas.
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time as clock

        import pandas as pds
        client = transport()
        last = None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if last is not None:
                    wait = last + interval - clock.monotonic()
                    if wait > 0:
                        clock.sleep(wait)
                last = clock.monotonic()
                params = dict(row.params) if row.params is not None else {}
                status, body, error = None, None, None
                try:
                    status, body = client.get(row.path, params)
                except Exception as err:  # a failed call is a row, not a failed job
                    error = f"{type(err).__name__}: {err}"
                out.append({"request_id": row.request_id, "path": row.path, "params": params,
                            "target_key": row.target_key, "status": status, "body": body,
                            "error": error, "fetched_ts": pds.Timestamp.now(tz="UTC")})
            yield pds.DataFrame(out, columns=columns)

    return requests.repartition(partitions, "request_id").mapInPandas(run, FETCH_SCHEMA)


def fixtures_window_requests(windows: DataFrame) -> DataFrame:
    """Requests for one competition and season between two dates (weekly layout).

    ``windows`` has league, season, date_from and date_to (text, as sent).
    """
    params = F.create_map(F.lit("league"), F.col("league").cast("string"),
                          F.lit("season"), F.col("season").cast("string"),
                          F.lit("from"), F.col("date_from"), F.lit("to"), F.col("date_to"))
    rid = F.concat_ws("-", F.lit("fixtures"), "league", "season", "date_from", "date_to")
    return windows.select(rid.alias("request_id"), F.lit("fixtures").alias("path"),
                          params.alias("params"),
                          F.concat(F.lit("raw-data/provider/fixtures/league-"),
                                   F.col("league").cast("string"), F.lit("-fixtures-"),
                                   F.col("date_to"), F.lit(".json")).alias("target_key"))


def fixtures_season_requests(league_seasons: DataFrame, timezone: str = "Europe/London") -> DataFrame:
    """Requests for whole competition seasons in the older layout, in London time."""
    rid = F.concat_ws("-", F.lit("season"), "idleague", "season")
    return league_seasons.select(
        rid.alias("request_id"),
        F.concat(F.lit("fixtures/league/"), F.col("idleague").cast("string")).alias("path"),
        F.create_map(F.lit("timezone"), F.lit(timezone), F.lit("season"),
                     F.col("season").cast("string")).alias("params"),
        F.concat(F.lit("raw-data/provider/fixtures/fixtures-league-"),
                 F.col("idleague").cast("string"), F.lit("-"), F.col("season").cast("string"),
                 F.lit(".json")).alias("target_key"))


def statistics_requests(plan: DataFrame) -> DataFrame:
    """One statistics request per planned finished fixture (see statistics_fetch_plan)."""
    return plan.select(
        F.concat(F.lit("statistics-"), F.col("idfixture").cast("string")).alias("request_id"),
        F.lit("fixtures/statistics").alias("path"),
        F.create_map(F.lit("fixture"), F.col("idfixture").cast("string")).alias("params"),
        F.coalesce(F.col("target_key"),
                   F.concat(F.lit(STATISTICS_KEY_PREFIX), F.col("idfixture").cast("string"),
                            F.lit(".json"))).alias("target_key"))


def land_answers(fetched: DataFrame, folder: str) -> None:
    """Land each answer body as one JSON line by fetch date; failed calls are kept apart.

    Each run lands under its own run id, so documents carry the request key
    and readers keep the newest landing per key.
    """
    ok = F.col("error").isNull() & (F.col("status") == 200)
    day = F.to_date("fetched_ts").alias("ingest_date")
    run = F.lit(new_version()).alias("run")
    (fetched.where(ok).select(F.to_json(F.struct(
        "target_key", "request_id", F.col("body"))).alias("value"), day, run)
     .write.mode("append").partitionBy("ingest_date", "run").text(f"{folder}/documents"))
    (fetched.where(~ok).select("request_id", "target_key", "status", "error", day, run)
     .write.mode("append").partitionBy("ingest_date", "run").parquet(f"{folder}/failed"))
