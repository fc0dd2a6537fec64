"""The fetch operator with a made-up transport: answers, failures and the rate budget."""

from __future__ import annotations

import time

from matchlake.sources import fetch as ft


def _transport():
    # Made up for the test: answers every fixture but 13, which fails.
    import json

    class Fake:
        def get(self, path, params):
            if params.get("fixture") == "13":
                raise ConnectionError("reset by peer")
            return 200, json.dumps({"errors": [], "response": [], "parameters": params})
    return Fake()


def test_fetch_answers_each_request_and_keeps_failures(spark):
    plan = spark.createDataFrame([(i, None) for i in (11, 12, 13)], "idfixture bigint, target_key string")
    got = {r["request_id"]: r for r in
           ft.fetch(ft.statistics_requests(plan), _transport, per_minute=6000, partitions=2).collect()}
    assert set(got) == {"statistics-11", "statistics-12", "statistics-13"}
    assert got["statistics-11"]["status"] == 200 and got["statistics-11"]["error"] is None
    assert got["statistics-13"]["status"] is None and "ConnectionError" in got["statistics-13"]["error"]
    assert got["statistics-12"]["target_key"].endswith("statistics-12.json")


def test_fetch_spaces_calls_to_the_budget(spark):
    plan = spark.createDataFrame([(i, None) for i in range(4)], "idfixture bigint, target_key string")
    start = time.monotonic()
    rows = ft.fetch(ft.statistics_requests(plan), _transport, per_minute=240, partitions=1).collect()
    elapsed = time.monotonic() - start
    assert len(rows) == 4
    assert elapsed >= 3 * 60.0 / 240  # three waits of a quarter second
    stamps = sorted(r["fetched_ts"] for r in rows)
    gaps = [(b - a).total_seconds() for a, b in zip(stamps, stamps[1:])]
    assert min(gaps) >= 0.24


def test_window_requests_carry_the_request(spark):
    windows = spark.createDataFrame([("39", "2020", "2021-01-05", "2021-01-18")],
                                    "league string, season string, date_from string, date_to string")
    r = ft.fixtures_window_requests(windows).first()
    assert r["params"] == {"league": "39", "season": "2020", "from": "2021-01-05", "to": "2021-01-18"}
    assert r["path"] == "fixtures"
