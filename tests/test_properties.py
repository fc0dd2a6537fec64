"""Properties: results do not depend on partitioning, and both layouts flatten alike."""

from __future__ import annotations

from datetime import datetime

from matchlake.operators import fixtures as fx
from matchlake.plans import analysis, ingest
from tests.documents import fixture_item, fixtures_doc, fixtures_frame, lake_schema


def test_results_do_not_depend_on_shuffle_partitions(spark, lake_odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append((sorted(map(tuple, ingest.current_fixtures(spark, lake_odd).collect()),
                                key=repr),
                         sorted(map(tuple, analysis.league_table(spark, lake_odd).collect()),
                                key=repr)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]


def test_both_layouts_flatten_alike(spark):
    # Made up for the test: one finished fixture landed in both layouts, in UTC.
    weekly = fixtures_frame(spark, [fixtures_doc(
        "w", datetime(2021, 1, 5, 8), [fixture_item(7, "Match Finished", "2020-10-07T16:40:00+00:00",
                                                    901, 902, 3, 2)])])
    older = spark.createDataFrame([{
        "file_key": "b", "landed_ts": datetime(2021, 1, 4, 17), "idleague": 1, "season": 2020,
        "api": {"results": 1, "fixtures": [{
            "fixture_id": 7, "league_id": 1, "event_date": "2020-10-07T16:40:00+00:00",
            "event_timestamp": 0, "round": "Round 5", "status": "Match Finished",
            "statusShort": "FT", "homeTeam": {"team_id": 901, "team_name": "A", "logo": ""},
            "awayTeam": {"team_id": 902, "team_name": "B", "logo": ""}, "goalsHomeTeam": 3,
            "goalsAwayTeam": 2, "score": {"halftime": "1-1", "fulltime": "3-2",
                                          "extratime": None, "penalty": None}}]}}],
        lake_schema(spark, "backfill_fixtures"))
    a = fx.flatten_fixtures_weekly(weekly).collect()
    b = fx.flatten_fixtures_backfill(older).collect()
    assert a == b
    assert tuple(a[0]) == (7, "Match Finished", "2020-10-07", "16:40", 901, 902, 3, 2)
