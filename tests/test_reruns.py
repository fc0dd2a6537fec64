"""Versions, reruns after failures, and which listing of a fixture counts."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from matchlake.operators import audit
from matchlake.operators import fixtures as fx
from matchlake.sources import versions
from matchlake.streaming.state import read_current_fixtures, run_current_fixtures_stream
from tests.documents import fixture_item, fixtures_doc, fixtures_frame, lake_schema


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="matchlake-")


def test_latest_version_may_be_empty(spark):
    table, rows = f"{_fresh()}/t", spark.range(3)
    assert versions.read_latest(spark, table) is None
    versions.write_version(rows, table)
    rows.write.parquet(f"{table}/version=99999999999999999999-unfinished")  # never recorded
    assert versions.read_latest(spark, table).count() == 3
    versions.write_version(rows.limit(0), table)
    assert versions.read_latest(spark, table).count() == 0


def test_first_listing_of_a_fixture_counts_in_batch_and_stream(spark):
    # Made up for the test: one document lists the fixture twice.
    listed = [fixture_item(5, "Not Started", "2023-01-10T15:00:00+00:00", 1, 2),
              fixture_item(5, "Match Finished", "2023-01-10T15:00:00+00:00", 1, 2, 1, 0)]
    weekly = fixtures_frame(spark, [fixtures_doc("w", datetime(2023, 1, 10, 8), listed)])
    older = spark.createDataFrame([], lake_schema(spark, "backfill_fixtures"))
    assert [r.status for r in fx.union_snapshots(weekly, older).collect()] == ["Not Started"]
    assert [r.status for r in fx.current_fixtures(fx.snapshot_candidates(weekly, older)).collect()] == ["Not Started"]
    out = _fresh()
    weekly.write.parquet(f"{out}/weekly")
    older.write.parquet(f"{out}/older")
    run_current_fixtures_stream(spark, f"{out}/weekly", f"{out}/older", f"{out}/checkpoint")
    assert [r.status for r in read_current_fixtures(spark, f"{out}/checkpoint").collect()] == ["Not Started"]


def test_documents_a_microsecond_apart_are_not_identical(spark):
    rows = [("a", datetime(2023, 1, 1, 0, 0, 0, i), "x") for i in (1, 2)] + [("b", datetime(2023, 1, 1), "x")] * 2
    got = audit.duplicate_documents({"t": spark.createDataFrame(rows, "file_key string, landed_ts timestamp, v string")})
    assert {r.file_key: r.identical for r in got.collect()} == {"a": False, "b": True}
