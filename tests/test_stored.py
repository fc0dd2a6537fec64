"""Stored match tables: joins without a shuffle, and the same reports as from the landed lake."""

from __future__ import annotations

import tempfile
import uuid

from matchlake.plans.shared import LakeViews
from matchlake.plans.stored import MATCH_TABLES, StoredViews, register_stored, store_match_tables


def test_stored_tables_join_without_exchange(spark, lake_small):
    prefix, out = f"t{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="matchlake-")
    stored, landed = store_match_tables(spark, lake_small, out, prefix, buckets=6), LakeViews(spark, lake_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        for name in ("team_match", "match_candidates"):
            plan = getattr(stored, name)._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for name in ("team_match", "results", "match_candidates"):
        got, want = getattr(stored, name), getattr(landed, name)
        assert got.exceptAll(want).count() == 0 and got.count() == want.count() > 0

    for name in MATCH_TABLES:  # another session's catalog doesn't know the tables; dropping them leaves their files
        spark.sql(f"DROP TABLE {prefix}_{name}")
    register_stored(spark, prefix, out, 6)
    assert StoredViews(spark, prefix).team_match.count() == landed.team_match.count()
