"""Plan shape: filters and columns reach the Parquet scan, no Cartesian products,
and one join of fixtures and statistics serves both sides of team_match."""

from __future__ import annotations

import inspect
from datetime import datetime, timezone

import pytest

from matchlake.operators.fixtures import backfill_items
from matchlake.plans import analysis, audits, ingest, serving
from matchlake.plans.shared import LakeViews


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _reports(module):
    """The module's functions of a session and a lake alone."""
    return [name for name, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not name.startswith("_")
            and [p for p, v in inspect.signature(f).parameters.items() if v.default is v.empty] == ["spark", "root"]]


PLANS = [(m, n) for m in (ingest, analysis, audits, serving) for n in _reports(m)]


@pytest.mark.parametrize("module,name", PLANS, ids=[p[1] for p in PLANS])
def test_no_cartesian_product(spark, lake_small, module, name):
    plan = _physical(getattr(module, name)(spark, lake_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_team_match_joins_fixtures_and_statistics_once(spark, lake_small):
    plan = _optimized(LakeViews(spark, lake_small).team_match)
    joins = [line for line in plan.splitlines()
             if "Join Inner" in line and "idhometeam" in line and "idawayteam" in line]
    assert len(joins) == 1, plan
    assert "Generate inline" in plan


def test_lists_are_searched_for_repeated_ids_once_a_document(spark, lake_small):
    plan = _optimized(backfill_items(LakeViews(spark, lake_small).lake.backfill_fixtures))
    assert plan.count("array_distinct") == 1
    assert plan.index("Generate posexplode") < plan.index("array_distinct"), plan  # below it, so before it


def test_landing_cutoff_reaches_the_scan(spark, lake_small):
    cutoff = datetime(2023, 1, 1, tzinfo=timezone.utc)
    df = LakeViews(spark, lake_small, cutoff).current_fixtures
    plan = _physical(df)
    assert "PushedFilters: [IsNotNull(landed_ts), LessThan(landed_ts" in plan


@pytest.mark.parametrize("query", [analysis.league_table, ingest.current_fixtures,
                                   ingest.build_team_match, ingest.ingest_fixtures,
                                   ingest.current_statistics, ingest.ingest_statistics],
                         ids=lambda q: q.__name__)
def test_scans_read_only_needed_nested_fields(spark, lake_small, query):
    plan = _physical(query(spark, lake_small))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        assert "logo" not in line and "venue" not in line and "referee" not in line


@pytest.mark.parametrize("view,most", [("team_match", 4), ("match_candidates", 6)])
def test_matches_stay_split_by_fixture(spark, lake_small, view, most):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = _physical(getattr(LakeViews(spark, lake_small), view))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") <= most, plan
