"""Fixtures: flatten both landed layouts, validate documents, keep snapshots.

A weekly run asks for one competition's fixtures from run day - 7 to run day
+ 6, so a fixture normally lands several times: first 'Not Started', later
with its result. Every landing is kept as a snapshot; ``current_fixtures``
picks the newest one per fixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import (
    first_per_key,
    iso_instant,
    nested_element,
    only_fields,
    starts_with_finished,
    trimmed,
)

FIXTURE_COLUMNS = ["idfixture", "status", "date", "time", "idhometeam", "idawayteam",
                   "goalshometeam", "goalsawayteam"]
SNAPSHOT_COLUMNS = [*FIXTURE_COLUMNS, "idleague", "season", "round", "kickoff_ts", "snapshot_ts",
                    "source", "file_key", "as_of"]
INGEST_COLUMNS = ["file_key", *FIXTURE_COLUMNS, "idleague", "season", "round", "kickoff_ts",
                  "snapshot_ts"]


def good_document(errors: Column) -> Column:
    """A landed call succeeded when its errors text, trimmed, is '[]'."""
    return F.coalesce(trimmed(errors) == "[]", F.lit(False))


def _date_time(iso: Column) -> list[Column]:
    # Date and HH:MM as written in the text; never shifted to another zone.
    return [F.substring(iso, 1, 10).alias("date"), F.substring(iso, 12, 5).alias("time")]


def _weekly_item(r: Column) -> list[Column]:
    fx = r["fixture"]
    return [fx["id"].alias("idfixture"), fx["status"]["long"].alias("status"),
            *_date_time(fx["date"]),
            r["teams"]["home"]["id"].alias("idhometeam"), r["teams"]["away"]["id"].alias("idawayteam"),
            r["goals"]["home"].alias("goalshometeam"), r["goals"]["away"].alias("goalsawayteam")]


def _backfill_item(r: Column) -> list[Column]:
    return [r["fixture_id"].alias("idfixture"), r["status"].alias("status"),
            *_date_time(r["event_date"]),
            r["homeTeam"]["team_id"].alias("idhometeam"), r["awayTeam"]["team_id"].alias("idawayteam"),
            r["goalsHomeTeam"].alias("goalshometeam"), r["goalsAwayTeam"].alias("goalsawayteam")]


def flatten_fixtures_weekly(fixture_responses: DataFrame) -> DataFrame:
    """One eight-column row per listed fixture of every weekly document, any status."""
    return (fixture_responses.select(F.explode("response").alias("r"))
            .select(*_weekly_item(F.col("r"))))


def flatten_fixtures_backfill(backfill_fixtures: DataFrame) -> DataFrame:
    """The same eight columns from older-layout season documents."""
    return (backfill_fixtures.select(F.explode("api.fixtures").alias("r"))
            .select(*_backfill_item(F.col("r"))))


def filter_finished(fixtures: DataFrame) -> DataFrame:
    """Status equal to 'Match Finished' exactly, as ingestion tests it."""
    return fixtures.where(F.col("status") == "Match Finished")


def filter_status_prefix(fixtures: DataFrame, pattern: str = "Match Finished",
                         literal: bool = True) -> DataFrame:
    """Status starting with ``pattern`` (a literal, or a regex anchored at the start)."""
    if literal:
        return fixtures.where(F.startswith(F.col("status"), F.lit(pattern)))
    return fixtures.where(F.col("status").rlike(f"^(?:{pattern})"))


# Element fields of a weekly fixtures list that snapshots keep.
WEEKLY_ITEM_FIELDS = ["fixture.id", "fixture.status.long", "fixture.date", "teams.home.id",
                      "teams.away.id", "goals.home", "goals.away", "league.id", "league.season",
                      "league.round"]

# Element fields of an older-layout fixtures list that snapshots keep.
BACKFILL_ITEM_FIELDS = ["fixture_id", "status", "event_date", "homeTeam.team_id",
                        "awayTeam.team_id", "goalsHomeTeam", "goalsAwayTeam", "round"]


def _repeating(ids: str) -> Column:
    """A document's list of fixture ids if one of them repeats, else null, so that few rows carry a list."""
    return F.when(F.size(F.array_distinct(ids)) < F.size(ids), F.col(ids)).alias("ids")


def _listed_first() -> Column:
    """Whether an exploded element is the first of its document's list with its fixture id."""
    return F.col("ids").isNull() | F.col("r._0").isNull() | (F.array_position("ids", F.col("r._0")) == F.col("pos") + 1)


def weekly_lists(fixture_responses: DataFrame) -> DataFrame:
    """Every good weekly document with its list of fixtures, cut to the fields that snapshots keep."""
    return (fixture_responses.where(good_document(F.col("errors")))
            .select("file_key", "landed_ts", F.col("parameters")["from"].alias("date_from"), _repeating("response.fixture.id"),
                    only_fields("response", WEEKLY_ITEM_FIELDS).alias("fixtures")))


def listed_items(weekly: DataFrame) -> DataFrame:
    """Each fixture of ``weekly_lists``, where it is listed first, with its position.

    The run day (``as_of``) is the request's start date plus 7 days; ``iso``
    keeps the landed kick-off text.
    """
    items = weekly.select("*", F.posexplode("fixtures").alias("pos", "r")).where(_listed_first())
    r = nested_element(F.col("r"), WEEKLY_ITEM_FIELDS)
    return items.select(
        "file_key", "pos", *_weekly_item(r),
        r["league"]["id"].alias("idleague"), r["league"]["season"].alias("season"),
        r["league"]["round"].alias("round"),
        iso_instant(r["fixture"]["date"]).alias("kickoff_ts"),
        F.col("landed_ts").alias("snapshot_ts"),
        F.lit("weekly").alias("source"),
        F.date_add(F.try_to_date("date_from"), 7).alias("as_of"),
        r["fixture"]["date"].alias("iso"))


def weekly_items(fixture_responses: DataFrame) -> DataFrame:
    """Each fixture of every good weekly document (see ``listed_items``); copies of a document are not collapsed."""
    return listed_items(weekly_lists(fixture_responses))


def weekly_snapshots(fixture_responses: DataFrame) -> DataFrame:
    """One row per (document, fixture id) of good weekly documents.

    Copies of a document (same key and landing time) collapse, and a fixture
    listed twice in one document keeps its first element.
    """
    return _one_per_document(weekly_items(fixture_responses))


def _one_per_document(items: DataFrame) -> DataFrame:
    return first_per_key(items, ["file_key", "snapshot_ts", "idfixture"], [F.col("pos")]).drop("pos")


def backfill_items(backfill_fixtures: DataFrame) -> DataFrame:
    """Each fixture of every older-layout document, where it is listed first, with its position.

    Lists are cut and searched for repeated ids before they are exploded: what
    is selected beside an explode is computed again for each of its rows.
    """
    lists = backfill_fixtures.select(
        "file_key", "landed_ts", "idleague", "season", _repeating("api.fixtures.fixture_id"),
        only_fields("api.fixtures", BACKFILL_ITEM_FIELDS).alias("fixtures"))
    items = lists.select("*", F.posexplode("fixtures").alias("pos", "r")).where(_listed_first())
    r = nested_element(F.col("r"), BACKFILL_ITEM_FIELDS)
    flat = items.select(
        "file_key", "pos", *_backfill_item(r),
        "idleague", "season", r["round"].alias("round"),
        iso_instant(r["event_date"]).alias("kickoff_ts"),
        F.col("landed_ts").alias("snapshot_ts"),
        F.lit("backfill").alias("source"),
        F.to_date("landed_ts").alias("as_of"),
        r["event_date"].alias("iso"))
    return flat


def backfill_snapshots(backfill_fixtures: DataFrame) -> DataFrame:
    """One row per (document, fixture id) of older-layout documents, first element winning."""
    return _one_per_document(backfill_items(backfill_fixtures))


def ingest_fixtures(fixture_responses: DataFrame) -> DataFrame:
    """The weekly snapshot table: one typed row per (file_key, fixture id) of good documents."""
    return weekly_snapshots(fixture_responses).select(*INGEST_COLUMNS)


def fixture_rejects(fixture_responses: DataFrame) -> DataFrame:
    """Failed weekly calls, one row per landed document, with the reason."""
    return (fixture_responses.where(~good_document(F.col("errors")))
            .select("file_key", "landed_ts", F.lit("error").alias("reason"), "errors")
            .dropDuplicates(["file_key", "landed_ts"]))


def union_snapshots(fixture_responses: DataFrame, backfill_fixtures: DataFrame,
                    keep_iso: bool = False) -> DataFrame:
    """All snapshots of both layouts, with league, season, round, kick-off and landing time."""
    cols = [*SNAPSHOT_COLUMNS, "iso"] if keep_iso else SNAPSHOT_COLUMNS
    return (weekly_snapshots(fixture_responses).select(*cols)
            .unionByName(backfill_snapshots(backfill_fixtures).select(*cols)))


def snapshot_candidates(fixture_responses: DataFrame, backfill_fixtures: DataFrame) -> DataFrame:
    """Listed fixtures of both layouts with their list position, copies not collapsed."""
    cols = [*SNAPSHOT_COLUMNS, "pos"]
    return (weekly_items(fixture_responses).select(*cols)
            .unionByName(backfill_items(backfill_fixtures).select(*cols)))


def snapshot_order() -> list[Column]:
    """Newest first: run day, landing time, a result over no result, weekly, key."""
    return [F.col("as_of").desc_nulls_last(), F.col("snapshot_ts").desc_nulls_last(),
            starts_with_finished("status").desc(),
            (F.col("source") == "weekly").desc(), F.col("file_key").desc()]


def current_fixtures(candidates: DataFrame) -> DataFrame:
    """The newest snapshot per fixture id; a later snapshot wins even without goals.

    Given rows with a list position (``snapshot_candidates``), the earlier
    element of a document wins a tie, so documents need no collapsing first:
    copies tie on every column and either copy is the same row. That saves a
    shuffle on the path every report takes.
    """
    order = snapshot_order()
    if "pos" in candidates.columns:
        order.append(F.col("pos").asc())
    picked = first_per_key(candidates.where(F.col("idfixture").isNotNull()), ["idfixture"], order)
    return picked.select(*SNAPSHOT_COLUMNS)


def finished_results(current: DataFrame) -> DataFrame:
    """Played matches: status starting with 'Match Finished' and both goals known."""
    return current.where(starts_with_finished("status")
                         & F.col("goalshometeam").isNotNull() & F.col("goalsawayteam").isNotNull())
