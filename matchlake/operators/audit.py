"""Data-quality reports over the landed documents and the derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import starts_with_finished, trimmed, whole_number
from matchlake.operators.fixtures import good_document


def validate_fixture_payloads(fixture_responses: DataFrame) -> DataFrame:
    """One verdict per landed fixtures document: error, empty, count_mismatch or ok."""
    docs = (fixture_responses
            .select("file_key", "landed_ts", F.size("response").cast("int").alias("items"),
                    "errors", "results", F.col("parameters")["league"].alias("league"),
                    F.col("parameters")["from"].alias("date_from"))
            .groupBy("file_key", "landed_ts")
            .agg(F.count(F.lit(1)).alias("copies"),
                 *[F.first(c).alias(c) for c in ("items", "errors", "results", "league",
                                                  "date_from")]))
    verdict = (F.when(~good_document(F.col("errors")), "error")
               .when(F.col("items") == 0, "empty")
               .when(F.col("results").isNull() | (F.col("results") != F.col("items")),
                     "count_mismatch")
               .otherwise("ok"))
    return docs.select("file_key", "landed_ts", "copies", "items", verdict.alias("verdict"),
                       "league", "date_from")


def duplicate_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys stored more than once per table: rows, landing versions, and whether all are equal.

    Equality is tested on a SHA-256 digest of each row's JSON text, so only
    (table, key, time, digest) is shuffled, never the documents themselves.
    Landing times are compared on their own, since JSON text drops microseconds.
    """
    parts = []
    for name, df in tables.items():
        digest = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
        parts.append(df.select(F.lit(name).alias("table_name"), "file_key", "landed_ts",
                               digest.alias("digest")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("table_name", "file_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("landed_ts").alias("versions"),
                 ((F.count_distinct("digest") == 1) & (F.count_distinct("landed_ts") == 1)).alias("identical"))
            .where(F.col("rows") > 1))


def _late(docs: DataFrame, table_name: str) -> DataFrame:
    run_start = F.col("run_day").cast("timestamp") + F.expr("INTERVAL 8 HOURS")
    secs = F.unix_seconds("landed_ts") - F.unix_seconds(run_start)
    return (docs.where(secs >= 24 * 3600)
            .select(F.lit(table_name).alias("table_name"), "file_key", "landed_ts", "run_day",
                    F.floor(secs / 3600).cast("bigint").alias("hours_late")))


def late_landings(fixture_responses: DataFrame, statistics_responses: DataFrame) -> DataFrame:
    """Documents landed 24 hours or more after 08:00 UTC of their run day."""
    fx = (fixture_responses
          .select("file_key", "landed_ts",
                  F.date_sub(F.try_to_date(F.col("parameters")["to"]), 6).alias("run_day"))
          .dropDuplicates(["file_key", "landed_ts"]))
    docs = (statistics_responses
            .select("file_key", "landed_ts", F.col("parameters")["fixture"].alias("fixture"))
            .dropDuplicates(["file_key", "landed_ts"]))
    # First landing per requested fixture: an aggregate (combined map-side)
    # joined back, rather than a window that sorts a whole group in one task.
    first = docs.groupBy("fixture").agg(F.to_date(F.min("landed_ts")).alias("run_day"))
    st = docs.join(first, docs["fixture"].eqNullSafe(first["fixture"]), "left") \
        .select(docs["file_key"], docs["landed_ts"], first["run_day"])
    return _late(fx, "fixture_responses").unionByName(_late(st, "statistics_responses"))


def _history_order() -> list[Column]:
    # Oldest first; an unknown run day counts as oldest, as in current_fixtures.
    return [F.col("as_of").asc_nulls_first(), F.col("snapshot_ts").asc_nulls_first(),
            F.col("source"), F.col("file_key")]


def fixture_status_history(snapshots: DataFrame) -> DataFrame:
    """Statuses each fixture went through, consecutive repeats dropped."""
    w = Window.partitionBy("idfixture").orderBy(*_history_order())
    prev = F.lag(F.struct(F.col("status").alias("s")), 1).over(w)
    changed = prev.isNull() | ~prev["s"].eqNullSafe(F.col("status"))
    keys = [F.col("as_of"), F.col("snapshot_ts"), F.col("source"), F.col("file_key")]
    step = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(keys)], F.col("status").alias("status"))
    marked = snapshots.select("idfixture", step.alias("step"), changed.alias("changed"))
    hist = marked.groupBy("idfixture").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sort_array(F.collect_list(F.when(F.col("changed"), F.col("step")))).alias("steps"))
    statuses = F.transform("steps", lambda s: s["status"])
    return hist.select("idfixture", statuses.alias("statuses"), "snapshots",
                       (F.size(statuses) - 1).cast("int").alias("changes"),
                       F.element_at(statuses, -1).alias("final_status"))


def rescheduled_fixtures(snapshots: DataFrame) -> DataFrame:
    """Fixtures whose kick-off moved between snapshots, first and latest kick-off."""
    order = F.struct("as_of", "snapshot_ts", "source", "file_key")
    per = snapshots.groupBy("idfixture").agg(
        F.count_distinct("kickoff_ts").alias("kickoffs"),
        F.min_by("kickoff_ts", order).alias("first_kickoff"),
        F.max_by("kickoff_ts", order).alias("last_kickoff"))
    secs = F.unix_seconds("last_kickoff") - F.unix_seconds("first_kickoff")
    return (per.where(F.col("kickoffs") > 1)
            .select("idfixture", "first_kickoff", "last_kickoff", "kickoffs",
                    (secs / 86400).cast("int").alias("days_moved")))


def statistics_coverage(current_fixtures: DataFrame, current_statistics: DataFrame) -> DataFrame:
    """Per competition and season: finished fixtures with (joinable) statistics, and orphans."""
    st = current_statistics.select("idfixture", F.col("idhometeam").alias("s_home"),
                                   F.col("idawayteam").alias("s_away"), F.lit(True).alias("has"))
    rows = current_fixtures.join(st, "idfixture", "left")
    fin = starts_with_finished("status")
    has = F.coalesce(F.col("has"), F.lit(False))
    same = (F.col("s_home").eqNullSafe(F.col("idhometeam"))
            & F.col("s_away").eqNullSafe(F.col("idawayteam")))
    return rows.groupBy("idleague", "season").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count_if(fin).alias("finished"),
        F.count_if(fin & has).alias("with_statistics"),
        F.count_if(fin & has & same).alias("joinable"),
        F.count_if(~fin & has).alias("orphan_statistics"))


STATISTICS_KEY_PREFIX = "raw-data/provider/statistics/statistics-"


def statistics_fetch_plan(current_fixtures: DataFrame, current_statistics: DataFrame) -> DataFrame:
    """Finished fixtures with no good statistics document yet, and the key to land it under."""
    return (current_fixtures.where(F.col("status") == "Match Finished")
            .join(current_statistics.select("idfixture"), "idfixture", "left_anti")
            .select("idfixture", "idleague", "season", "kickoff_ts",
                    F.concat(F.lit(STATISTICS_KEY_PREFIX), F.col("idfixture").cast("string"),
                             F.lit(".json")).alias("target_key")))


def team_name_mismatches(fixture_responses: DataFrame, team_codes: DataFrame) -> DataFrame:
    """API team names that differ from every seed name of the same id.

    Names are first reduced to (id, name) pairs with their document counts,
    so the seed only meets one row per distinct pair.
    """
    sides = F.array(F.col("r.teams.home"), F.col("r.teams.away"))
    pairs = (fixture_responses.select("file_key", F.explode("response").alias("r"))
             .select("file_key", F.explode(sides).alias("t"))
             .select("file_key", F.col("t.id").alias("idteam"), F.col("t.name").alias("api_name"))
             .groupBy("idteam", "api_name").agg(F.count_distinct("file_key").alias("documents")))
    seed = team_codes.groupBy("idteam").agg(F.collect_set("teamname").alias("names"),
                                            F.min("teamname").alias("seed_name"))
    return (pairs.join(seed, "idteam", "inner")
            .where(F.col("api_name").isNotNull() & ~F.array_contains("names", F.col("api_name")))
            .select("idteam", "api_name", "seed_name", "documents"))


def approx_distinct(df: DataFrame, groups: Sequence[str], columns: dict[str, Column],
                    exact_below: int = 100, lg_k: int = 14,
                    with_rows: bool = False) -> DataFrame:
    """HyperLogLog distinct counts per group, made exact where the count is small.

    The sketch (DataSketches HLL, 2^lg_k buckets, about 1.04 / sqrt(2^lg_k)
    relative error: 0.8% at the default) is a compact binary buffer that
    merges across partitions, so one pass with partial aggregation builds it. Where a group's
    estimate for a column falls under a safety margin above ``exact_below``,
    a second pass counts that column exactly for that group only; such
    columns hold few distinct values, so the map-side aggregate collapses
    them and the pass stays cheap.
    """
    margin = exact_below * 2
    names = list(columns)
    keys = list(groups) or ["_g"]
    valued = df.select(*(groups or [F.lit(0).alias("_g")]),
                       *[c.alias(n) for n, c in columns.items()])
    est = valued.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.round(F.hll_sketch_estimate(F.hll_sketch_agg(n, lg_k))).cast("bigint").alias(f"_a_{n}")
          for n in names])
    any_small = F.lit(False)
    for n in names:
        any_small = any_small | (F.col(f"_a_{n}") < margin)
    flags = est.where(any_small).select(
        *keys, *[(F.col(f"_a_{n}") < margin).alias(f"_s_{n}") for n in names])
    # Without groups the flags are one row: broadcast it, so the rows are not
    # all hashed on one constant key into a single task. With groups, the
    # flags have one row per group and adaptive execution decides by size.
    flags = flags if groups else F.broadcast(flags)
    exact = (valued.join(flags, keys, "inner").groupBy(*keys)
             .agg(*[F.count_distinct(F.when(F.col(f"_s_{n}"), F.col(n))).alias(f"_e_{n}")
                    for n in names]))
    out = [F.when(F.col(f"_a_{n}") < margin, F.col(f"_e_{n}")).otherwise(F.col(f"_a_{n}"))
           .alias(n) for n in names]
    rows = [F.col("rows")] if with_rows else []
    return est.join(exact, keys, "left").select(*groups, *out, *rows)
