"""Statistics: pivot both landed layouts into one home/away row per match.

Metrics are looked up by name, never by position, so a reordered or repeated
metric list still gives the right value (the first element with the name).
Documents that cannot give two sides go to a rejects table and the batch
carries on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import (
    first_per_key,
    fixture_id_from_key,
    is_decimal_text,
    nested_element,
    only_fields,
    percent_number,
    trimmed,
    whole_number,
)
from matchlake.functions.parse import PERCENT_RE, WHOLE_RE
from matchlake.operators.fixtures import good_document

# Metric names as the API writes them, keyed by our column stem.
METRICS = {
    "shotsongoal": "Shots on Goal",
    "shotsinsidebox": "Shots insidebox",
    "totalshots": "Total Shots",
    "ballpossession": "Ball Possession",
}
COUNT_METRICS = ("shotsongoal", "shotsinsidebox", "totalshots")

STATISTICS_COLUMNS = [
    "idfixture", "idhometeam", "idawayteam",
    "shotsongoalhometeam", "shotsongoalawayteam",
    "shotsinsideboxhometeam", "shotsinsideboxawayteam",
    "totalshotshometeam", "totalshotsawayteam",
    "ballpossessionhometeam", "ballpossessionawayteam",
]
METRIC_COLUMNS = STATISTICS_COLUMNS[3:]


def _metric_texts(home_value, away_value) -> list[Column]:
    """Home and away metric texts, given functions from a metric name to its text."""
    return [value(name).alias(f"{stem}{side}")
            for stem, name in METRICS.items()
            for side, value in (("hometeam", home_value), ("awayteam", away_value))]


def _typed_metrics(df: DataFrame, keep: list[str]) -> DataFrame:
    """Counts read as whole numbers, possession text unchanged.

    The lookups are projected first and typed in a second projection, so the
    list search runs once per metric even though the parse reads it twice.
    """
    return df.select(*keep, *[F.col(c) if c.startswith("ballpossession") else
                              whole_number(c).alias(c) for c in METRIC_COLUMNS])


def _weekly_value(entry: Column):
    def value(name: str) -> Column:
        return F.get(F.filter(entry["_1"], lambda s: s["type"] == name), 0)["value"]
    return value


def _weekly_row(response: Column) -> list[Column]:
    # Entries as cut by _entries_cut: _0 is the team id, _1 the metric list.
    home, away = F.get(response, 0), F.get(response, 1)
    return [home["_0"].alias("idhometeam"), away["_0"].alias("idawayteam"),
            *_metric_texts(_weekly_value(home), _weekly_value(away))]


def _weekly_pivot(docs: DataFrame, keep: list[str]) -> DataFrame:
    texts = docs.select(*keep, whole_number(F.col("parameters")["fixture"], "bigint").alias("idfixture"),
                        *_weekly_row(F.col("response")))
    return _typed_metrics(texts, [*keep, "idfixture", "idhometeam", "idawayteam"])


# Fields of a weekly statistics entry the pivot reads: team names and logos are not.
WEEKLY_ENTRY_FIELDS = ["team.id", "statistics"]


def _entries_cut(statistics_responses: DataFrame) -> DataFrame:
    """The documents with each team entry cut down to its team id and metric list."""
    return statistics_responses.withColumn("response", only_fields("response", WEEKLY_ENTRY_FIELDS))


def pivot_statistics_weekly(statistics_responses: DataFrame) -> DataFrame:
    """One row per weekly document with two or more team entries: entry 0 home, 1 away."""
    docs = _entries_cut(statistics_responses)
    return _weekly_pivot(docs.where(F.size("response") >= 2), []) \
        .select(*STATISTICS_COLUMNS)


def weekly_statistics_rows(statistics_responses: DataFrame) -> DataFrame:
    """Pivoted rows of good documents (no error, two or more entries), copies not collapsed."""
    docs = _entries_cut(statistics_responses)
    good = docs.where(good_document(F.col("errors")) & (F.size("response") >= 2))
    return _weekly_pivot(good, ["file_key", "landed_ts"]) \
        .select("file_key", "landed_ts", *STATISTICS_COLUMNS)


def ingest_statistics(statistics_responses: DataFrame) -> DataFrame:
    """The weekly statistics table: one row per distinct good document.

    The pivot projects each document down to a dozen columns before copies
    are collapsed, so the shuffle carries small rows, not whole documents.
    """
    return weekly_statistics_rows(statistics_responses).dropDuplicates(["file_key", "landed_ts"])


def quarantine_statistics(statistics_responses: DataFrame) -> DataFrame:
    """Rejected statistics documents with the first reason that applies."""
    teams = F.size("response")
    reason = (F.when(~good_document(F.col("errors")), "error")
              .when(teams == 0, "no_teams")
              .when(teams == 1, "one_team"))
    return (statistics_responses
            .select("file_key", "landed_ts",
                    whole_number(F.col("parameters")["fixture"], "bigint").alias("idfixture"),
                    teams.cast("int").alias("teams"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["file_key", "landed_ts"]))


def _backfill_value(side: str):
    def value(name: str) -> Column:
        return F.get(F.filter(F.col("api.statistics"), lambda s: s["name"] == name), 0)[side]
    return value


def pivot_statistics_backfill(backfill_statistics: DataFrame, keep_doc: bool = False) -> DataFrame:
    """One row per older-layout document, keyed by the fixture id in its file name."""
    doc = ["file_key", "landed_ts"] if keep_doc else []
    texts = backfill_statistics.select(
        *doc, fixture_id_from_key("file_key").alias("idfixture"),
        *_metric_texts(_backfill_value("home"), _backfill_value("away")))
    return _typed_metrics(texts, [*doc, "idfixture"])


def older_results(backfill_fixtures: DataFrame) -> DataFrame:
    """(file_key, landed_ts, idfixture, idhometeam, idawayteam) of listings that are exactly 'Match Finished'."""
    fields = ["fixture_id", "status", "homeTeam.team_id", "awayTeam.team_id"]
    items = backfill_fixtures.select("file_key", "landed_ts", F.explode(only_fields("api.fixtures", fields)).alias("e"))
    return (items.select("file_key", "landed_ts", nested_element(F.col("e"), fields).alias("r"))
            .where(F.col("r.status") == "Match Finished")
            .select("file_key", "landed_ts", F.col("r.fixture_id").alias("idfixture"),
                    F.col("r.homeTeam.team_id").alias("idhometeam"), F.col("r.awayTeam.team_id").alias("idawayteam")))


def paired_statistics(pivoted: DataFrame, results: DataFrame) -> DataFrame:
    """Older-layout statistics with the team ids of their finished fixture.

    A document of an unknown or unfinished fixture gives no row. Repeated
    season documents list the same teams, so one (home, away) pair is kept
    per fixture first.
    """
    finished = (results.groupBy("idfixture")
                .agg(F.min(F.struct(F.col("idhometeam").alias("h"), F.col("idawayteam").alias("a"))).alias("teams"))
                .select("idfixture", F.col("teams.h").alias("idhometeam"), F.col("teams.a").alias("idawayteam")))
    return pivoted.join(finished, "idfixture", "inner").select("file_key", "landed_ts", *STATISTICS_COLUMNS)


def backfill_statistics_rows(backfill_statistics: DataFrame, backfill_fixtures: DataFrame) -> DataFrame:
    """Older-layout statistics paired with their finished fixture for the team ids."""
    return paired_statistics(pivot_statistics_backfill(backfill_statistics, keep_doc=True),
                             older_results(backfill_fixtures))


def current_statistics(weekly: DataFrame, backfill: DataFrame) -> DataFrame:
    """Newest good statistics per fixture across both layouts.

    ``weekly`` is ``ingest_statistics`` (or ``weekly_statistics_rows``)
    output and ``backfill`` is ``backfill_statistics_rows`` output. The latest
    landing wins; on a tie the weekly one, then the greater key. Copies of a
    document tie on every column, so they need not be collapsed first.
    """
    cands = (weekly.withColumn("source", F.lit("weekly"))
             .unionByName(backfill.withColumn("source", F.lit("backfill")))
             .where(F.col("idfixture").isNotNull()))
    order = [F.col("landed_ts").desc_nulls_last(), (F.col("source") == "weekly").desc(),
             F.col("file_key").desc()]
    return first_per_key(cands, ["idfixture"], order).select(*STATISTICS_COLUMNS, "landed_ts", "source")


def possession_pct(current: DataFrame) -> DataFrame:
    """Possession text such as '64%' as numbers for both sides, and whether they add to 100."""
    home = percent_number("ballpossessionhometeam")
    away = percent_number("ballpossessionawayteam")
    return current.select(
        "idfixture", home.alias("home_pct"), away.alias("away_pct"),
        F.when(home.isNotNull() & away.isNotNull(), (home + away) == 100.0).alias("sum_ok"))


def metric_values(statistics_responses: DataFrame, backfill_statistics: DataFrame) -> DataFrame:
    """(metric, value) for every landed metric value of both layouts, repeats included."""
    weekly = (statistics_responses.select(F.explode("response").alias("e"))
              .select(F.explode("e.statistics").alias("s"))
              .select(F.col("s.type").alias("metric"), F.col("s.value").alias("value")))
    older = (backfill_statistics.select(F.explode("api.statistics").alias("s"))
             .select(F.col("s.name").alias("metric"),
                     F.explode(F.array(F.col("s.home"), F.col("s.away"))).alias("value")))
    return weekly.unionByName(older)


def metric_catalog(values: DataFrame) -> DataFrame:
    """How often each metric's values are counts, percents, empty or null."""
    t = trimmed("value")
    is_null = F.col("value").isNull()
    is_empty = ~is_null & (t == "")
    is_count = t.rlike(WHOLE_RE)
    is_pct = t.rlike(PERCENT_RE)
    return values.groupBy("metric").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(is_count).alias("as_count"),
        F.count_if(is_pct).alias("as_percent"),
        F.count_if(is_empty).alias("empty"),
        F.count_if(is_null).alias("nulls"),
        F.count_if(~is_null & ~is_empty & ~is_count & ~is_pct).alias("other"))


def split_mixed_types(statistics_responses: DataFrame) -> DataFrame:
    """Each weekly metric value split into whole-number, percent and text columns."""
    # Copies of a document are identical, so collapsing them per element
    # shuffles small rows instead of whole documents.
    elems = (statistics_responses
             .select("file_key", "landed_ts", F.posexplode("response").alias("entry", "e"))
             .select("file_key", "landed_ts", "entry",
                     F.posexplode("e.statistics").alias("position", "s"))
             .dropDuplicates(["file_key", "landed_ts", "entry", "position"]))
    v = F.col("s.value")
    t = trimmed(v)
    as_int = whole_number(v, "bigint")
    pct_text = trimmed(F.regexp_extract(t, r"^(.*)%$", 1))
    as_pct = F.when(t.endswith("%") & is_decimal_text(pct_text), pct_text.try_cast("double"))
    return elems.select(
        "file_key", "landed_ts", F.col("entry").cast("int"), F.col("position").cast("int"),
        F.col("s.type").alias("type"),
        as_int.alias("value_int"),
        F.when(as_int.isNull(), as_pct).alias("value_pct"),
        F.when(v.isNotNull() & as_int.isNull() & as_pct.isNull(), v).alias("value_string"))
