"""Feature and serving tables: team_match, training_set, match_facts, teams.

``team_match`` turns each match into two side-neutral rows with one join of
fixtures and statistics followed by ``inline`` of a two-element array, so
both sides share a single shuffle. Served tables are checked against the
target database's constraints (primary key, not null, widths) before loading;
rows that break one are listed, not loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from matchlake.functions import only_fields, starts_with_finished
from matchlake.operators.fixtures import good_document
from matchlake.operators.predictions import with_both_sides
from matchlake.operators.statistics import COUNT_METRICS, METRIC_COLUMNS

TEAM_MATCH_COLUMNS = ["idfixture", "idteam", "goals", "shotsongoal", "shotsinsidebox",
                      "totalshots", "ballpossession"]
TRAINING_COLUMNS = ["goals", "shotsongoal", "shotsinsidebox", "totalshots", "ballpossession"]
MATCH_FACTS_COLUMNS = [
    "idfixture", "idhometeam", "idawayteam", "date", "time", "goalshometeam", "goalsawayteam",
    "xgoalshometeam", "xgoalsawayteam", *METRIC_COLUMNS]

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Column widths of the served tables.
MATCH_WIDTHS = {"date": 10, "time": 5, "ballpossessionhometeam": 4, "ballpossessionawayteam": 4}
TEAM_WIDTHS = {"code": 4, "name": 45}


def _side(side: str, team: str) -> Column:
    return F.struct(
        F.col(f"id{team}").alias("idteam"), F.col(f"goals{team}").alias("goals"),
        *[F.col(f"{m}{team}").alias(m) for m in COUNT_METRICS],
        F.col(f"ballpossession{team}").alias("ballpossession"))


def team_match(current_fixtures: DataFrame, current_statistics: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match joined on fixture and both team ids; swapped statistics drop out.

    ``keep`` names further fixture columns, such as the season, that both rows carry.
    Both inputs are split by fixture already. The teams are compared as ranges,
    since Spark would take equalities as join keys and shuffle both sides again.
    """
    fx = current_fixtures.select("idfixture", "idhometeam", "idawayteam", "goalshometeam", "goalsawayteam", *keep)
    st = current_statistics.select(F.col("idfixture").alias("_idfixture"), F.col("idhometeam").alias("_home"),
                                   F.col("idawayteam").alias("_away"), *METRIC_COLUMNS)
    same_teams = (F.col("idhometeam").between(F.col("_home"), F.col("_home"))
                  & F.col("idawayteam").between(F.col("_away"), F.col("_away")))
    joined = fx.join(st, (F.col("idfixture") == F.col("_idfixture")) & same_teams, "inner")
    return (joined.select("idfixture", *keep, F.inline(F.array(_side("home", "hometeam"),
                                                               _side("away", "awayteam"))))
            .select(*TEAM_MATCH_COLUMNS, *keep))


def training_set(team_match_rows: DataFrame) -> DataFrame:
    """Rows with a known result, label first, without the ids."""
    return team_match_rows.where(F.col("goals").isNotNull()).select(*TRAINING_COLUMNS)


def fixture_team_mismatch(current_fixtures: DataFrame, current_statistics: DataFrame) -> DataFrame:
    """Fixtures whose statistics list other teams than the fixture, swapped or different."""
    fx = current_fixtures.select("idfixture", F.col("idhometeam").alias("fixture_home"),
                                 F.col("idawayteam").alias("fixture_away"))
    st = current_statistics.select("idfixture", F.col("idhometeam").alias("stats_home"),
                                   F.col("idawayteam").alias("stats_away"))
    same = (F.col("fixture_home").eqNullSafe(F.col("stats_home"))
            & F.col("fixture_away").eqNullSafe(F.col("stats_away")))
    swapped = (F.col("stats_home").eqNullSafe(F.col("fixture_away"))
               & F.col("stats_away").eqNullSafe(F.col("fixture_home")))
    return (fx.join(st, "idfixture", "inner").where(~same)
            .withColumn("kind", F.when(swapped, "swapped").otherwise("different")))


def match_candidates(current_fixtures: DataFrame, current_statistics: DataFrame,
                     chosen_predictions: DataFrame) -> DataFrame:
    """Finished matches with statistics and both sides' unrounded xG (null when unscored).

    Statistics join on fixture id only: team ids, date, time and goals come
    from the fixture, metrics as landed.
    """
    fx = (current_fixtures.where(starts_with_finished("status"))
          .select("idfixture", "idhometeam", "idawayteam", "date", "time",
                  "goalshometeam", "goalsawayteam"))
    m = fx.join(current_statistics.select("idfixture", *METRIC_COLUMNS), "idfixture", "inner")
    return (with_both_sides(m, chosen_predictions, "xgoalshometeam", "xgoalsawayteam")
            .select(*MATCH_FACTS_COLUMNS))


def _in_int_range(c: Column) -> Column:
    return c.between(INT_MIN, INT_MAX)


def match_facts_violations(candidates: DataFrame) -> DataFrame:
    """One row per (idfixture, rule) broken: null_id, id_range, *_width, duplicate_key."""
    ids = ["idfixture", "idhometeam", "idawayteam"]
    checks = [
        ("null_id", F.greatest(*[F.col(c).isNull() for c in ids])),
        ("id_range", F.greatest(*[F.coalesce(~_in_int_range(F.col(c)), F.lit(False)) for c in ids])),
        *[(f"{c}_width", F.coalesce(F.char_length(c) > w, F.lit(False)))
          for c, w in MATCH_WIDTHS.items()],
    ]
    flagged = candidates.select(
        "idfixture", F.array(*[F.when(ok, F.lit(rule)) for rule, ok in checks]).alias("_r"))
    per_row = (flagged.select("idfixture", F.explode(F.array_compact("_r")).alias("rule"))
               .groupBy("idfixture", "rule").agg(F.count(F.lit(1)).alias("rows")))
    return per_row.unionByName(_duplicate_keys(candidates, "idfixture"))


def _duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """(key, 'duplicate_key', rows) for every key on more than one row.

    A grouped count rather than a count over a window: map tasks pre-count
    their rows, so a key held by a large share of all rows (or every null
    key) is never gathered into one task.
    """
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(key, F.lit("duplicate_key").alias("rule"), "rows"))


def fits_match_facts() -> Column:
    """Whether a candidate match row meets every constraint of the served table."""
    ok = F.lit(True)
    for c in ("idfixture", "idhometeam", "idawayteam"):
        ok = ok & F.col(c).isNotNull() & _in_int_range(F.col(c))
    for c, w in MATCH_WIDTHS.items():
        ok = ok & F.coalesce(F.char_length(c) <= w, F.lit(True))
    return ok


def served_xg(xgoals: Column | str, scale: int = 4) -> Column:
    """xG as served: rounded half away from zero to ``scale`` decimals, null when out of range."""
    return F.round(xgoals, scale).try_cast(DecimalType(10, scale))


def served_match_facts(candidates: DataFrame, scale: int = 4) -> DataFrame:
    """Rows that meet every constraint, typed for the served table."""
    ids = ["idfixture", "idhometeam", "idawayteam"]
    typed = []
    for c in MATCH_FACTS_COLUMNS:
        if c in ids:
            typed.append(F.col(c).cast("int").alias(c))
        elif c.startswith("xgoals"):
            typed.append(served_xg(c, scale).alias(c))
        else:
            typed.append(F.col(c))
    # Candidates come from tables holding one row per fixture (and one
    # prediction per fixture and team), so the key is unique by construction;
    # the duplicate-key rule is still checked in match_facts_violations.
    return candidates.where(fits_match_facts()).select(*typed)


def distinct_seed(team_codes: DataFrame) -> DataFrame:
    """The team seed with rows equal in every column counted once."""
    return team_codes.select("idteam", "teamcode", "teamname").distinct()


def team_seed_violations(team_codes: DataFrame) -> DataFrame:
    """Every (idteam, rule) the distinct seed rows break, with how many rows break it."""
    seed = distinct_seed(team_codes)
    checks = [
        ("id_range", F.coalesce(~_in_int_range(F.col("idteam")), F.lit(False))),
        ("code_width", F.coalesce(F.char_length("teamcode") > TEAM_WIDTHS["code"], F.lit(False))),
        ("name_width", F.coalesce(F.char_length("teamname") > TEAM_WIDTHS["name"], F.lit(False))),
        ("null_id", F.col("idteam").isNull()),
    ]
    flagged = seed.select("idteam", F.array(*[F.when(ok, F.lit(r)) for r, ok in checks]).alias("_r"))
    per_row = (flagged.select("idteam", F.explode(F.array_compact("_r")).alias("rule"))
               .groupBy("idteam", "rule").agg(F.count(F.lit(1)).alias("rows")))
    return per_row.unionByName(_duplicate_keys(seed.where(F.col("idteam").isNotNull()), "idteam"))


def team_dimension(team_codes: DataFrame) -> DataFrame:
    """Seed rows that meet the teams table's constraints, as (idteam int, code, name)."""
    seed = distinct_seed(team_codes)
    ok = (F.col("idteam").isNotNull() & _in_int_range(F.col("idteam"))
          & F.coalesce(F.char_length("teamcode") <= TEAM_WIDTHS["code"], F.lit(True))
          & F.coalesce(F.char_length("teamname") <= TEAM_WIDTHS["name"], F.lit(True)))
    # An id kept must sit on exactly one seed row, so that row's values are
    # the group's only values: count and take them in one aggregate.
    single = (seed.groupBy("idteam")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("teamcode").alias("teamcode"),
                   F.first("teamname").alias("teamname"))
              .where(F.col("_n") == 1))
    return (single.where(ok)
            .select(F.col("idteam").cast("int").alias("idteam"),
                    F.col("teamcode").alias("code"), F.col("teamname").alias("name")))


def playing_teams(fixture_responses: DataFrame, backfill_fixtures: DataFrame) -> DataFrame:
    """(``idteam``, ``name``) of every team listed in a good document: its name in the latest one that gives any.

    Of several names landed at the same time, the smallest counts.
    """
    def sides(docs: DataFrame, listed: str, fields: list[str]) -> DataFrame:
        items = docs.select("landed_ts", F.explode(only_fields(listed, fields)).alias("r"))
        teams = F.array(*[F.struct(F.col(f"r._{i}").alias("idteam"), F.col(f"r._{i + 1}").alias("name")) for i in (0, 2)])
        return items.select("landed_ts", F.inline(teams))

    weekly = sides(fixture_responses.where(good_document(F.col("errors"))), "response",
                   ["teams.home.id", "teams.home.name", "teams.away.id", "teams.away.name"])
    older = sides(backfill_fixtures, "api.fixtures",
                  ["homeTeam.team_id", "homeTeam.team_name", "awayTeam.team_id", "awayTeam.team_name"])
    return (weekly.unionByName(older).groupBy("idteam", "landed_ts").agg(F.min("name").alias("name"))
            .groupBy("idteam").agg(F.max_by("name", F.when(F.col("name").isNotNull(), F.col("landed_ts"))).alias("name")))


def missing_teams(playing: DataFrame, served: DataFrame) -> DataFrame:
    """Teams that play but aren't in the ``served`` teams table, in its columns; names may be too long for it."""
    return (playing.where(F.col("idteam").isNotNull() & _in_int_range(F.col("idteam")))
            .select(F.col("idteam").cast("int").alias("idteam"), F.lit(None).cast("string").alias("code"), "name")
            .join(served.select("idteam"), "idteam", "left_anti"))


def new_rows(later: DataFrame, served: DataFrame, key: str = "idfixture") -> DataFrame:
    """Rows of a later run whose key the served table lacks; loading them twice adds nothing."""
    return later.join(served.select(key), key, "left_anti")


def changed_xg(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Served matches whose xG changed (null versus value counts) between two runs."""
    old = earlier.select("idfixture", F.col("xgoalshometeam").alias("old_xgoalshometeam"),
                         F.col("xgoalsawayteam").alias("old_xgoalsawayteam"))
    new = later.select("idfixture", "xgoalshometeam", "xgoalsawayteam")
    differs = (~F.col("old_xgoalshometeam").eqNullSafe(F.col("xgoalshometeam"))
               | ~F.col("old_xgoalsawayteam").eqNullSafe(F.col("xgoalsawayteam")))
    return (old.join(new, "idfixture", "inner").where(differs)
            .select("idfixture", "old_xgoalshometeam", "old_xgoalsawayteam",
                    "xgoalshometeam", "xgoalsawayteam"))


def merge_by_key(served: DataFrame, updates: DataFrame, key: str = "idfixture") -> DataFrame:
    """The served table with ``updates`` columns replacing its values on matching keys."""
    cols = [c for c in updates.columns if c != key]
    upd = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in cols],
                         F.lit(True).alias("_hit"))
    merged = served.join(upd, key, "left")
    out = [F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in cols
           else F.col(c) for c in served.columns]
    return merged.select(*out)
