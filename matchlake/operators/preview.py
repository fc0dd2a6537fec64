"""Preview of the coming week: each fixture with both teams' season record so far.

Matches and the coming fixtures' sides go through one running sum per team and
season, ordered by time, so no fixture is joined to all of a team's matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import first_per_key
from matchlake.operators.fixtures import snapshot_order
from matchlake.operators.marts import served_xg
from matchlake.operators.standings import team_rows

RUN_HOUR = 8  # A weekly run starts at 08:00 UTC of its run day.
TEAM = ["idleague", "season", "idteam"]
RECORD = ["played", "points", "goal_diff", "xg_diff"]


def coming_fixtures(listed: DataFrame, days: int = 7) -> DataFrame:
    """One row per weekly run and fixture dated within ``days`` days from the run day on."""
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    ahead = listed.where((F.col("source") == "weekly") & F.col("idfixture").isNotNull()
                         & day.between(F.col("as_of"), F.date_add("as_of", days - 1)))
    order = [*snapshot_order(), *([F.col("pos").asc()] if "pos" in listed.columns else [])]
    return first_per_key(ahead, ["as_of", "idfixture"], order).select(
        F.col("as_of").alias("run_day"), "idfixture", "idleague", "season", "kickoff_ts", "idhometeam", "idawayteam")


def next_week_preview(listed: DataFrame, results_xg: DataFrame) -> DataFrame:
    """Coming fixtures with each side's matches, points, goal and xG difference before the run.

    A side without earlier matches, or with an unknown team, competition or
    season, has zeros and no xG difference. xG counts where both sides have
    it, rounded as in the served table.
    """
    coming = coming_fixtures(listed)
    sides = coming.select("*", F.inline(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"id{s}team").alias("idteam")) for s in ("home", "away")])))
    sides = sides.select(*TEAM, (F.col("run_day").cast("timestamp") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")).alias("at"),
                         F.struct("side", *coming.columns).alias("coming"))
    rounded = results_xg.withColumns({c: served_xg(c) for c in ("xg_home", "xg_away")})
    known = F.lit(True)
    for c in TEAM:
        known = known & F.col(c).isNotNull()
    matches = team_rows(rounded).where(known & F.col("kickoff_ts").isNotNull()).select(
        *TEAM, F.col("kickoff_ts").alias("at"), F.lit(1).alias("played"), "points",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        (F.col("xg_for") - F.col("xg_against")).alias("xg_diff"))
    rows = sides.unionByName(matches, allowMissingColumns=True)
    # Sides with an unknown key are spread by fixture, not gathered under one null key. A
    # match that starts as the run does comes after it, since null flags sort first.
    apart = F.when(~known, F.col("coming.idfixture"))
    before = (Window.partitionBy(*TEAM, apart).orderBy("at", F.col("played").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, 0))
    records = (rows.select("coming", *[F.sum(c).over(before).alias(c) for c in RECORD])
               .where(F.col("coming").isNotNull()).select("coming.*", *RECORD))
    out = []
    for side in ("home", "away"):
        for c in RECORD:
            value = F.max(F.when(F.col("side") == side, F.col(c)))
            out.append((value.cast("decimal(20,4)") if c == "xg_diff" else F.coalesce(value, F.lit(0)).cast("bigint"))
                       .alias(f"{side}_{c}"))
    return records.groupBy(*coming.columns).agg(*out)
