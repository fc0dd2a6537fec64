"""When each match first reached the served table, had every weekly load run on time.

A load sees the rows landed before it. Instead of replaying every load, each
source is cut to its best row per key and load, a running maximum gives what a
load would have picked, and a match's state holds from one change to the next.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import starts_with_finished
from matchlake.operators.marts import fits_match_facts, served_xg

LOAD_HOUR = 10
_OPEN_END = date(9999, 12, 31)


def load_day(landed: str, first: date) -> Column:
    """Day of the first load, on Tuesdays at 10:00 UTC from ``first`` on, that sees a row landed then."""
    shifted = F.to_date(F.col(landed) - F.expr(f"INTERVAL {LOAD_HOUR} HOURS"))
    return F.when(F.col(landed).isNotNull(), F.greatest(F.next_day(shifted, "Tue"), F.lit(first)))


def _as_of_loads(rows: DataFrame, keys: list[str], picked: list[str]) -> DataFrame:
    """The greatest ``picked`` values that each load sees per key, from ``load`` up to (not at) ``until``.

    Rows are first cut to one per key and load, so a window partition holds
    at most one row per load however often a key occurs.
    """
    best = rows.groupBy(*keys, "load").agg(*[F.max(c).alias(c) for c in picked])
    by_load = Window.partitionBy(*keys).orderBy("load")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, 0)
    return best.select(*keys, "load", F.coalesce(F.lead("load").over(by_load), F.lit(_OPEN_END)).alias("until"),
                       *[F.max(c).over(so_far).alias(c) for c in picked])


def serving_delay(candidates: DataFrame, weekly_statistics: DataFrame, older_pivots: DataFrame,
                  older_results: DataFrame, predictions: DataFrame, first: date, last: date) -> DataFrame:
    """(idfixture, first_load, xg_load): the first load that serves a match, and that serves it with both xG.

    ``xg_load`` is null when no load has both. Loads run weekly from ``first``
    to ``last``; matches that none of them serves give no row.
    """
    def seen(df: DataFrame, landed: str = "landed_ts") -> DataFrame:
        return df.withColumn("load", load_day(landed, first)).where(F.col("load") <= F.lit(last))

    position = -F.col("pos") if "pos" in candidates.columns else F.lit(0)
    fixtures = seen(candidates, "snapshot_ts").select("idfixture", "load", F.struct(
        "as_of", "snapshot_ts", starts_with_finished("status").alias("finished"),
        (F.col("source") == "weekly").alias("weekly"), "file_key", position.alias("position"),
        "idhometeam", "idawayteam", "date", "time").alias("fixture"))
    # An older-layout document counts once a finished listing of its fixture has landed too.
    paired = seen(older_results).groupBy("idfixture").agg(F.min("load").alias("paired"))
    older = (seen(older_pivots).join(paired, "idfixture")
             .withColumn("load", F.greatest("load", "paired")).withColumn("weekly", F.lit(False)))
    columns = ["idfixture", "load", F.struct("landed_ts", "weekly", "file_key", "ballpossessionhometeam",
                                             "ballpossessionawayteam").alias("stats")]
    stats = (seen(weekly_statistics).withColumn("weekly", F.lit(True)).select(*columns)
             .unionByName(older.select(*columns)))
    states = _as_of_loads(fixtures.unionByName(stats, allowMissingColumns=True).where(F.col("idfixture").isNotNull()),
                          ["idfixture"], ["fixture", "stats"])
    served = (states.where(F.col("fixture.finished") & F.col("stats").isNotNull())
              .select("idfixture", "load", "until", "fixture.idhometeam", "fixture.idawayteam", "fixture.date",
                      "fixture.time", "stats.ballpossessionhometeam", "stats.ballpossessionawayteam")
              .where(fits_match_facts()).select("idfixture", "idhometeam", "idawayteam", "load", "until"))

    scored = seen(predictions).select("idfixture", "idteam", "load", F.struct(
        "landed_ts", "file_key", "line_no", "xgoals").alias("line"))
    known = (_as_of_loads(scored, ["idfixture", "idteam"], ["line"])
             .where(served_xg("line.xgoals").isNotNull()))
    joined = served
    for side in ("home", "away"):
        one = known.select("idfixture", F.col("idteam").alias(f"id{side}team"), F.col("load").alias(f"{side}_load"),
                           F.col("until").alias(f"{side}_until"))
        joined = joined.join(one, ["idfixture", f"id{side}team"], "left")
    start, end = F.greatest("load", "home_load", "away_load"), F.least("until", "home_until", "away_until")
    both = F.col("home_load").isNotNull() & F.col("away_load").isNotNull() & (start < end)

    def instant(day: Column) -> Column:
        return day.cast("timestamp") + F.expr(f"INTERVAL {LOAD_HOUR} HOURS")

    return (joined.groupBy("idfixture").agg(F.min("load").alias("first_load"), F.min(F.when(both, start)).alias("xg_load"))
            .select(F.col("idfixture").cast("int").alias("idfixture"), instant(F.col("first_load")).alias("first_load"),
                    instant(F.col("xg_load")).alias("xg_load")))
