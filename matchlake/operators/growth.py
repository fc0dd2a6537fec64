"""Growth of the lake in exact numbers of different ids, from weekly bitmaps that merge.

A bitmap has a bit for each id of a range, so the union of two weeks is one
bitwise OR, and counting never reads the documents of earlier weeks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["idleague", "kind", "bucket"]


def weekly_bitmaps(snapshots: DataFrame) -> DataFrame:
    """Fixture and team ids of every competition and landing week (from Monday, UTC) as bitmaps of id ranges."""
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
                    for kind, column in (("fixture", "idfixture"), ("team", "idhometeam"), ("team", "idawayteam"))])
    return (snapshots.select("idleague", F.to_date(F.date_trunc("week", "snapshot_ts")).alias("week_start"), F.inline(ids))
            .groupBy("idleague", "week_start", "kind", F.bitmap_bucket_number("id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits")))


def growth(bitmaps: DataFrame) -> DataFrame:
    """Different fixtures and teams per competition and week: in the week, new in it, and in total so far.

    ``bitmaps`` may hold several rows for a week, as when its documents were
    counted in parts. A null competition is one of its own; null ids don't count.
    """
    weeks = bitmaps.groupBy(*GROUP, "week_start").agg(F.bitmap_or_agg("bits").alias("bits"))
    so_far = Window.partitionBy(*GROUP).orderBy("week_start")
    counted = (weeks.withColumn("now", F.bitmap_count("bits"))
               .withColumn("total", F.bitmap_count(F.bitmap_or_agg("bits").over(so_far)))
               .withColumn("new", F.col("total") - F.coalesce(F.lag("total").over(so_far), F.lit(0))))

    def number(kind: str, value: str, name: str):
        here = (F.col("kind") == kind) & F.col("bucket").isNotNull()
        return F.sum(F.when(here, F.col(value)).otherwise(0)).alias(name)

    by_week = counted.groupBy("idleague", "week_start").agg(
        number("fixture", "now", "fixtures"), number("team", "now", "teams"),
        number("fixture", "new", "new_fixtures"), number("team", "new", "new_teams"))
    earlier = Window.partitionBy("idleague").orderBy("week_start")
    return by_week.select("*", F.sum("new_fixtures").over(earlier).alias("total_fixtures"),
                          F.sum("new_teams").over(earlier).alias("total_teams"))
