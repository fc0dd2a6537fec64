"""Row-selection and ranking helpers built from windows and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    A ``row_number() = 1`` filter lets Spark insert a partial group limit
    before the shuffle, so only each map task's best row per key moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def competition_rank(df: DataFrame, groups: Sequence[str], scores: Sequence[str],
                     name: str = "rank") -> DataFrame:
    """Standard competition rank (1, 2, 2, 4) by ``scores`` descending within ``groups``.

    A team's rank is one more than the number of rows in its group with a
    strictly better score tuple. Rather than sorting every row of a group in
    one task, the window runs over the histogram of distinct score tuples,
    which stays small however many rows share a group; the rank is then
    joined back on the score tuple.
    """
    keys = [*groups, *scores]
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ahead = (Window.partitionBy(*groups)
             .orderBy(*[F.col(s).desc() for s in scores])
             .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                       (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias(name))
    cond = [df[k].eqNullSafe(hist[f"_k_{k}"]) for k in keys]
    return df.join(hist, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def md5_bucket(text: Column, modulus: int) -> Column:
    """First 8 hex digits of MD5(text), read unsigned, modulo ``modulus``.

    Depends on the value only, never on partitioning or run.
    """
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")
