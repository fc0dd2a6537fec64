"""Helpers that keep one huge group, or a table of unknown size, from landing in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.session import checkpoint_root

#: Rows that a table may have to be copied to every executor (some tens of MB).
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, whatever executors are lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, saved; marked for a broadcast join only if its counted rows are within ``limit``."""
    df = saved(df)
    return F.broadcast(df) if df.count() <= limit else df


def total_before(rows: DataFrame, group: str, chunk: str, order: list[Column], value: str,
                 name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``chunk``, then ``order``. Chunk totals are summed
    first, so a task only ever sorts one chunk, however large its group is.
    """
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
              .select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(group, chunk).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(chunks, [group, chunk])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within"))
