"""Match tables stored for their joins: bucketed and sorted by fixture, so reports join them without a shuffle.

Fixtures, statistics and predictions meet on the fixture id in every report.
Tables that the jobs write once a week in buckets of that id are read by
many reports as they lie. The catalog knows the buckets, the files alone don't.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.shared import LakeViews
from matchlake.session import configure, work_dir

#: Tables of current state, each with the fixture id.
MATCH_TABLES = ("current_fixtures", "current_statistics", "chosen_predictions")
KEY = "idfixture"


def store_by_fixture(rows: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write ``rows`` below ``path`` as catalog table ``table``, one sorted file for each bucket."""
    (rows.repartition(buckets, KEY).write.option("path", path)
     .bucketBy(buckets, KEY).sortBy(KEY).saveAsTable(table))


def register_stored(spark: SparkSession, prefix: str, out: str, buckets: int) -> None:
    """Make the tables below ``out`` known to a session whose catalog lacks them."""
    for name in MATCH_TABLES:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(f"{out}/{name}").schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}_{name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{out}/{name}'")


class StoredViews(LakeViews):
    """The derived tables of a lake, read from its stored match tables ``<prefix>_<name>``."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = configure(spark)
        for name in MATCH_TABLES:
            setattr(self, name, spark.table(f"{prefix}_{name}"))


def store_match_tables(spark: SparkSession, root: str, out: str, prefix: str, buckets: int | None = None) -> StoredViews:
    """Store a lake's current fixtures, statistics and predictions below ``out``; return reports' views of them.

    All tables need the same number of ``buckets``, by default that of shuffle
    partitions. Choose it so that a bucket of the largest table fits a task.
    """
    views = LakeViews(spark, root)
    for name in MATCH_TABLES:
        rows = getattr(views, name).where(F.col(KEY).isNotNull())
        store_by_fixture(rows, f"{prefix}_{name}", f"{out}/{name}",
                         buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return StoredViews(spark, prefix)


def team_match_from_stored(spark: SparkSession, root: str) -> DataFrame:
    """The feature rows, from match tables stored for the join."""
    prefix = f"matches_{uuid.uuid4().hex[:12]}"
    return store_match_tables(spark, root, work_dir(spark, prefix), prefix).team_match
