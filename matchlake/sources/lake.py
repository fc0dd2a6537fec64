"""The landed lake: one Parquet table per landed source under a root folder."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from matchlake.session import configure
from matchlake.sources.versions import is_missing

LANDED_TABLES = (
    "fixture_responses",
    "statistics_responses",
    "backfill_fixtures",
    "backfill_statistics",
    "xg_lines",
    "object_events",
    "team_codes",
)

# Tables stamped with a landing time; a cut-off applies to these.
_TIMED = {"fixture_responses", "statistics_responses", "backfill_fixtures",
          "backfill_statistics", "xg_lines"}


class Lake:
    """Reads the landed tables of one lake root.

    ``landed_before`` replays the lake as an earlier run saw it: every timed
    table keeps only rows landed strictly before that instant (UTC). The
    filter is on a plain column, so it reaches the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, landed_before: datetime | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        if landed_before is not None and landed_before.tzinfo is None:
            landed_before = landed_before.replace(tzinfo=timezone.utc)
        self.landed_before = landed_before

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """One landed table; wall-clock UTC timestamps are read as instants."""
        df = self.spark.read.parquet(self.path(name))
        ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
        if ntz:
            df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
        if self.landed_before is not None and name in _TIMED:
            df = df.where(F.col("landed_ts") < F.lit(self.landed_before))
        return df

    @cached_property
    def is_stored(self) -> bool:
        """Whether the root is an ingestion job's output folder rather than one of landed documents."""
        try:
            self.spark.read.parquet(f"{self.root}/older_results")
        except Exception as err:
            if not is_missing(err):
                raise
            return False
        return True

    def stored(self, name: str, landed: str = "landed_ts", schema: StructType | None = None) -> DataFrame:
        """A table that the ingestion jobs stored below the root, with its column of landing times."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(f"{self.root}/{name}")
        return df if self.landed_before is None else df.where(F.col(landed) < F.lit(self.landed_before))

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return self.read(name)
        raise AttributeError(name)
