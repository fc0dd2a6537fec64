"""Versioned Parquet tables: every write adds a version, readers take the latest.

Jobs never delete what an earlier run wrote. A rerun that must replace a
table writes a new ``version=<id>`` folder; readers pick the greatest id.
Version ids sort by write time (UTC, microseconds) with a random suffix.
Each write is recorded in a small table of versions once its data is complete;
readers find the newest one there, so a version without rows counts and an
unfinished one doesn't.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Folder of the recorded versions; Spark leaves it out when it reads the table.
MANIFEST = "_versions"


def new_version() -> str:
    """A version id that sorts after every earlier one written by this clock."""
    return f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def is_missing(err: Exception) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def write_version(df: DataFrame, table: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder.

    Readers see the version once it is complete, since only then is it recorded.
    """
    version = new_version()
    path = f"{table}/version={version}"
    df.write.options(**options).format(fmt).save(path)
    (df.sparkSession.createDataFrame([(version,)], "version string")
     .coalesce(1).write.mode("append").parquet(f"{table}/{MANIFEST}"))
    return path


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the newest version of ``table``, or None before the first write."""
    try:
        newest = spark.read.schema("version string").parquet(f"{table}/{MANIFEST}").agg(F.max("version")).first()[0]
    except Exception as err:
        if is_missing(err):
            return None
        raise
    return f"{table}/version={newest}" if newest else None


def read_latest(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest version of a table (None before the first write)."""
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
