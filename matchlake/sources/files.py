"""File sinks and sources of the lake: CSV tables, raw JSON lines, prediction lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV options shared by writer and reader: nulls get their own marker so that
# empty text survives, and white space inside values is kept as written.
CSV_OPTIONS = {"escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
CORRUPT = "corrupt"


def write_csv(df: DataFrame, path: str, num_files: int | None = None, mode: str = "append",
              header: bool = True) -> None:
    """Write a table as CSV files with a header line each and no index column.

    ``num_files`` fixes the file count (1 gives a single file, written by one
    task); left unset, Spark writes one file per partition, which is the
    choice that scales.
    """
    out = df.repartition(num_files) if num_files else df
    out.write.mode(mode).option("header", header).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read CSV files back with an explicit schema (no inference pass)."""
    return (spark.read.schema(schema).option("header", header).options(**CSV_OPTIONS)
            .option("mode", "PERMISSIVE").csv(path))


def land_json_lines(df: DataFrame, path: str, partition_col: str, junk_line: str | None = None,
                    mode: str = "append") -> None:
    """Land each row as one JSON text line (nulls written out), partitioned by a column.

    ``junk_line`` adds one line that is not JSON to every partition, as a
    console line landed beside a payload would be. Files are compressed, since
    field names repeat in every line; Spark's readers take them as they are.
    """
    data = [c for c in df.columns if c != partition_col]
    lines = df.select(
        F.to_json(F.struct(*data), {"ignoreNullFields": "false",
                                    "timestampFormat": JSON_TIMESTAMP}).alias("value"),
        partition_col)
    if junk_line is not None:
        lines = lines.unionByName(df.select(partition_col).distinct()
                                  .select(F.lit(junk_line).alias("value"), partition_col))
    lines.write.mode(mode).partitionBy(partition_col).text(path, compression="gzip")


def read_json_lines(spark: SparkSession, path: str, schema: StructType,
                    multi_line: bool = False) -> DataFrame:
    """Read landed JSON, keeping unparsable input in ``corrupt``.

    Line mode reads one document per line, so a junk line spoils only
    itself; ``multi_line`` reads one pretty-printed document per file.
    """
    full = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    return (spark.read.schema(full)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("timestampFormat", JSON_TIMESTAMP).option("multiLine", multi_line)
            .json(path))


def write_prediction_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write (idfixture, idteam, xgoals) as headerless CSV lines."""
    df.select("idfixture", "idteam", "xgoals").write.mode(mode).option("header", False).csv(path)


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless prediction files as typed rows; lines whose ids are not integers drop out."""
    raw = spark.read.option("header", False).csv(path).toDF("col0", "col1", "col2")
    typed = raw.select(F.col("col0").try_cast("bigint").alias("idfixture"),
                       F.col("col1").try_cast("bigint").alias("idteam"),
                       F.col("col2").try_cast("double").alias("xgoals"))
    return typed.where(F.col("idfixture").isNotNull() & F.col("idteam").isNotNull())


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new_rows(df: DataFrame, table_path: str, keys: list[str], staging_path: str) -> DataFrame:
    """Append to a Parquet table only the rows whose keys it lacks; return those rows.

    The new rows are staged first, so the returned frame stays what this run
    appended even after the table has grown, and a repeated load adds nothing.
    """
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(table_path).select(*keys)
        delta = df.join(existing, keys, "left_anti")
    except Exception as err:  # first load: no table yet
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        delta = df
    delta.write.parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    staged.write.mode("append").parquet(table_path)
    return staged
