"""Streaming statistics, scoring and incremental ingestion."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlake.operators import fixtures as fx
from matchlake.operators import statistics as st
from matchlake.schemas import TEAM_MATCH, landed_schema

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Fewest partitions of a new stream's state (if the session allows as many), since their number stays for good.
LEAST_STATE_PARTITIONS = 16


def state_on_disk(spark: SparkSession) -> None:
    # Join and de-duplication state grows with the fixtures seen; keep it in
    # RocksDB (spills to local disk, checkpointed) unless a provider is set.
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_landed(spark: SparkSession, name: str, folder: str, max_files: int | None = None) -> DataFrame:
    """A file stream of landed documents of one table, with its fixed schema."""
    reader = spark.readStream.schema(landed_schema(name)).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start(spark: SparkSession, writer: DataStreamWriter, folder: str | None = None) -> StreamingQuery:
    """Start a stream that takes in what has landed, its state in two partitions for each task that runs at once.

    Every batch opens and commits the state of all partitions, however little
    arrived, so Spark's usual 200 would take most of the time.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.trigger(availableNow=True).start(folder)
    finally:
        spark.conf.set(key, before)


def land_documents(df: DataFrame, folder: str) -> None:
    """Land documents as Parquet files by landing date (appending, as new files arrive).

    A date's documents are gathered first, so that not every task writes a file for every date.
    """
    df.withColumn("landing_date", F.to_date("landed_ts")).hint("rebalance", "landing_date").write.mode("append") \
        .partitionBy("landing_date").parquet(folder)


def finish(query) -> None:
    """Wait for a query's end and raise what it failed with."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_statistics_stream(spark: SparkSession, fixtures_dir: str, statistics_dir: str, out: str,
                          checkpoint: str) -> None:
    """Statistics rows of matches finished in some arrived fixtures document.

    A stream-stream join keyed by fixture id: a statistics document arriving
    before its finished fixture waits in the join state and is emitted once
    the fixture arrives. Each (file_key, landed_ts) is emitted at most once:
    both sides are de-duplicated in state, and the file sink commits each
    micro-batch exactly once. Rejected documents go to a rejects table.
    """
    state_on_disk(spark)
    fixtures = read_landed(spark, "fixture_responses", fixtures_dir)
    finished = (fixtures.where(fx.good_document(F.col("errors")))
                .select(F.explode("response").alias("r"))
                .where(F.col("r.fixture.status.long") == "Match Finished")
                .select(F.col("r.fixture.id").alias("fid"))
                .dropDuplicates(["fid"]))
    stats_docs = read_landed(spark, "statistics_responses", statistics_dir)
    rows = st.weekly_statistics_rows(stats_docs).dropDuplicates(["file_key", "landed_ts"])
    joined = rows.join(finished, rows["idfixture"] == finished["fid"], "inner").drop("fid")
    q1 = start(spark, joined.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{checkpoint}/statistics"), f"{out}/statistics")
    rejects = st.quarantine_statistics(stats_docs)
    q2 = start(spark, rejects.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{checkpoint}/rejects"), f"{out}/statistics_rejects")
    finish(q1)
    finish(q2)


def run_scoring_stream(spark: SparkSession, team_match_dir: str, model_path: str, out: str,
                       checkpoint: str) -> None:
    """Score each newly written team_match file and append headerless prediction lines.

    The model is loaded once per run; the file sink and checkpoint make a
    restart resume without repeats.
    """
    model = PipelineModel.load(model_path)
    rows = spark.readStream.schema(TEAM_MATCH).parquet(team_match_dir)
    scored = model.transform(rows).select("idfixture", "idteam", "xgoals")
    q = (scored.writeStream.format("csv").option("header", False).outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    finish(q)


def run_incremental_ingest(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                           max_files: int | None = None) -> None:
    """One weekly run: ingest only fixtures documents not processed before.

    The file source remembers processed files, de-duplication state remembers
    documents, so one delivered again in another file adds nothing, and the
    file sink commits every batch once, also after a stop midway. Failed calls
    go to a rejects table in the same way. ``max_files`` bounds a batch.
    """
    state_on_disk(spark)
    weekly = fx.weekly_lists(read_landed(spark, "fixture_responses", landing_dir, max_files))
    rows = fx.listed_items(weekly.dropDuplicates(["file_key", "landed_ts"])).select(*fx.INGEST_COLUMNS)
    rejects = fx.fixture_rejects(read_landed(spark, "fixture_responses", landing_dir))
    queries = [start(spark, frame.writeStream.format("parquet").outputMode("append")
                     .option("checkpointLocation", f"{checkpoint}/{name}"), f"{out}/{name}")
               for name, frame in (("fixtures", rows), ("fixture_rejects", rejects))]
    for query in queries:
        finish(query)
