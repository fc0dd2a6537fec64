"""Current state kept by streams: the newest row of every key, whatever the order of arrival.

Each stream keeps one row for a key in Spark's streaming state, which is
checkpointed with the stream's progress, so restarts and repeated deliveries
change nothing. Reports read the state where it lies: a late prediction, for
example, changes its team's figures as soon as its batch is through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions import starts_with_finished
from matchlake.operators import fixtures as fx
from matchlake.operators import predictions, standings
from matchlake.operators import statistics as st
from matchlake.plans.shared import LakeViews
from matchlake.session import configure
from matchlake.streaming.jobs import finish, read_landed, start, state_on_disk


def keep_newest(rows: DataFrame, keys: list[str], order: list[Column], checkpoint: str) -> StreamingQuery:
    """Keep the row with the greatest ``order`` (nulls smallest) for every key; take in what has landed and stop."""
    state_on_disk(rows.sparkSession)
    newest = (rows.select(*keys, F.struct("*").alias("row"), F.struct(*order).alias("order"))
              .groupBy(*keys).agg(F.max_by("row", "order").alias("row")))
    return start(rows.sparkSession, newest.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint))


def read_newest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows that ``keep_newest`` holds at present."""
    state = spark.read.format("statestore").load(checkpoint)
    held = state.schema["value"].dataType.fields[0].name
    return state.select(F.col("value")[held].alias("row")).select("row.*")


def _fixtures(spark: SparkSession, weekly_dir: str, older_dir: str, checkpoint: str) -> StreamingQuery:
    weekly, older = read_landed(spark, "fixture_responses", weekly_dir), read_landed(spark, "backfill_fixtures", older_dir)
    order = [F.col("as_of"), F.col("snapshot_ts"), starts_with_finished("status"), F.col("source") == "weekly",
             F.col("file_key"), -F.col("pos")]
    return keep_newest(fx.snapshot_candidates(weekly, older).where("idfixture IS NOT NULL"), ["idfixture"], order, checkpoint)


def run_current_fixtures_stream(spark: SparkSession, weekly_dir: str, older_dir: str, checkpoint: str) -> None:
    """Take newly landed documents of both layouts into the current state of every fixture."""
    finish(_fixtures(spark, weekly_dir, older_dir, checkpoint))


def read_current_fixtures(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The streamed state in the columns of the current fixtures."""
    return read_newest(spark, checkpoint).select(*fx.SNAPSHOT_COLUMNS)


def run_match_streams(spark: SparkSession, dirs: dict[str, str], checkpoint: str) -> None:
    """Take what has newly landed in all five sources into the state that match reports read."""
    landed = {name: read_landed(spark, name, folder) for name, folder in dirs.items() if not name.endswith("fixtures")}
    document = [F.col("landed_ts"), F.col("file_key")]
    teams = [part for team in ("idhometeam", "idawayteam") for part in (F.col(team).isNull(), -F.col(team))]  # smallest first
    streams = {
        "weekly_statistics": (st.weekly_statistics_rows(landed["statistics_responses"]), ["idfixture"], document),
        "older_pivots": (st.pivot_statistics_backfill(landed["backfill_statistics"], keep_doc=True), ["idfixture"], document),
        "older_results": (st.older_results(read_landed(spark, "backfill_fixtures", dirs["backfill_fixtures"])), ["idfixture"], teams),
        "parsed_predictions": (predictions.parse_prediction_lines(landed["xg_lines"]), ["idfixture", "idteam"],
                               [*document, F.col("line_no")])}
    running = [_fixtures(spark, dirs["fixture_responses"], dirs["backfill_fixtures"], f"{checkpoint}/current_fixtures")]
    running += [keep_newest(*stream, f"{checkpoint}/{name}") for name, stream in streams.items()]
    for query in running:
        finish(query)


class StreamedViews(LakeViews):
    """The derived tables of a lake, from the state that ``run_match_streams`` keeps."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = configure(spark)
        self.current_fixtures = read_current_fixtures(spark, f"{checkpoint}/current_fixtures")
        for name in ("weekly_statistics", "older_pivots", "older_results", "parsed_predictions"):
            setattr(self, name, read_newest(spark, f"{checkpoint}/{name}"))


def goals_vs_expected(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Goals and expected goals per competition, season and team, as of the last batches."""
    return standings.goals_vs_expected(StreamedViews(spark, checkpoint).results_with_statistics_xg)
