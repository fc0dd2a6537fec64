"""Which team rows need a new prediction: those never scored, and those whose statistics changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.statistics import COUNT_METRICS

FEATURES = [*COUNT_METRICS, "ballpossession"]


def _sides(statistics: DataFrame) -> DataFrame:
    """Statistics documents with each team's four values by team id; the home side wins if both are one team."""
    def side(team: str):
        return F.struct(F.col(f"id{team}").alias("idteam"), *[F.col(f"{m}{team}").alias(m) for m in FEATURES])
    return statistics.withColumn("sides", F.array(side("hometeam"), side("awayteam")))


def due_for_scoring(team_match: DataFrame, predictions: DataFrame, weekly: DataFrame, backfill: DataFrame,
                    older_results: DataFrame) -> DataFrame:
    """``team_match`` rows without a prediction, or with values other than when they were scored.

    Adds ``reason`` ('unscored' or 'changed') and ``scored_at``, the landing of
    the prediction that serving uses. The values known then are those of the
    newest statistics document landed up to that instant; an older-layout
    document counts from when its finished fixture had landed as well.
    """
    scored = (predictions.groupBy("idfixture", "idteam")
              .agg(F.max(F.struct("landed_ts", "file_key", "line_no")).alias("line"))
              .select("idfixture", "idteam", F.col("line.landed_ts").alias("scored_at")))
    rows = team_match.join(scored, ["idfixture", "idteam"], "left")
    listed = older_results.groupBy("idfixture").agg(F.min("landed_ts").alias("listed"))
    documents = (weekly.withColumn("weekly", F.lit(True)).withColumn("known", F.col("landed_ts"))
                 .unionByName(backfill.join(listed, "idfixture").withColumn("weekly", F.lit(False))
                              .withColumn("known", F.greatest("landed_ts", "listed")).drop("listed")))
    asked = rows.where(F.col("scored_at").isNotNull()).select("idfixture", "idteam", "scored_at")
    then = (asked.join(_sides(documents), "idfixture").where(F.col("known") <= F.col("scored_at"))
            .groupBy("idfixture", "idteam")
            .agg(F.max_by("sides", F.struct("landed_ts", "weekly", "file_key")).alias("sides"))
            .select("idfixture", "idteam", F.get(F.filter("sides", lambda s: s["idteam"] == F.col("idteam")), 0).alias("then")))
    same = F.col("then").isNotNull()
    for name in FEATURES:
        same = same & F.col(name).eqNullSafe(F.col(f"then.{name}"))
    reason = F.when(F.col("scored_at").isNull(), "unscored").when(~same, "changed")
    return (rows.join(then, ["idfixture", "idteam"], "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).drop("then"))
