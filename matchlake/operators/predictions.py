"""Expected-goals predictions landed by the scoring service.

The service writes headerless ``idfixture,idteam,xg`` lines, but it also
scored its input's header, so each file starts with a line whose ids are not
numbers. A fixture can be scored twice (a resubmitted job lands a copy), so
serving keeps one prediction per fixture and team: the latest landing, then
the greater file key, then the greater line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import md5_bucket

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
LINE_RE = rf"^\s*([+-]?[0-9]+)\s*,\s*([+-]?[0-9]+)\s*,\s*({_NUM})\s*$"


def parse_prediction_lines(xg_lines: DataFrame) -> DataFrame:
    """Typed predictions from the service's lines; malformed lines are dropped."""
    line = F.regexp_replace("line", r"\r+$", "")
    parsed = xg_lines.select(
        "file_key", "line_no", "landed_ts", line.alias("_l"))
    ok = F.col("_l").rlike(LINE_RE)
    fields = [F.regexp_extract("_l", LINE_RE, i) for i in (1, 2, 3)]
    return (parsed.where(ok)
            .select("file_key", "line_no",
                    fields[0].try_cast("bigint").alias("idfixture"),
                    fields[1].try_cast("bigint").alias("idteam"),
                    fields[2].try_cast("double").alias("xgoals"),
                    "landed_ts")
            .where(F.col("idfixture").isNotNull() & F.col("idteam").isNotNull()))


def _pick_order():
    return F.struct(F.col("landed_ts"), F.col("file_key"), F.col("line_no"))


def chosen_predictions(parsed: DataFrame) -> DataFrame:
    """One prediction per (idfixture, idteam): latest landing, greater key, greater line."""
    return (parsed.groupBy("idfixture", "idteam")
            .agg(F.max_by("xgoals", _pick_order()).alias("xgoals")))


def with_both_sides(matches: DataFrame, chosen: DataFrame, home: str, away: str) -> DataFrame:
    """Add each side's chosen prediction as ``home`` and ``away`` (null when unscored).

    A fixture's predictions are first gathered by team, so matches are joined
    once, on the fixture that they are split by already.
    """
    by_fixture = (chosen.groupBy("idfixture")
                  .agg(F.map_from_entries(F.collect_list(F.struct("idteam", "xgoals"))).alias("_by_team")))
    return (matches.join(by_fixture, "idfixture", "left")
            .withColumn(home, F.try_element_at("_by_team", F.col("idhometeam")))
            .withColumn(away, F.try_element_at("_by_team", F.col("idawayteam"))).drop("_by_team"))


def prediction_conflicts(parsed: DataFrame) -> DataFrame:
    """Fixture and team pairs scored more than once, their spread and the kept value."""
    return (parsed.groupBy("idfixture", "idteam")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("file_key").alias("files"),
                 F.min("xgoals").alias("min_xg"), F.max("xgoals").alias("max_xg"),
                 F.max_by("xgoals", _pick_order()).alias("kept_xg"))
            .where(F.col("lines") > 1))


def split_train_validation(rows: DataFrame, validation_percent: int = 20) -> DataFrame:
    """'validation' when MD5(idfixture) mod 100 falls below the percent, else 'train'.

    Both rows of a match share the fixture id and so the split, and the
    result depends on the value only, not on partitioning.
    """
    h = md5_bucket(F.col("idfixture").cast("string"), 100)
    return rows.withColumn("split", F.when(h < validation_percent, "validation").otherwise("train"))


def xg_calibration(rows: DataFrame) -> DataFrame:
    """Real goals against predicted goals in bins of width 0.25.

    ``rows`` carries ``goals`` and ``xgoals`` for team rows with both known.
    """
    b = F.floor(F.col("xgoals") / 0.25).cast("int")
    return (rows.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("xgoals").alias("mean_xg"),
                 F.avg(F.col("goals").cast("double")).alias("mean_goals"))
            .select("bin", (F.col("bin") * 0.25).alias("bin_low"), "rows", "mean_xg", "mean_goals",
                    (F.col("mean_goals") - F.col("mean_xg")).alias("error")))


def validation_mse(split_rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """MSE of landed predictions on 'validation' rows, and of the 'train' mean goals.

    One pass: the train mean and the validation sums come out of the same
    aggregate, and the baseline is expanded from those sums.
    """
    g = F.col("goals").cast("double")
    train = F.col("split") == "train"
    scored = (F.col("split") == "validation") & F.col("xgoals").isNotNull()
    sums = (split_rows.join(chosen, ["idfixture", "idteam"], "left")
            .agg(F.avg(F.when(train, g)).alias("m"),
                 F.count_if(scored).alias("rows"),
                 F.sum(F.when(scored, F.pow(F.col("xgoals") - g, 2))).alias("sse"),
                 F.sum(F.when(scored, g)).alias("sg"),
                 F.sum(F.when(scored, g * g)).alias("sg2")))
    n = F.col("rows").cast("double")
    m = F.col("m")
    base = (F.col("sg2") - 2 * m * F.col("sg") + n * m * m) / n
    return sums.select("rows", F.when(F.col("rows") > 0, F.col("sse") / n).alias("mse"),
                       F.when(F.col("rows") > 0, base).alias("baseline_mse"))
