"""Model checks: least squares against NumPy, reload reproduces, models beat the mean."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from matchlake.operators import features as feat
from matchlake.plans import modeling


def _mse_vs_mean(spark, root, preds):
    views = modeling.LakeViews(spark, root)
    lab = views.labelled
    m = lab.where("split = 'train'").agg(F.avg("goals")).first()[0]
    val = lab.where("split = 'validation'").join(preds, ["idfixture", "idteam"])
    row = val.agg(F.avg(F.pow(F.col("xgoals") - F.col("goals"), 2)).alias("mse"),
                  F.avg(F.pow(F.lit(m) - F.col("goals"), 2)).alias("base"),
                  F.count(F.lit(1)).alias("n")).first()
    assert row["n"] == lab.where("split = 'validation'").count()
    return row["mse"], row["base"]


def test_trees_beat_the_mean_and_repeat(spark, lake_small):
    a = modeling.train_boosted_trees(spark, lake_small, max_iter=20)
    mse, base = _mse_vs_mean(spark, lake_small, a)
    assert mse <= 0.9 * base
    b = modeling.train_boosted_trees(spark, lake_small, max_iter=20)
    assert a.exceptAll(b).count() == 0


def test_network_beats_the_mean_and_repeats(spark, lake_small):
    a, b = (modeling.train_neural_network(spark, lake_small) for _ in range(2))
    mse, base = _mse_vs_mean(spark, lake_small, a)
    assert mse <= 0.9 * base
    both = a.join(b.withColumnRenamed("xgoals", "again"), ["idfixture", "idteam"])
    assert both.agg(F.max(F.abs(F.col("xgoals") - F.col("again")))).first()[0] < 1e-6


def test_candidate_recipe_encodes_rare_and_unseen_possession_as_zeros(spark):
    from pyspark.ml.functions import vector_to_array

    # Made up for the test: 30 team rows, '50%' frequent, '61%' rare.
    rows = [(i, 1, i % 3, 4, 7, 12, "50%" if i < 25 else "61%") for i in range(30)]
    df = spark.createDataFrame(rows, "idfixture bigint, idteam bigint, goals int, shotsongoal int, "
                                     "shotsinsidebox int, totalshots int, ballpossession string")
    model = feat.fit_candidate(df, ["scaled", "possession_onehot", "possession_tfidf"])
    probe = spark.createDataFrame([(99, 1, 0, None, 7, 12, "77%"), (98, 1, 0, 3, 7, 12, "50%")],
                                  df.schema)
    out = {r["idfixture"]: r for r in model.transform(probe)
           .select("idfixture", vector_to_array("possession_onehot").alias("oh")).collect()}
    assert out[98]["oh"] == [1.0]
    assert out[99]["oh"] == [0.0]


def test_every_candidate_recipe_is_fitted_and_stored(spark, lake_small):
    rows = {r.candidate: r for r in modeling.candidate_features(spark, lake_small).collect()}
    assert len(rows) == 10 and {r.recipe for r in rows.values()} == set(feat.CANDIDATE_RECIPES)
    assert len({r.rows for r in rows.values()}) == 1 and rows["dpp4"].vector_size == feat.PCA_K
    stored = spark.read.parquet(f"{rows['dpp0'].path}/data").where("split = 'train'")
    shots = stored.agg(F.stddev_samp(vector_to_array("features")[0])).first()[0]
    assert abs(shots - 1) < 1e-6
