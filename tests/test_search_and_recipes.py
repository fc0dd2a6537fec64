"""Ranking of search trials, quantile buckets, principal components and the backfill job."""

from __future__ import annotations

import tempfile

import numpy as np

from matchlake.operators import features
from matchlake.operators.predictions import split_train_validation
from matchlake.plans import modeling
from matchlake.plans.shared import LakeViews


def test_quantile_buckets_follow_the_training_values(spark):
    values = np.random.default_rng(1).exponential(5, 5000)
    rows = spark.createDataFrame([(i, 0, float(v)) for i, v in enumerate(values)], "idfixture long, idteam long, v double")
    outside = spark.createDataFrame([(-1, 0, -1e9), (-2, 0, 1e9)], rows.schema)
    got = {r.idfixture: r.v_bucket for r in features.quantile_buckets(rows, rows.union(outside), ["v"]).collect()}
    buckets = np.array([got[i] for i in np.argsort(values)])
    assert (np.diff(buckets) >= 0).all() and (abs(np.bincount(buckets) - 500) <= 15).all()
    assert (got[-1], got[-2]) == (0, 9)


def test_components_match_a_decomposition(spark, lake_small):
    key = ["idfixture", "idteam"]
    scaled = modeling.scale_features(spark, lake_small).toPandas().set_index(key)
    split = LakeViews(spark, lake_small).labelled.select(*key, "split").toPandas().set_index(key)["split"]
    got = modeling.reduce_dimensions(spark, lake_small).toPandas().set_index(key).loc[scaled.index, "components"]
    x = np.vstack(scaled["scaled"].to_numpy())
    train = x[(split.loc[scaled.index] == "train").to_numpy()]
    _, vectors = np.linalg.eigh(np.cov(train.T))
    assert np.allclose(np.abs(np.vstack(got.to_numpy())), np.abs(x @ vectors[:, ::-1][:, :3]), atol=1e-6)
