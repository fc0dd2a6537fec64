"""Feature recipes and approximate reports against brute-force pandas / NumPy versions."""

from __future__ import annotations

import math
import re

import numpy as np

from matchlake.plans import audits, modeling
from matchlake.plans.shared import LakeViews


def _frame(spark, root):
    lab = LakeViews(spark, root).labelled.toPandas()
    return lab, lab[lab["split"] == "train"]


def test_impute_and_scale_match_brute_force(spark, lake_small):
    lab, train = _frame(spark, lake_small)
    got = modeling.impute_missing(spark, lake_small).toPandas().set_index(["idfixture", "idteam"])
    for c in ("shotsongoal", "shotsinsidebox", "totalshots"):
        mean = train[c].dropna().astype(float).mean()
        want = lab.set_index(["idfixture", "idteam"])[c].astype(float).fillna(mean)
        assert np.allclose(got.loc[want.index, c].to_numpy(), want.to_numpy(), rtol=1e-12)
    text = lab.set_index(["idfixture", "idteam"])["ballpossession"]
    want_text = text.map(lambda v: "unknown" if v is None or v.strip() == "" else v.strip())
    assert (got.loc[want_text.index, "ballpossession"] == want_text).all()

    feats = modeling.assemble_features(spark, lake_small).toPandas().set_index(["idfixture", "idteam"])
    x = np.vstack(feats["features"].to_numpy())
    is_train = lab.set_index(["idfixture", "idteam"]).loc[feats.index, "split"].to_numpy() == "train"
    mu, sd = x[is_train].mean(axis=0), x[is_train].std(axis=0, ddof=1)
    scaled = modeling.scale_features(spark, lake_small).toPandas().set_index(["idfixture", "idteam"])
    got_scaled = np.vstack(scaled.loc[feats.index, "scaled"].to_numpy())
    want = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(got_scaled, want, rtol=1e-9, atol=1e-9)


def _text(v):
    return "unknown" if v is None or v.strip() == "" else v.strip()


def test_one_hot_and_tfidf_match_brute_force(spark, lake_small):
    lab, train = _frame(spark, lake_small)
    counts = train["ballpossession"].map(_text).value_counts()
    frequent = sorted(((-n, t) for t, n in counts.items() if n >= 10))
    index = {t: i for i, (_, t) in enumerate(frequent)}
    got = modeling.threshold_one_hot(spark, lake_small).toPandas()
    assert set(got["width"]) == {len(index)}
    keyed = lab.set_index(["idfixture", "idteam"])["ballpossession"].map(_text)
    for r in got.itertuples():
        want = index.get(keyed.loc[(r.idfixture, r.idteam)])
        assert (want is None and (r.category_index is None or math.isnan(r.category_index))) \
            or r.category_index == want

    def terms(v):
        return [t for t in re.split(r"[^\w]|_", v.lower()) if t]
    docs = train["ballpossession"].map(_text).map(lambda v: set(terms(v)))
    df = {}
    for d in docs:
        for t in d:
            df[t] = df.get(t, 0) + 1
    vocab = dict(sorted(df.items(), key=lambda kv: (-kv[1], kv[0]))[:1000])
    n = len(train)
    weights = modeling.tfidf_columns(spark, lake_small).toPandas()
    for r in weights.sample(n=min(200, len(weights)), random_state=1).itertuples():
        toks = terms(keyed.loc[(r.idfixture, r.idteam)])
        want = toks.count(r.term) * math.log((n + 1) / (vocab[r.term] + 1))
        assert math.isclose(r.weight, want, rel_tol=1e-12)


def test_approximate_reports_are_close_to_exact(spark, lake_small):
    tm = LakeViews(spark, lake_small).team_match.toPandas()
    approx = {r["column_name"]: r for r in modeling.profile_distinct_approx(spark, lake_small).collect()}
    for c in tm.columns:
        exact = tm[c].dropna().nunique()
        got = approx[c]["approx_distinct"]
        assert got == exact if exact < 100 else abs(got - exact) <= 0.05 * exact
        assert approx[c]["exact_bound_rows"] == len(tm)
    quart = {r["column_name"]: r for r in modeling.profile_quantiles_approx(spark, lake_small).collect()}
    for c in ("goals", "shotsongoal", "shotsinsidebox", "totalshots"):
        values = np.sort(tm[c].dropna().to_numpy(dtype=float))
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = quart[c][name]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)
    snaps = LakeViews(spark, lake_small).snapshots.toPandas()
    per = {(r["idleague"], r["season"]): r for r in audits.approx_teams_per_league(spark, lake_small).collect()}
    for (lg, season), g in snaps.groupby(["idleague", "season"]):
        teams = len(set(g["idhometeam"].dropna()) | set(g["idawayteam"].dropna()))
        fixtures = g["idfixture"].nunique()
        r = per[(lg, season)]
        assert r["snapshots"] == len(g)
        for got, exact in ((r["approx_teams"], teams), (r["approx_fixtures"], fixtures)):
            assert got == exact if exact < 100 else abs(got - exact) <= 0.05 * exact


def test_discover_schemas_lists_nested_paths(spark, lake_small):
    rows = {(r["table_name"], r["column_path"]): r for r in
            audits.discover_schemas(spark, lake_small).collect()}
    assert rows[("fixture_responses", "response.fixture.id")]["data_type"] == "bigint"
    assert rows[("fixture_responses", "response.fixture.id")]["depth"] == 2
    assert rows[("fixture_responses", "landed_ts")]["data_type"] == "timestamp"
    assert rows[("fixture_responses", "response")]["data_type"].startswith("array<struct<")
    assert rows[("backfill_statistics", "api.statistics.name")]["depth"] == 2
    assert spark.table("team_codes").count() > 0
