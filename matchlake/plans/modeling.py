"""Profiling, feature recipes, model search, the final model and batch scoring.

Model artifacts of one session and lake root (the featurised rows, the
trials table and the saved best model) are built once and reused by the
queries that read them.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import features as feat
from matchlake.operators import marts, models, profile
from matchlake.operators.audit import approx_distinct
from matchlake.plans.shared import LakeViews, sql_trim, with_lake_views
from matchlake.session import checkpoint_root, work_dir
from matchlake.sources import files

MINIMUM_TRAINING_ROWS = 500
NUMERIC_TRAINING_COLUMNS = ["goals", "shotsongoal", "shotsinsidebox", "totalshots"]


# --- profiling --------------------------------------------------------------

def profile_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, label range and the 500-row minimum of the training table."""
    return profile.profile_dataset(LakeViews(spark, root).training_set, "goals",
                                   MINIMUM_TRAINING_ROWS)


def profile_missing(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing per training column (null, NaN, blank or 'nan')."""
    return profile.profile_missing(LakeViews(spark, root).training_set)


def profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact unique non-missing entries per training column."""
    return profile.profile_distinct(LakeViews(spark, root).training_set)


def profile_numeric_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of non-missing entries that read as numbers, per training column."""
    return profile.profile_numeric_share(LakeViews(spark, root).training_set)


def profile_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Entries, unique entries and unique words per text column of the training table."""
    return profile.profile_vocabulary(LakeViews(spark, root).training_set)


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, minimum and maximum per numeric training column."""
    return profile.profile_describe(LakeViews(spark, root).training_set, NUMERIC_TRAINING_COLUMNS)


def profile_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the numeric team_match columns."""
    return profile.profile_quantiles_approx(LakeViews(spark, root).team_match,
                                            NUMERIC_TRAINING_COLUMNS)


def profile_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts per team_match column, exact when small."""
    tm = LakeViews(spark, root).team_match
    est = approx_distinct(tm, [], {c: F.col(c) for c in tm.columns}, with_rows=True)
    stacks = ", ".join(f"'{c}', `{c}`" for c in tm.columns)
    per = est.selectExpr(f"stack({len(tm.columns)}, {stacks}) AS (column_name, approx_distinct)",
                         "rows")
    return per.select("column_name",
                      F.least(F.col("approx_distinct").cast("bigint"), F.col("rows"))
                      .alias("approx_distinct"),
                      F.col("rows").alias("exact_bound_rows"))


def infer_column_roles(spark: SparkSession, root: str) -> DataFrame:
    """target, numeric, categorical or text per training column."""
    return profile.infer_column_roles(LakeViews(spark, root).training_set)


def rank_columns(spark: SparkSession, root: str) -> DataFrame:
    """Training columns ranked by unique entries and by numeric share."""
    return profile.rank_columns(LakeViews(spark, root).training_set)


def sample_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A repeatable ten-row preview of team_match."""
    return profile.sample_rows(LakeViews(spark, root).team_match, n)


# --- feature recipes ----------------------------------------------------------

def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """The labelled rows, saved once, so that fitting and transforming don't parse the lake again."""
    checkpoint_root(spark)
    return LakeViews(spark, root).labelled.checkpoint()


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def impute_missing(spark: SparkSession, root: str) -> DataFrame:
    """Counts filled with their training mean; possession text 'unknown' when missing."""
    rows = _labelled(spark, root)
    return feat.imputed(feat.fit_features(_train(rows), "assembled"), rows)


def missing_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Per-row flags of the counts that were missing before imputation."""
    return feat.missing_flags(_labelled(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven-feature vector of each row (as an array) and its label."""
    rows = _labelled(spark, root)
    return feat.as_arrays(feat.fit_features(_train(rows), "assembled"), rows, "assembled",
                          "features")


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Features standardised with the training mean and sample standard deviation."""
    rows = _labelled(spark, root)
    return feat.as_arrays(feat.fit_features(_train(rows), "scaled"), rows, "scaled", "scaled")


def reduce_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Standardised features projected on the three leading principal components."""
    rows = _labelled(spark, root)
    out = feat.as_arrays(feat.fit_features(_train(rows), "reduced"), rows, "reduced", "components")
    return out.drop("label")


def _imputed_with_split(spark: SparkSession, root: str) -> DataFrame:
    rows = _labelled(spark, root)
    imp = feat.imputed(feat.fit_features(_train(rows), "assembled"), rows)
    return imp.join(rows.select("idfixture", "idteam", "split"), ["idfixture", "idteam"], "inner")


def transform_extreme_values(spark: SparkSession, root: str) -> DataFrame:
    """Imputed counts in ten quantile buckets fitted on training values."""
    rows = _imputed_with_split(spark, root)
    return feat.quantile_buckets(_train(rows), rows, feat.COUNTS)


def threshold_one_hot(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """Index of frequent possession categories; rare, unseen and missing ones get none."""
    rows = _imputed_with_split(spark, root)
    cats = feat.frequent_categories(_train(rows), "ballpossession", min_count)
    width = cats.count()  # fitted: number of frequent categories
    return feat.one_hot_index(rows, "ballpossession", cats, width)


def tfidf_columns(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights of the possession text's words, fitted on the training split."""
    return feat.tfidf(_imputed_with_split(spark, root), "ballpossession")


# --- models ------------------------------------------------------------------

_ARTIFACTS: dict[tuple[int, str], dict] = {}


def _artifacts(spark: SparkSession, root: str) -> dict:
    key = (id(spark.sparkContext), root)
    if key not in _ARTIFACTS:
        _ARTIFACTS[key] = {}
    return _ARTIFACTS[key]


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """The labelled rows that a session's models learn from and are judged by, saved once."""
    art = _artifacts(spark, root)
    if "rows" not in art:
        art["rows"] = _labelled(spark, root)
    return art["rows"]


def feature_set(spark: SparkSession, root: str) -> models.FeatureSet:
    """The featurised training and validation rows of a lake (fitted once per session)."""
    art = _artifacts(spark, root)
    if "features" not in art:
        art["features"] = models.featurise(model_rows(spark, root))
    return art["features"]


def _validation_predictions(fitted, fs: models.FeatureSet) -> DataFrame:
    return fitted.transform(fs.validation).select("idfixture", "idteam", models.PREDICTION)


def train_linear(spark: SparkSession, root: str, reg_param: float = 0.0,
                 elastic_net: float = 0.0) -> DataFrame:
    """Least-squares coefficients of goals on the assembled features (no penalty by default)."""
    art = _artifacts(spark, root)
    if "features" in art:
        train = art["features"].train
    else:
        # Only the assembled recipe is needed: fit it alone on checkpointed rows.
        rows = _labelled(spark, root)
        train_rows = _train(rows)
        train = feat.fit_features(train_rows, "assembled").transform(train_rows)
    return models.least_squares(spark, train, "assembled", reg_param, elastic_net)


def train_boosted_trees(spark: SparkSession, root: str, max_iter: int = 50, max_depth: int = 5,
                        step_size: float = 0.1, subsampling_rate: float = 1.0,
                        seed: int = 7) -> DataFrame:
    """Boosted trees (squared error) on assembled features; validation predictions."""
    fs = feature_set(spark, root)
    params = {"maxIter": max_iter, "maxDepth": max_depth, "stepSize": step_size,
              "subsamplingRate": subsampling_rate}
    return _validation_predictions(models.regressor("trees", "assembled", params, seed)
                                   .fit(fs.train), fs)


def train_interactions(spark: SparkSession, root: str, factor_size: int = 4,
                       step_size: float = 0.01, reg_param: float = 0.0, seed: int = 7) -> DataFrame:
    """Factorization machine on scaled features, trained until it converges; validation predictions."""
    fs = feature_set(spark, root)
    params = {"factorSize": factor_size, "stepSize": step_size, "regParam": reg_param}
    return _validation_predictions(models.regressor("interactions", "scaled", params, seed)
                                   .fit(fs.train), fs)


def train_neural_network(spark: SparkSession, root: str, hidden: tuple[int, ...] = (8,), seed: int = 7) -> DataFrame:
    """Neural network on scaled features; validation predictions."""
    fs = feature_set(spark, root)
    found = models.network_predictions(fs.train, fs.validation, "scaled", hidden, seed=seed)
    return found.select("idfixture", "idteam", models.PREDICTION)


def tune_candidates(spark: SparkSession, root: str, trials: int = 10, seed: int = 7) -> DataFrame:
    """The trials table of a seeded search; written beside the model artifacts."""
    art = _artifacts(spark, root)
    key = f"trials-{trials}-{seed}"
    if key not in art:
        out = work_dir(spark, "trials")
        models.tune(spark, feature_set(spark, root), trials, seed).write.parquet(out)
        art[key] = out
    return spark.read.parquet(art[key])


def tune_by_halving(spark: SparkSession, root: str, trials: int = 27, seed: int = 7) -> DataFrame:
    """Rounds and survivors of a search that gives more training rows to fewer and fewer candidates."""
    return models.tune_by_halving(spark, feature_set(spark, root), work_dir(spark, "halving"), trials, seed=seed)


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best trials of the search."""
    return models.leaderboard(tune_candidates(spark, root))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """The best trial of the search and its recipe."""
    return models.best_trial(tune_candidates(spark, root))


def saved_model_path(spark: SparkSession, root: str, seed: int = 7) -> str:
    """Fit, chain and save the best trial's model once per session; return its folder."""
    art, name = _artifacts(spark, root), f"model-{seed}"
    if name not in art:
        trials = tune_candidates(spark, root, seed=seed)
        best = models.best_trial(trials).first()
        params = json.loads(trials.where(F.col("trial_id") == best["trial_id"]).first()["params"])
        model = models.final_model(feature_set(spark, root), best["candidate"], best["algorithm"],
                                   params, seed)
        path = work_dir(spark, "xg_model")
        model.write().save(path)
        art[name], art["in_memory_model"] = path, model
    return art[name]


def final_xg_model(spark: SparkSession, root: str) -> DataFrame:
    """Validation predictions of the saved, reloaded best model, from raw columns."""
    path = saved_model_path(spark, root)
    reloaded = PipelineModel.load(path)
    validation = model_rows(spark, root).where(F.col("split") == "validation")
    return reloaded.transform(validation).select("idfixture", "idteam", models.PREDICTION)


def score_team_matches(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Score every team_match row with the saved model; write and return the prediction lines.

    ``model_path`` names a model that an earlier run saved; without it one is trained.
    Predictions land in a folder beside (not under) the training data.
    """
    model = PipelineModel.load(model_path or saved_model_path(spark, root))
    checkpoint_root(spark)
    rows = LakeViews(spark, root).team_match.checkpoint()  # written and scored
    out = work_dir(spark, "scoring")
    files.write_csv(rows, f"{out}/training")
    scored = model.transform(rows).select("idfixture", "idteam", models.PREDICTION)
    files.write_prediction_lines(scored, f"{out}/predictions")
    return files.read_prediction_files(spark, f"{out}/predictions")


def train_xg_model(spark: SparkSession, root: str) -> DataFrame:
    """The model job: check size, write profiles and trials, save the best model.

    Returns the saved model's predictions for the validation rows.
    """
    ts = marts.training_set(model_rows(spark, root))
    summary = profile.profile_dataset(ts, "goals", MINIMUM_TRAINING_ROWS).first()
    if not summary["meets_minimum"]:
        raise ValueError(f"training table has {summary['rows']} rows; "
                         f"model search needs {MINIMUM_TRAINING_ROWS}")
    out = work_dir(spark, "train_xg_model")
    for name, table in (("dataset", profile.profile_dataset(ts)),
                        ("missing", profile.profile_missing(ts)),
                        ("distinct", profile.profile_distinct(ts)),
                        ("numeric_share", profile.profile_numeric_share(ts)),
                        ("describe", profile.profile_describe(ts, NUMERIC_TRAINING_COLUMNS)),
                        ("roles", profile.infer_column_roles(ts))):
        table.write.parquet(f"{out}/profile/{name}")
    tune_candidates(spark, root).write.parquet(f"{out}/trials")
    return final_xg_model(spark, root)


def backtest_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Predict each season but the first from all earlier ones; write each season's errors."""
    checkpoint_root(spark)
    rows = LakeViews(spark, root).team_match_seasons.where("goals IS NOT NULL AND season IS NOT NULL").checkpoint()
    return models.season_backtest(rows, work_dir(spark, "backtest"))


# The model search declares ten candidates over five feature recipes.
CANDIDATES = {
    "dpp0": ("flagged_text", "trees"), "dpp1": ("flagged_categories_text", "trees"),
    "dpp2": ("flagged_categories_text", "trees"), "dpp3": ("flagged_text", "trees"),
    "dpp4": ("buckets_reduced", "linear"), "dpp5": ("filled_text", "linear"),
    "dpp6": ("flagged_categories_text", "trees"), "dpp7": ("flagged_categories_text", "trees"),
    "dpp8": ("flagged_categories_text", "trees"), "dpp9": ("scaled_text", "interactions"),
}


def candidate_features(spark: SparkSession, root: str) -> DataFrame:
    """Fit each candidate recipe once on the training rows and store its featurised rows.

    Candidates sharing a recipe share its fitted model and stored dataset.
    One row per candidate: recipe, model family, rows, vector size, folders.
    """
    rows = _labelled(spark, root)
    train = _train(rows)
    out = work_dir(spark, "candidates")
    facts = []
    for recipe in sorted({r for r, _ in CANDIDATES.values()}):
        model = feat.fit_candidate(train, *feat.CANDIDATE_RECIPES[recipe])
        model.write().save(f"{out}/{recipe}/model")
        data = model.transform(rows).select("idfixture", "idteam", "split", "label", "features")
        data.write.parquet(f"{out}/{recipe}/data")
        stored = spark.read.parquet(f"{out}/{recipe}/data")
        size = stored.select(F.max(vector_size("features"))).first()[0]
        facts.append((recipe, stored.count(), int(size or 0), f"{out}/{recipe}"))
    table = spark.createDataFrame(facts, "recipe string, rows bigint, vector_size int, path string")
    cands = spark.createDataFrame(sorted((c, r, a) for c, (r, a) in CANDIDATES.items()),
                                  "candidate string, recipe string, algorithm string")
    return cands.join(table, "recipe", "inner").select(
        "candidate", "recipe", "algorithm", "rows", "vector_size", "path")


def vector_size(column: str):
    """The length of an MLlib vector column."""
    return F.size(vector_to_array(column))


# DuckDB check SQL for the profiles of the training table, over the landed tables.

_TRAIN = """
, ts AS (SELECT goals, shotsongoal, shotsinsidebox, totalshots, ballpossession
         FROM team_match WHERE goals IS NOT NULL)
"""
_TEXT_MISSING = (f"(ballpossession IS NULL OR {sql_trim('ballpossession')} = '' "
                 f"OR lower({sql_trim('ballpossession')}) = 'nan')")
_NUMBER = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _per_column(expr) -> str:
    cols = ["goals", "shotsongoal", "shotsinsidebox", "totalshots"]
    parts = [f"SELECT '{c}' AS column_name, {expr(c, False)}" for c in cols]
    parts.append(f"SELECT 'ballpossession', {expr('ballpossession', True)}")
    return " UNION ALL ".join(parts)


def _missing(c: str, text: bool) -> str:
    return _TEXT_MISSING if text else f"{c} IS NULL"


PROFILE_DATASET_SQL = with_lake_views(_TRAIN + """
  SELECT count(*) AS rows, 5 AS columns, min(goals) AS label_min, max(goals) AS label_max,
    avg(goals) AS label_mean, count(*) FILTER (goals IS NULL) AS label_missing,
    count(*) >= 500 AS meets_minimum FROM ts""")

PROFILE_MISSING_SQL = with_lake_views(_TRAIN + " SELECT * FROM (" + _per_column(
    lambda c, t: f"count(*) FILTER ({_missing(c, t)}) AS missing, "
                 f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER ({_missing(c, t)}) / count(*)"
                 f" ELSE 0 END AS percent FROM ts") + ")")

_DISTINCT_BODY = _per_column(
    lambda c, t: f"count(DISTINCT CASE WHEN NOT {_missing(c, t)} THEN {c} END) AS distinct FROM ts")

_NUMERIC_BODY = _per_column(
    lambda c, t: (f"count(*) FILTER (NOT {_missing(c, t)} AND regexp_matches({sql_trim(c)}, {_NUMBER}))"
                  if t else f"count(*) FILTER (NOT {_missing(c, t)})") + " AS numeric, "
    + (f"CASE WHEN count(*) FILTER (NOT {_missing(c, t)}) > 0 THEN 100.0 * count(*) FILTER "
       f"(NOT {_missing(c, t)} AND {'regexp_matches(' + sql_trim(c) + ', ' + _NUMBER + ')' if t else 'true'})"
       f" / count(*) FILTER (NOT {_missing(c, t)}) END AS percent FROM ts"))

PROFILE_DISTINCT_SQL = with_lake_views(_TRAIN + " SELECT * FROM (" + _DISTINCT_BODY + ")")

PROFILE_NUMERIC_SHARE_SQL = with_lake_views(_TRAIN + " SELECT * FROM (" + _NUMERIC_BODY + ")")

PROFILE_VOCABULARY_SQL = with_lake_views(_TRAIN + f"""
  , v AS (SELECT ballpossession AS v FROM ts WHERE NOT {_TEXT_MISSING})
  SELECT 'ballpossession' AS column_name, (SELECT count(*) FROM v) AS entries,
    (SELECT count(DISTINCT v) FROM v) AS unique_entries,
    (SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_split_to_array(v, '\\s+')) AS w FROM v)
     WHERE w <> '') AS unique_words""")

PROFILE_DESCRIBE_SQL = with_lake_views(_TRAIN + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"quantile_cont({c}, 0.5) AS median, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM ts"
    for c in ["goals", "shotsongoal", "shotsinsidebox", "totalshots"]) + ")")

SAMPLE_ROWS_SQL = with_lake_views("""
  SELECT * FROM team_match
  ORDER BY md5(CAST(idfixture AS VARCHAR) || ':' || CAST(idteam AS VARCHAR)), idfixture LIMIT 10""")

MISSING_INDICATOR_SQL = with_lake_views("""
  SELECT idfixture, idteam,
    CASE WHEN shotsongoal IS NULL THEN 1.0 ELSE 0.0 END AS shotsongoal_missing,
    CASE WHEN shotsinsidebox IS NULL THEN 1.0 ELSE 0.0 END AS shotsinsidebox_missing,
    CASE WHEN totalshots IS NULL THEN 1.0 ELSE 0.0 END AS totalshots_missing
  FROM team_match WHERE goals IS NOT NULL""")

_PROFILE_CTES = ", distinct_p AS (" + _DISTINCT_BODY + "), numeric_p AS (" + _NUMERIC_BODY + ")"

RANK_COLUMNS_SQL = with_lake_views(_TRAIN + _PROFILE_CTES + """
  SELECT d.column_name, d.distinct,
    CAST(row_number() OVER (ORDER BY d.distinct ASC, d.column_name) AS INTEGER) AS distinct_rank,
    n.percent AS numeric_percent,
    CAST(row_number() OVER (ORDER BY n.percent DESC NULLS LAST, d.column_name) AS INTEGER)
      AS numeric_rank
  FROM distinct_p d JOIN numeric_p n USING (column_name)""")

INFER_COLUMN_ROLES_SQL = with_lake_views(_TRAIN + _PROFILE_CTES + """
  SELECT d.column_name,
    CASE WHEN d.column_name = 'goals' THEN 'target' WHEN n.percent = 100 THEN 'numeric'
         WHEN d.distinct <= 100 THEN 'categorical' ELSE 'text' END AS role,
    CASE WHEN d.column_name = 'goals' THEN (SELECT count(DISTINCT goals) > 2 FROM ts) END
      AS regression
  FROM distinct_p d JOIN numeric_p n USING (column_name)""")
