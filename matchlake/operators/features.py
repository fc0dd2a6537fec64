"""Feature recipes for the expected-goals models, as stock MLlib stages.

Every recipe starts from raw team_match columns, so a saved model scores
landed rows directly: a SQL stage types the counts, flags missing ones and
reads possession text as a number; an ``Imputer`` fills numbers with their
training mean; a ``VectorAssembler`` builds the dense vector; optional
``StandardScaler`` and ``PCA`` stages follow. All are fitted on the 'train'
split only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    PCA,
    CountVectorizer,
    Imputer,
    OneHotEncoder,
    QuantileDiscretizer,
    RegexTokenizer,
    SQLTransformer,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["shotsongoal", "shotsinsidebox", "totalshots"]
FLAGS = [f"{c}_missing" for c in COUNTS]
FEATURE_NAMES = [*COUNTS, *FLAGS, "possession"]
COUNTS_IMPUTED = [f"{c}_imputed" for c in COUNTS]
RECIPES = ("assembled", "scaled", "reduced")
PCA_K = 3

# Model inputs from raw columns: typed counts, missing flags, possession as a
# number ('64%' -> 64.0) and as trimmed text ('unknown' when empty), label.
PREPARE_SQL = (
    "SELECT *, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}_raw" for c in COUNTS) + ", "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END AS {c}_missing" for c in COUNTS)
    + ", CAST(CASE WHEN regexp_replace(ballpossession, '^\\\\s+|\\\\s+$', '') "
      "RLIKE '^[0-9]+([.][0-9]+)?%$' "
      "THEN regexp_extract(regexp_replace(ballpossession, '^\\\\s+|\\\\s+$', ''), "
      "'^([0-9.]+)%$', 1) END AS DOUBLE) AS possession_raw, "
      "COALESCE(NULLIF(regexp_replace(ballpossession, '^\\\\s+|\\\\s+$', ''), ''), 'unknown') "
      "AS possession_text, "
      "CAST(goals AS DOUBLE) AS label "
      "FROM __THIS__")


def feature_stages(recipe: str = "reduced") -> list:
    """Unfitted stages producing 'assembled', then 'scaled', then 'reduced' vectors."""
    stages = [
        SQLTransformer(statement=PREPARE_SQL),
        Imputer(strategy="mean",
                inputCols=[f"{c}_raw" for c in COUNTS] + ["possession_raw"],
                outputCols=COUNTS_IMPUTED + ["possession"]),
        VectorAssembler(inputCols=COUNTS_IMPUTED + FLAGS + ["possession"],
                        outputCol="assembled", handleInvalid="keep"),
    ]
    if recipe in ("scaled", "reduced"):
        stages.append(StandardScaler(inputCol="assembled", outputCol="scaled",
                                     withMean=True, withStd=True))
    if recipe == "reduced":
        stages.append(PCA(k=min(PCA_K, len(FEATURE_NAMES)), inputCol="scaled",
                          outputCol="reduced"))
    return stages


def fit_features(train: DataFrame, recipe: str = "reduced") -> PipelineModel:
    """Fit a feature recipe on training rows."""
    return Pipeline(stages=feature_stages(recipe)).fit(train)


def imputed(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Counts filled with their training mean; possession text trimmed or 'unknown'."""
    out = model.transform(rows)
    return out.select("idfixture", "idteam",
                      *[F.col(f"{c}_imputed").alias(c) for c in COUNTS],
                      F.col("possession_text").alias("ballpossession"))


def missing_flags(rows: DataFrame) -> DataFrame:
    """1.0 where a count is null, else 0.0, per count feature."""
    return rows.select("idfixture", "idteam",
                       *[F.when(F.col(c).isNull(), 1.0).otherwise(0.0).alias(f"{c}_missing")
                         for c in COUNTS])


def as_arrays(model: PipelineModel, rows: DataFrame, vector: str, name: str) -> DataFrame:
    """(idfixture, idteam, <name> array<double>, label) from a fitted recipe's vector column."""
    out = model.transform(rows)
    return out.select("idfixture", "idteam", vector_to_array(vector).alias(name), "label")


def quantile_buckets(train: DataFrame, rows: DataFrame, columns: list[str],
                     buckets: int = 10, relative_error: float = 0.001) -> DataFrame:
    """Ten-bucket quantile transform fitted on training values; equal boundaries merge."""
    disc = QuantileDiscretizer(inputCols=columns, outputCols=[f"{c}_bucket" for c in columns],
                               numBuckets=buckets, relativeError=relative_error,
                               handleInvalid="keep")
    model = disc.fit(train)
    out = model.transform(rows)
    return out.select("idfixture", "idteam",
                      *[F.col(f"{c}_bucket").cast("int").alias(f"{c}_bucket") for c in columns])


def frequent_categories(train: DataFrame, column: str, min_count: int = 10) -> DataFrame:
    """Values seen at least ``min_count`` times in training rows, indexed by count then text.

    The category table has one row per frequent value, so the ordering window
    runs over a short table, not over the rows.
    """
    counts = train.groupBy(F.col(column).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    freq = counts.where((F.col("n") >= min_count) & F.col("category").isNotNull())
    w = Window.orderBy(F.col("n").desc(), F.col("category"))
    return freq.select("category", (F.row_number().over(w) - 1).cast("int").alias("category_index"))


def one_hot_index(rows: DataFrame, column: str, categories: DataFrame, width: int) -> DataFrame:
    """Index of each row's frequent category (null, an all-zero vector, for any other)."""
    return (rows.join(categories, rows[column] == categories["category"], "left")
            .select("idfixture", "idteam", "category_index", F.lit(width).cast("int").alias("width")))


def terms(text) -> F.Column:
    """Lower-cased pieces between characters that are not letters or digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def tfidf(rows: DataFrame, column: str, vocabulary_size: int = 1000) -> DataFrame:
    """TF-IDF of the words in a text column, vocabulary and IDF fitted on 'train' rows.

    weight = term count in the row x ln((N + 1) / (df + 1)), with N the
    training rows and df the training rows holding the term. The vocabulary
    keeps the ``vocabulary_size`` terms of largest df (ties by term); its size
    is bounded by that parameter, so it is broadcast to the term counts.
    """
    tf = (rows.select("idfixture", "idteam", "split", F.explode(terms(F.col(column))).alias("term"))
          .groupBy("idfixture", "idteam", "split", "term").agg(F.count(F.lit(1)).alias("tf")))
    n_train = rows.where(F.col("split") == "train").count()  # fitted: training documents
    doc_freq = tf.where(F.col("split") == "train").groupBy("term").agg(
        F.count(F.lit(1)).alias("df"))
    vocab = (doc_freq.orderBy(F.col("df").desc(), F.col("term")).limit(vocabulary_size)
             .select("term", F.log((F.lit(n_train) + 1.0) / (F.col("df") + 1.0)).alias("idf")))
    return (tf.join(F.broadcast(vocab), "term", "inner")
            .select("idfixture", "idteam", "term", (F.col("tf") * F.col("idf")).alias("weight")))


def possession_text_stages(labels: list[str], vocabulary_size: int = 1000) -> list:
    """Categorical and text encodings of the possession text, as stock MLlib stages.

    One-hot over the given frequent categories (rare, unseen and missing
    values encode as all zeros), and TF-IDF over its lower-cased letter and
    digit runs. Appends 'possession_onehot' and 'possession_tfidf'.
    """
    return [
        StringIndexerModel.from_labels(labels, inputCol="possession_text",
                                       outputCol="possession_index", handleInvalid="keep"),
        # The indexer puts every other value in one extra last slot, which
        # dropLast removes: rare and unseen values become all zeros.
        OneHotEncoder(inputCols=["possession_index"], outputCols=["possession_onehot"],
                      dropLast=True),
        RegexTokenizer(inputCol="possession_text", outputCol="possession_terms",
                       pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        CountVectorizer(inputCol="possession_terms", outputCol="possession_tf",
                        vocabSize=vocabulary_size),
        IDF(inputCol="possession_tf", outputCol="possession_tfidf"),
    ]


# Candidate recipes of the model search: the blocks merged into one vector, and
# what is then fitted on the merged vector. Trees learn from flags what was missing.
CANDIDATE_RECIPES = {
    "flagged_text": (["assembled", "possession_tfidf"], ["scale"]),
    "flagged_categories_text": (["assembled", "possession_onehot", "possession_tfidf"], ["scale"]),
    "buckets_reduced": (["buckets", "possession_onehot", "possession_tfidf"], ["reduce", "scale"]),
    "filled_text": (["filled", "possession_tfidf"], ["scale"]),
    "scaled_text": (["scaled", "possession_tfidf"], []),
}


def _number_blocks() -> list:
    """Stages after the numeric recipe: 'filled' numbers alone, and 'buckets' of them with the missing flags."""
    numbers = [*COUNTS_IMPUTED, "possession"]
    bucketed = [f"{c}_bucket" for c in numbers]
    return [VectorAssembler(inputCols=numbers, outputCol="filled"),
            QuantileDiscretizer(inputCols=numbers, outputCols=bucketed, numBuckets=10, relativeError=0.001),
            VectorAssembler(inputCols=[*bucketed, *FLAGS], outputCol="buckets")]


def fit_candidate(train: DataFrame, blocks: list[str], after: list[str] | tuple = (), min_count: int = 10,
                  max_categories: int = 100) -> PipelineModel:
    """Fit one candidate recipe from raw columns to one 'features' vector.

    ``after`` is applied to the merged ``blocks``: 'reduce' keeps the leading
    principal components, 'scale' divides by the standard deviation, which
    keeps sparse vectors sparse. The ``max_categories`` most frequent
    possession texts seen ``min_count`` times get a place of their own.
    """
    numeric = Pipeline(stages=[*feature_stages("scaled"), *_number_blocks()]).fit(train)
    prepared = numeric.transform(train)
    frequent = frequent_categories(prepared, "possession_text", min_count).where(F.col("category_index") < max_categories)
    labels = [r["category"] for r in frequent.orderBy("category_index").collect()]
    names = ["merged", *[f"merged_{step}" for step in after]]
    names[-1] = "features"
    stages = [*possession_text_stages(labels),
              VectorAssembler(inputCols=blocks, outputCol=names[0], handleInvalid="keep")]
    for step, source, target in zip(after, names, names[1:]):
        stages.append(PCA(k=PCA_K, inputCol=source, outputCol=target) if step == "reduce"
                      else StandardScaler(inputCol=source, outputCol=target, withMean=False, withStd=True))
    return PipelineModel(stages=[*numeric.stages, *Pipeline(stages=stages).fit(prepared).stages])
