"""Prepare a training corpus from the documents of a lake, stage by stage.

Each stage takes what the one before kept and is written to the shared
checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import without_benchmark
from matchlake.llm.mixture import mix_documents
from matchlake.llm.personal_data import redact
from matchlake.llm.quality import good_documents
from matchlake.llm.queries import good_labels
from matchlake.llm.simhash import one_of_each_group
from matchlake.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Drop documents that the classifier, trained on the lake's labels, finds poor or toxic."""
    return good_documents(docs, good_labels(spark, lake_root))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: three-word shingles, at most two bits apart."""
    return one_of_each_group(docs, shingle=3, distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{lake_root}/benchmark.parquet"), span=10)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return with_length(redact(docs))


def mix(spark: SparkSession, docs: DataFrame, lake_root: str) -> DataFrame:
    """Return the training mix: each document as often as it is played, or not at all."""
    return with_length(mix_documents(docs, weights=(5, 2, 1), most=3))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("mixture", mix),
]


def run(spark: SparkSession, lake_root: str) -> DataFrame:
    """The training mix made of the lake's documents by all stages."""
    docs, folder = spark.read.parquet(f"{lake_root}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, lake_root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
