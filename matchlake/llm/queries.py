"""The operators applied to the lake's whole text tables, one report for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import contamination
from matchlake.llm.exact_dedup import equal_texts
from matchlake.llm.language_model import score_texts
from matchlake.llm.licenses import scan_licenses
from matchlake.llm.line_dedup import remove_repeated_lines
from matchlake.llm.mixture import mix_sources
from matchlake.llm.quality import score_documents
from matchlake.llm.simhash import near_duplicates
from matchlake.llm.vector_codes import codebooks_digest, compress_vectors, error_by


def _table(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{lake_root}/{name}.parquet")


def simhash_groups(spark: SparkSession, lake_root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two bits apart."""
    found = near_duplicates(_table(spark, lake_root, "documents"), shingle=3, distance=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, lake_root: str) -> DataFrame:
    """Words of every document that lie in a run of ten words shared with a benchmark item."""
    found = contamination(_table(spark, lake_root, "documents"), _table(spark, lake_root, "benchmark"), span=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, lake_root: str) -> DataFrame:
    """Words taken of every document when sources are mixed 5 : 2 : 1, none more than three times over."""
    return (mix_sources(_table(spark, lake_root, "documents"), weights=(5, 2, 1), most=3)
            .select("doc_id", "size", "source_size", "target", "taken"))


def lines_without_repeats(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return remove_repeated_lines(_table(spark, lake_root, "documents"))


def license_scan(spark: SparkSession, lake_root: str) -> DataFrame:
    """Licences that every document names, and the known sentences that say so."""
    return scan_licenses(_table(spark, lake_root, "documents"))


def good_labels(spark: SparkSession, lake_root: str) -> DataFrame:
    """Labelled documents; good ones are of quality and not toxic."""
    return _table(spark, lake_root, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))


def document_quality(spark: SparkSession, lake_root: str) -> DataFrame:
    """Chance that each document is good, from its text, its source and its language there, and whether to keep it."""
    found = score_documents(_table(spark, lake_root, "documents"), good_labels(spark, lake_root))
    return found.select("doc_id", "evidence", "prior", "quality", (F.col("quality") >= 0.5).alias("keep"))


def language_model_scores(spark: SparkSession, lake_root: str) -> DataFrame:
    """Log probability of every document by a model of nine tenths of them; the rest are held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    found = score_texts(_table(spark, lake_root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes(spark: SparkSession, lake_root: str) -> DataFrame:
    """Eight-part codes of all embeddings, with their errors alone and summed by label."""
    coded, books = compress_vectors(_table(spark, lake_root, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    digits = F.concat_ws("", F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    return error_by(coded, "label").select("vec_id", digits.alias("code"), "error", "label_error",
                                           F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def equal_documents(spark: SparkSession, lake_root: str) -> DataFrame:
    """Which document stays for every text of the lake, with the size of its group of equal texts."""
    return (equal_texts(_table(spark, lake_root, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")))


EQUAL_DOCUMENTS_SQL = """
with texts as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as plain
    from documents)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(plain) as text_sha256
from texts
window same as (partition by plain)
"""
