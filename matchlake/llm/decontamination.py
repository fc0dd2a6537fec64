"""Find benchmark text in documents by winnowing.

A *window* is a run of ``span`` consecutive words of a benchmark item, or all
words of a shorter item. Every text is reduced to the smallest k-gram hash of
each stretch of grams that a window holds, so a document that repeats any
window shares one of these fingerprints with the benchmark. Shared
fingerprints are then extended to the windows around them, which must equal a
benchmark window word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.llm.spread import saved, small_side
from matchlake.llm.words import (ALPHANUMERIC, alphanumeric_words, document_key, folded, mix, shingle_hashes,
                                 without_documents, word_hashes)

#: Words of a gram, where windows are long enough.
GRAM = 5
#: A word of a document, upper-case letters included.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def winnow(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the grams kept for windows of ``span`` words.

    Of all grams within ``span`` consecutive words the first with the smallest
    hash is kept, so texts that share a window share a kept gram in it.
    """
    size = min(GRAM, span)
    if len(words) < span:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = mix(shingle_hashes(words, size) + np.uint64(span))
    stretches = np.lib.stride_tricks.sliding_window_view(grams, span - size + 1)
    kept = np.unique(stretches.argmin(axis=1) + np.arange(len(stretches)))
    return grams[kept], kept


def _fingerprints(text: str | None, spans: list[int]) -> np.ndarray:
    words = word_hashes(folded(text), ALPHANUMERIC)
    return np.unique(np.concatenate([winnow(words, span)[0] for span in spans])).view(np.int64)


def _windows_near(text: str, shared: np.ndarray, spans: list[int]) -> list[dict]:
    """Windows of ``text`` that hold a gram whose hash is in ``shared``."""
    hashes, words, found = word_hashes(folded(text), ALPHANUMERIC), alphanumeric_words(text), []
    for span in spans:
        grams, places = winnow(hashes, span)
        places = places[np.isin(grams.view(np.int64), shared)]
        starts = (places[:, None] - np.arange(span - min(GRAM, span) + 1)).ravel()
        found += [{"start": int(s), "length": span, "words": b" ".join(words[s:s + span]).decode()}
                  for s in np.unique(starts[(starts >= 0) & (starts <= len(words) - span)])]
    return found


def benchmark_windows(items: DataFrame, key: str, text: str, span: int) -> DataFrame:
    """Distinct (``item``, ``length``, ``words``) of all windows; items without words or id have none."""

    @F.pandas_udf("array<string>")
    def windows(texts: pd.Series) -> pd.Series:
        def of(value):
            words = alphanumeric_words(value)
            size = min(span, len(words))
            return [b" ".join(words[i:i + size]).decode() for i in range(len(words) - size + 1)] if size else []
        return texts.map(of)

    return (items.where(F.col(key).isNotNull())
            .select(F.col(key).cast("string").alias("item"), F.explode(windows(F.col(text))).alias("words"))
            .distinct().withColumn("length", F.size(F.split("words", " "))))


def find_benchmark(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", span: int = 10) -> DataFrame:
    """Where documents repeat benchmark windows: (``document``, ``start``, ``length``, ``words``, ``item``).

    ``document`` is a struct of id and text hash (see ``document_key``); there
    is a row for each window found and each item that has it. ``start`` counts
    words. Null and blank texts have no words and no windows; repeated
    documents are found once. An empty benchmark finds nothing.
    """
    windows = saved(benchmark_windows(items, item_key, item_text, span))
    spans = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most ``span`` values
    texts = docs.where(F.length(text) > 0).select(document_key(F.col(key), F.col(text)).alias("document"),
                                                  F.col(text).alias("text"))
    if not spans:
        return texts.limit(0).select("document", F.lit(0).alias("start"), F.lit(0).alias("length"),
                                     F.col("text").alias("words"), F.col("text").alias("item"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(t, spans) for t in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            hashes = np.concatenate(found) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(hashes)],
                                             names=["document", "hash"])

    @F.pandas_udf("array<struct<start:int,length:int,words:string>>")
    def near(values: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([_windows_near(t, np.asarray(s), spans) for t, s in zip(values, shared)], dtype=object)

    def fingerprints(of: DataFrame, kind: str) -> DataFrame:
        return of.mapInArrow(keep, f"document {kind}, hash bigint")

    known = small_side(fingerprints(windows.select("words", F.col("words").alias("text")), "string")
                       .select("hash").distinct())
    shared = (fingerprints(texts, texts.schema["document"].dataType.simpleString()).join(known, "hash", "left_semi")
              .groupBy("document").agg(F.collect_set("hash").alias("shared")))
    return (texts.join(shared, "document").select("document", F.explode(near("text", "shared")).alias("w"))
            .select("document", "w.*").distinct().join(windows.drop("length"), "words")
            .select("document", "start", "length", "words", "item"))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", span: int = 10) -> DataFrame:
    """One row for each document: its id, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any benchmark window found; ``items`` are
    the ids, as sorted strings, of the items it belongs to. Documents without
    words, and those without windows, have no hits and no items.
    """
    found = saved(find_benchmark(docs, items, key, text, item_key, item_text, span))
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("document").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    hits = (found.select("document", "start", "length").distinct().withColumn("new", covered)
            .groupBy("document").agg(F.sum("new").alias("n_hit")))
    named = found.groupBy("document").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (docs.select(F.col(key), document_key(F.col(key), F.col(text)).alias("document"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
            .join(hits, "document", "left").join(named, "document", "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_benchmark(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text", span: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    found = saved(find_benchmark(docs, items, key, text, item_key, item_text, span).select("document").distinct())
    return without_documents(docs, found, key, text)
