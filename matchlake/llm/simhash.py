"""Near-duplicate documents by SimHash: fingerprints, links of few differing bits, groups.

Two fingerprints within ``distance`` bits are found by equality joins. The 64
bits are cut into so few segments that one of them differs by one bit at most.
Each fingerprint is indexed under every variant of a segment with one bit left
out; a shared variant proposes a pair, whose full distance is then checked.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.spread import saved
from matchlake.llm.words import document_key, folded, without_documents

BITS = 64
_STEP = 1 << 16  # shingles whose bits are counted at a time


def text_fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of the word shingles, repeats included, as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A
    text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = folded(text).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle, len(words))
    count = len(words) - size + 1
    spans = map(slice, (ends - lengths)[:count].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(seed)),
                         np.dtype("<u8"), count)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, count, _STEP):
        part = hashes[i:i + _STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Column of SimHash fingerprints (bigint)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, shingle)).astype("int64")

    return of(text)


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column ``print`` that differ in 1 to ``distance`` bits."""
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << hi) - (1 << lo)) & ~(1 << bit) for lo, hi in zip(edges, edges[1:]) for bit in range(lo, hi)]
    signed = F.lit([m - (1 << BITS) if m >> (BITS - 1) else m for m in masks])
    keys = (prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("left_out"))
            .withColumn("rest", F.col("print").bitwiseAND(F.element_at(signed, F.col("left_out") + 1))))
    a, b = keys.alias("a"), keys.alias("b")
    near = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= distance
    # Spark takes the size from before the explode, and would broadcast a table that is 64 times as large.
    return (a.join(b.hint("merge"), (F.col("a.left_out") == F.col("b.left_out")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.print") < F.col("b.print")) & near)
            .select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct())


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, distance: int) -> DataFrame:
    """Every document's ``document`` key, ``id``, ``print`` and ``component_id``."""
    prints = saved(docs.select(document_key(F.col(key), F.col(text)).alias("document"), F.col(key).alias("id"),
                               fingerprint(F.col(text), shingle).alias("print")))
    groups = prints.groupBy("print").agg(F.min("id").alias("first"))
    linked = connected_components(close_pairs(groups.select("print"), distance))
    rooted = (groups.join(linked, groups["print"] == linked["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("print", "component_id"), "print")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                    distance: int = 3) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked if their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest id reachable over links. Equal
    fingerprints meet once, so copies cost no pairs. Null and blank texts have
    fingerprint 0 and are linked like any other. Null ids never name a group,
    unless it has no other ids. An empty table gives an empty result.
    """
    return (_grouped(docs, key, text, shingle, distance)
            .select(F.col("id").alias(key), F.col("print").alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                      distance: int = 3) -> DataFrame:
    """The documents without near-duplicates of others: the smallest id of each group stays.

    All columns are kept. A row that repeats an id with another text is judged by
    its own text's group. Rows equal in id and text stay or go together, and
    rows without an id stay.
    """
    found = _grouped(docs, key, text, shingle, distance)
    return without_documents(docs, found.where("id <> component_id").select("document").distinct(), key, text)
