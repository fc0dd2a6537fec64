"""Compress vectors to short codes with product quantisation in exact integer arithmetic.

Vectors become integers and are cut into equal parts; each part is replaced by
the number of its nearest codebook entry. Distances need many dot products,
which are fastest as matrix products of floats. To keep these exact, every
integer is split into a high and a low limb, so small that no sum of products
reaches 2^53; the four products are put together again as 64-bit integers. So
the codes don't depend on how vectors are spread over tasks and batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.spread import saved, small_side

#: Bits of the low limb. Integers have fewer than 28 bits, so neither limb exceeds 2^14.
LIMB = 14


def largest(size: int) -> int:
    """Integers below this have exact squared distances in 64 bits, summed over vectors of ``size``."""
    return 1 << min(2 * LIMB - 1, (60 - max(size - 1, 1).bit_length()) // 2)


def _limbs(values: np.ndarray) -> np.ndarray:
    """High limbs over low ones, as floats."""
    high = values >> LIMB
    return np.concatenate([high, values - (high << LIMB)]).astype(np.float64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` with those of ``b``, 64-bit integers of fewer than 28 bits."""
    whole = (_limbs(a) @ _limbs(b).T).astype(np.int64)
    high, low = whole[:len(a)], whole[len(a):]
    return ((high[:, :len(b)] << 2 * LIMB) + ((high[:, len(b):] + low[:, :len(b)]) << LIMB) + low[:, len(b):])


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part's codebook, the first of equally near ones, and its squared distance.

    ``vectors`` are rows of integers, ``books`` is indexed by part, entry and place.
    """
    parts, _, width = books.shape
    entries, distances = (np.empty((len(vectors), parts), np.int64) for _ in range(2))
    for p, book in enumerate(books):
        part = vectors[:, p * width:(p + 1) * width]
        away = (book * book).sum(axis=1) - 2 * exact_products(part, book)
        entries[:, p] = away.argmin(axis=1)
        distances[:, p] = away.min(axis=1) + (part * part).sum(axis=1)
    return entries, distances


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every entry moved to the mean, rounded down, of the parts nearest to it; others stay.

    Tasks sum their parts by entry, so only a table of the books' size is shuffled and collected.
    """
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.size, np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            rows = _rows(batch.column(0), parts * width)
            cell = nearest(rows, books)[0] + np.arange(parts) * entries
            places = (cell[:, :, None] * width + np.arange(width)).ravel()
            # Float sums of one batch stay far below 2^53.
            sums += np.bincount(places, rows.ravel(), books.size).astype(np.int64)
            counts += np.bincount(cell.ravel(), minlength=len(counts))
        both = np.concatenate([sums, counts])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(both))), pa.array(both)], names=["cell", "total"])

    both = np.zeros(books.size + parts * entries, np.int64)
    for cell, total in (vectors.select("vector").mapInArrow(totals, "cell long, total long")
                        .groupBy("cell").agg(F.sum("total")).collect()):
        both[cell] = total
    sums, counts = both[:books.size].reshape(books.shape), both[books.size:].reshape(parts, entries, 1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def integer_vectors(rows: DataFrame, vector: str, scale: int, size: int) -> Column:
    """The vector as integers, rounded down; null unless it has ``size`` usable components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < largest(size) / scale))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return F.when((F.size(vector) == size) & usable, whole)


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The rows of usable vectors with ``code`` and ``error`` added, and the codebooks.

    ``code`` (array of int) holds the nearest entry for each part, ``error`` the
    squared distances summed over parts, in units of 1 / ``scale``. Codebooks
    start as the parts of the vectors with the smallest keys, nulls last, and
    are refined ``rounds`` times. Fewer vectors than ``entries`` give fewer
    entries. Left out are null and empty vectors, those with null, infinite or
    NaN components or some too large for exact distances (see ``largest``), and
    those whose length differs from that of the smallest key's. An empty table
    gives an empty result and empty codebooks. ``parts`` must divide the length.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    by_key = [F.col(key).asc_nulls_last(), F.col(vector)]
    first = rows.where((F.size(vector) > 0) & finite).orderBy(*by_key).select(F.size(vector)).first()
    size = first[0] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    whole = saved(rows.select("*", integer_vectors(rows, vector, scale, size).alias("_whole")).where("_whole is not null"))
    start = np.array([r["_whole"] for r in whole.orderBy(*by_key).select("_whole").limit(entries).collect()], np.int64)
    books = start.reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    if len(start):
        for _ in range(rounds):
            books = _refined(whole.select(F.col("_whole").alias("vector")), books)

    @F.pandas_udf("struct<code:array<int>,error:long>")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        found, distances = nearest(np.stack(vectors.to_list()).astype(np.int64), books)
        return pd.DataFrame({"code": list(found.astype(np.int32)), "error": distances.sum(axis=1)})

    kept = [F.col(c) for c in rows.columns if c not in ("code", "error")]
    return whole.withColumn("_coded", coded("_whole")).select(*kept, "_coded.code", "_coded.error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, comma-joined, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def error_by(coded: DataFrame, label: str) -> DataFrame:
    """``coded`` with ``label_error``: the errors of all rows with the same label, null being one."""
    totals = small_side(coded.groupBy(F.col(label).alias("_label")).agg(F.try_sum("error").alias("label_error")))
    return coded.join(totals, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
