"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once; the hash's top bits choose a bin, and a bin
keeps its smallest hash. An empty bin borrows from a full one chosen by a hash
of the bin and the attempt, the same for all texts (optimal densification).
Only the lowest bits of each bin are stored, as bit planes in 64-bit integers,
so two fingerprints are compared with XOR and bit counts alone.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.llm.words import PRINTED, folded, mix, shingle_hashes, word_hashes

BINS = 512
BITS = 4
_WORDS = BINS // 64
_ATTEMPTS = 64  # attempts to borrow that are tried at once


@lru_cache(maxsize=128)
def _choices(turn: int) -> np.ndarray:
    """Bins to borrow from: one row for each attempt, one column for each bin."""
    ids = np.arange(turn * _ATTEMPTS * BINS, (turn + 1) * _ATTEMPTS * BINS, dtype=np.uint64)
    return (mix(ids + np.uint64(1)) % np.uint64(BINS)).astype(np.int64).reshape(_ATTEMPTS, BINS)


def text_fingerprint(text: str | None, shingle: int) -> np.ndarray:
    """``BITS`` planes of ``BINS`` bits as signed 64-bit integers; all zero for a text without words."""
    hashes = np.sort(shingle_hashes(word_hashes(folded(text), PRINTED), shingle))
    if not len(hashes):
        return np.zeros(BITS * _WORDS, np.int64)
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    lowest, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    lowest[bins[first]] = hashes[first]
    full[bins[first]] = True
    source = np.arange(BINS)
    if len(first) == 1:
        source[:] = bins[0]
    empty, turn = np.flatnonzero(~full[source]), 0
    while len(empty):
        tried = _choices(turn)[:, empty]
        hit = full[tried]
        ready = hit.any(axis=0)
        source[empty[ready]] = tried[hit.argmax(axis=0), np.arange(len(empty))][ready]
        empty, turn = empty[~ready], turn + 1
    # Mixed with the bin, so that two hashes which agree in their low bits don't do so in every bin that borrows them.
    values = (mix(lowest[source] + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    planes = [np.packbits(values >> b & 1, bitorder="little").view("<i8") for b in range(BITS)]
    return np.concatenate(planes)


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """Fingerprint column (array of bigint) of a text column.

    Equal texts have equal fingerprints. Null and blank texts have the
    all-zero one. A text of fewer words than a shingle is a single shingle.
    """

    @F.pandas_udf("array<bigint>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, shingle))

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common (0 to 1).

    Bins that differ still agree in their low bits by chance, once in
    2^``BITS`` cases; the estimate takes this share out.
    """
    same = F.lit(0)
    for word in range(_WORDS):
        differs = F.lit(0).cast("long")
        for plane in range(BITS):
            i = plane * _WORDS + word
            differs = differs.bitwiseOR(a[i].bitwiseXOR(b[i]))
        same = same + F.lit(64) - F.bit_count(differs)
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (same / F.lit(float(BINS)) - chance) / (1 - chance))


def as_text(fingerprint: Column) -> Column:
    """Fingerprint as lower-case hex digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[i]), 16, "0") for i in range(BITS * _WORDS)]))
