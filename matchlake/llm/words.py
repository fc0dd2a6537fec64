"""Words and word hashes of one text, computed on its UTF-8 bytes with numpy.

Working on bytes keeps the inner loops in C and gives the same words as the
equivalent regular expressions, because no byte of a multi-byte character is
an ASCII separator. Case folding covers A-Z only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern of a word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of such words.
PRINTED = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_SPACED = bytes(b if ALPHANUMERIC[b] else 0x20 for b in range(256)).lower()
#: Text bytes hashed at a time, so that a very long text needs no more memory than this many words do.
_BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


def folded(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; no bytes for a null text."""
    return text.encode("utf-8").lower() if text else b""


def alphanumeric_words(text: str | None) -> list[bytes]:
    """The lower-cased words of letters, digits and characters beyond ASCII."""
    return text.encode("utf-8").translate(_SPACED).split() if text else []


def locate(raw: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``raw``, which of them are in words, and where words start and end."""
    data = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, inside[1:-1], edges[::2], edges[1::2]


def word_hashes(raw: bytes, in_word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word of ``raw``, in order."""
    return hashes_at(*locate(raw, in_word))


def hashes_at(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each located word."""
    cuts = [0, *np.unique(np.searchsorted(ends, np.arange(_BLOCK, len(data), _BLOCK))), len(starts)]
    parts = [_hash_block(data, inside, starts[a:b], ends[a:b]) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _hash_block(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    block = slice(starts[0], ends[-1])
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = _BYTE[data[block][inside[block]]] * _PLACE[place & 4095]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` word hashes; a shorter text is one run, no words give none."""
    size = min(size, len(words))
    if not size:
        return words
    last = len(words) - size + 1
    total = words[:last] * _PLACE[0]
    for j in range(1, size):
        total += words[j:last + j] * _PLACE[j]
    return mix(total)


def document_key(key: Column, text: Column) -> Column:
    """Identity of a document: its id and its text's hash.

    As a struct it compares equal for null ids too, so documents without an id
    still join with what was found about them.
    """
    return F.struct(key.alias("id"), F.xxhash64(text).alias("text"))


def without_documents(docs: DataFrame, gone: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` without those in column ``document`` of ``gone``, with all their columns."""
    marked = docs.withColumn("_document", document_key(docs[key], docs[text]))
    return marked.join(gone.select(F.col("document").alias("_document")), "_document", "left_anti").drop("_document")
