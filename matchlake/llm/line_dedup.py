"""Remove lines and passages that an earlier document, or an earlier place of the same one, already has.

Two kinds of units are hashed: whole lines, and *passages*, which are runs of
whole sentences. A passage begins at every sentence that isn't very short and
ends with the first sentence that gives it enough words; another ends with every
sentence and begins with the last that gives it enough. So a text pasted into
the middle of other text is found too, from its first whole sentence to its
last, wherever lines break.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.spread import saved
from matchlake.llm.words import document_key, folded

#: A sentence: up to its closing mark or the end of the line.
SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|[。！？]|$)", re.MULTILINE)
#: Bytes that a sentence needs for a passage to begin with it.
OPENING = 24


def unit_digests(text: str, min_words: int, passage_words: int) -> list[tuple[int, int, bytes]]:
    """(start, end, digest) of every line of ``min_words`` words or more, and of every passage.

    Places count characters. Units that differ only in the case of A-Z or in
    white space share a digest.
    """
    spans, sentences, sizes, lines = [], [], [], []
    for m in SENTENCE.finditer(text):
        if not spans or "\n" in text[spans[-1][1]:m.start()]:
            lines.append(len(spans))
        words = folded(m[0]).split()
        spans.append(m.span())
        sentences.append(b" ".join(words))
        sizes.append(len(words))
    before = [0, *accumulate(sizes)]
    units = {(a, b) for a, b in zip(lines, [*lines[1:], len(spans)]) if before[b] - before[a] >= min_words}
    for a, sentence in enumerate(sentences):
        if len(sentence) >= OPENING:
            b = bisect_left(before, before[a] + passage_words, a)
            if b < len(before):
                units.add((a, b))
        first = bisect_right(before, before[a + 1] - passage_words, 0, a + 1) - 1
        if first >= 0 and sizes[a]:
            units.add((first, a + 1))
    return [(spans[a][0], spans[b - 1][1], xxhash.xxh3_128_digest(b" ".join(sentences[a:b]))) for a, b in sorted(units)]


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, overlapping ones as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans``; a line break or a space stays between what is left."""
    kept, gap = [], ""
    for start, end in zip([0, *[e for _, e in spans]], [*[s for s, _ in spans], len(text)]):
        part = text[start:end]
        body = part.strip()
        if not body:
            gap += part
            continue
        gap += part[:len(part) - len(part.lstrip())]
        kept += ["\n" if "\n" in gap else " ", body] if kept else [body]
        gap = part[len(part.rstrip()):]
    return "".join(kept)


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The texts without the repeated ``spans``, and the places these had."""
    gone = [joined_spans([(s["start"], s["end"]) for s in found]) if found is not None else [] for found in spans]
    return pd.DataFrame({"text": [cut(t, g) if g else t for t, g in zip(texts, gone)],
                         "removed": [[{"start": a, "end": b} for a, b in g] for g in gone]})


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10,
                          passage_words: int = 25) -> DataFrame:
    """One row for each document: its id, ``text`` without repeated lines and passages, and ``removed``.

    Of all units with the same words the first stays, by document id and then
    by place. ``removed`` holds the spans of the others in the original text
    (characters, end exclusive). Lines of fewer than ``min_words`` words stay,
    since headings and phrases recur by nature, unless they are in a repeated
    passage of ``passage_words`` words or more. A null text stays null. Rows
    equal in id and text count as one document, whose units don't repeat each
    other; documents without an id come first.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unit_digests(t, min_words, passage_words) for t in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(units) for units in found])
            starts, ends, hashes = zip(*[u for units in found for u in units]) if len(rows) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                 pa.array(hashes, pa.binary())], names=["document", "start", "end", "digest"])

    document = document_key(F.col(key), F.col(text)).alias("document")
    texts = docs.where(F.length(text) > 0).select(document, F.col(text))
    units = texts.mapInArrow(digests, f"document {texts.schema['document'].dataType.simpleString()}, "
                                      "start int, end int, digest binary")
    # Counted within each task first, so a line that a third of all documents share costs a row for each task.
    # Saved, so that the join can split the many rows of such a line over tasks.
    first = saved(units.groupBy("digest").agg(F.min(F.struct("document", "start")).alias("first"),
                                              F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    repeats = (units.join(first, "digest").where(F.struct("document", "start") != F.col("first"))
               .groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    without = F.pandas_udf(_without, "struct<text:string,removed:array<struct<start:long,end:long>>>")
    return (docs.select(F.col(key), F.col(text).alias("text"), document).join(repeats, "document", "left")
            .withColumn("cut", without("text", "spans")).select(key, "cut.text", "cut.removed"))
