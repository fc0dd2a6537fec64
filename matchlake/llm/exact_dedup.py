"""Find equal texts by naming blocks: equal texts, and only they, end with the same integer.

Texts are cut into blocks of fixed size. Blocks are sorted and numbered, so
that each different block has one integer for its name. Then every two
neighbouring names become one, again a number given in sorted order, until a
single name is left for each text. Names stand for the whole content, so
different texts can't collide, and a block moves between tasks only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.spread import saved, small_side
from matchlake.llm.words import document_key, folded

#: Bytes of a block.
BLOCK = 4096
#: Bytes of text that one task sorts, about.
TASK_BYTES = 1 << 26
#: Bits of a name that number rows within a task; the next ones hold the task, the highest the level.
ROW_BITS, LEVEL_BITS = 33, 56


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def text_blocks(texts: DataFrame) -> DataFrame:
    """One row for each block of ``texts`` (``document``, ``id``, ``text``), A-Z in lower case.

    ``place`` counts a text's blocks from 0 to ``last``; the first also has the
    text's SHA-256 ``digest``. An empty text is one empty block.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, lasts, digests, blocks = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                raw = folded(text.as_py())
                starts = range(0, max(len(raw), 1), BLOCK)
                rows += [row] * len(starts)
                places += range(len(starts))
                lasts += [len(starts) - 1] * len(starts)
                digests += [hashlib.sha256(raw).hexdigest()] + [None] * (len(starts) - 1)
                blocks += [raw[s:s + BLOCK] for s in starts]
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document").take(at), batch.column("id").take(at), pa.array(places, pa.int32()),
                 pa.array(lasts, pa.int32()), pa.array(digests, pa.string()), pa.array(blocks, pa.binary())],
                names=["document", "id", "place", "last", "digest", "block"])

    return texts.mapInArrow(cut, f"document {_type(texts, 'document')}, id {_type(texts, 'id')}, "
                                 "place int, last int, digest string, block binary")


def name_blocks(blocks: DataFrame, tasks: int) -> DataFrame:
    """``blocks`` with a ``name`` for each different block instead of its bytes, and a ``row`` number.

    They are sorted by hash, so copies of one block can fill several tasks, and
    each of these gives it a name. Only blocks with a task's first or last hash
    can have such other names. Tasks return these few again, and all copies
    take the smallest name.
    """
    kept = [c for c in blocks.columns if c != "block"]

    schema = ", ".join(f"{c} {_type(blocks, c)}" for c in kept) + ", row long, name long, border binary"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, present = TaskContext.get().partitionId() << ROW_BITS, None
        first = names = {}  # names of the blocks with the first hash, and of those with the present one
        for batch in batches:
            start, given = row, []
            for hashed, block in zip(batch.column("hash").to_pylist(), batch.column("block").to_pylist()):
                if hashed != present:
                    names = names if present is None else {}
                    present = hashed
                given.append(names.setdefault(block, row))
                row += 1
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(range(start, row), pa.int64()), pa.array(given, pa.int64()),
                 pa.nulls(len(given), pa.binary())], names=[*kept, "row", "name", "border"])
        if names:
            again = first | names
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(len(again), batch.schema.field(c).type) for c in kept), pa.nulls(len(again), pa.int64()),
                 pa.array(again.values(), pa.int64()), pa.array(again.keys(), pa.binary())],
                names=[*kept, "row", "name", "border"])

    named = saved(blocks.repartitionByRange(tasks, "hash", "document").sortWithinPartitions("hash")
                  .mapInArrow(number, schema))
    borders = named.where("border is not null").select("border", "name")
    others = (borders.join(borders.groupBy("border").agg(F.min("name").alias("least")), "border")
              .where("name <> least").select("name", "least"))
    return (named.where("border is null").join(small_side(others), "name", "left")
            .withColumn("name", F.coalesce("least", "name")).drop("least", "border", "hash"))


def name_pairs(names: DataFrame, level: int) -> DataFrame:
    """Join every two neighbours of ``names`` (``document``, ``place``, ``last``, ``name``) to one name.

    Equal pairs get equal names. A text's odd last name makes a pair with nothing.
    """
    odd = F.col("place") % 2 == 1
    pairs = (names.groupBy("document", F.floor(F.col("place") / 2).alias("place"), F.floor(F.col("last") / 2).alias("last"))
             .agg(F.max(F.when(~odd, F.col("name"))).alias("left"),
                  F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right")))
    numbered = small_side(pairs.select("left", "right").distinct().sort("left", "right")
                          .withColumn("name", F.monotonically_increasing_id() + F.lit(level << LEVEL_BITS)))
    return saved(pairs.join(numbered, ["left", "right"]).select("document", "place", "last", "name"))


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal if they are identical with A-Z in lower case; a null text
    is an empty one. Of equal texts the document with the largest id stays:
    ``keep_id`` names it, ``kept`` is true for it alone, also among rows that
    repeat an id. Documents without an id stay only if no equal text has one.
    ``digest`` is the text's SHA-256 in hexadecimal. An empty table gives an
    empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(document_key(F.col(key), value).alias("document"), F.col(key).alias("id"), value.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = saved(name_blocks(text_blocks(texts).withColumn("hash", F.xxhash64("block")), size // TASK_BYTES + 1))
    heads = blocks.where("place = 0").select("document", "id", "row", "digest", "last", "name")
    whole = heads.where("last = 0").drop("last", "document")
    names = blocks.where("last > 0").select("document", "place", "last", "name")
    for level in range(1, (blocks.agg(F.max("last")).first()[0] or 0).bit_length() + 1):
        names = name_pairs(names.where("last > 0"), level)
        done = names.where("last = 0").select("document", "name")
        whole = whole.union(heads.drop("name").join(done, "document").select("id", "row", "digest", "name"))
    groups = small_side(whole.groupBy("name").agg(F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("size"))
                        .where("size > 1"))
    alone = F.col("size").isNull()
    return whole.join(groups, "name", "left").select(
        F.col("id").alias(key), F.when(alone, F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("stays.row"))).alias("kept"), "digest")
