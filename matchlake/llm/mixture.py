"""Mix document sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots for blocks of equally many words. Golden-ratio
points, mapped through the cumulative target shares, say which source fills a
slot, so every stretch of the schedule holds the sources in proportion. Each
source's documents are shuffled, laid end to end, starting again when they run
out, and cut into blocks, the last one at the source's target. Its slots take
these in turn, and what is taken of a document is the sum over its blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.llm.spread import saved, small_side, total_before
from matchlake.llm.words import WORD

GOLDEN = (5 ** 0.5 - 1) / 2
#: Words of a block, about: a source's blocks are evened out to fill its slots.
BLOCK = 1024
#: Equal parts of the unit interval in which points meet the sources' shares.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row for each source: ``no``, ``source``, ``source_size`` and ``target`` in words.

    Sources in code point order, null last, take the weights in turn. Targets
    share the words of all sources by weight, but none is above ``most`` times
    its source's size; the excess goes to the others by weight. Sources are
    ranked and summed in one task, which gets a single row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
               .withColumn("no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]),
                                                  (F.col("no") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(float(most))))
    # Sources reach their limit in the order of limit per weight. The level is what a weight of 1 gets
    # once those before it have reached theirs; the first that its own limit allows holds for the rest.
    ordered = Window.orderBy(F.col("most") / F.col("weight"), "no")
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
                F.col("most") / F.col("weight"), "no", "level"))).over(everything)["level"])
            .select("no", "source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The mix in order: ``slot``, the ``no`` of the source that fills it, and which ``turn`` of the source this is.

    A source too small for a slot of its own shares one with another.
    """
    by_no = Window.orderBy("no")
    before = by_no.rowsBetween(Window.unboundedPreceding, -1)
    wanted = targets.where("target > 0")
    shares = (wanted.withColumn("share", F.col("target") / F.sum("target").over(Window.partitionBy(F.lit(0))))
              .withColumn("low", F.coalesce(F.sum("share").over(before), F.lit(0.0)))
              .withColumn("high", F.lead("low", 1, 1.0).over(by_no))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))

    def point(number: Column) -> Column:
        return number * F.lit(GOLDEN) - F.floor(number * F.lit(GOLDEN))

    points = (targets.sparkSession.range(slots).withColumnRenamed("id", "slot").withColumn("point", point(F.col("slot")))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    filled = (points.join(shares, "cell").where("point >= low and point < high")
              .select("slot", "no", F.floor(F.col("slot") / 4096).alias("stretch"), F.lit(1).alias("one")))
    shared = (wanted.join(filled.select("no").distinct(), "no", "left_anti")
              .select(F.floor(point(F.col("no")) * slots).alias("slot"), "no", F.lit(0).cast("long").alias("turn")))
    return total_before(filled, "no", "stretch", [F.col("slot")], "one", "turn").select("slot", "no", "turn").union(shared)


def _entry(key: Column, text: Column, source: Column) -> Column:
    """What the mix knows of a document: id, source and size in words."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return F.struct(key.alias("id"), source.alias("source"), words.alias("size"))


def _shares(docs: DataFrame, key: str, text: str, source: str, weights: Sequence[float], most: int, block: int,
            seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All entries; for each different one its place in its source and what is taken of it; and the schedule."""
    entries = saved(docs.select(_entry(F.col(key), F.col(text), F.col(source)).alias("entry")))
    sizes = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("copies")).select("entry", "entry.*", "copies")
    targets = saved(source_targets(sizes, weights, most).withColumn("given", F.round("target").cast("long")))
    order = saved(schedule(targets, -(-(targets.agg(F.sum("given")).first()[0] or 0) // block)))
    turns = order.groupBy("no").agg(F.count(F.lit(1)).alias("turns"))
    filled = small_side(targets.join(turns, "no", "left").withColumn("block", F.ceil(F.col("given") / F.col("turns")))
                        .withColumnRenamed("source", "_source"))

    mixed = F.xxhash64("id", "size", F.lit(seed))
    named = (sizes.join(filled, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("length", F.col("size") * F.col("copies"))
             .withColumn("order", mixed).withColumn("chunk", F.shiftrightunsigned(mixed, 52)))
    laid = saved(total_before(named, "no", "chunk", [F.col("order"), F.col("id"), F.col("size")], "length", "start"))

    again = F.floor((F.col("given") - F.col("start") - 1) / F.col("source_size"))
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    words = F.least("end", (F.col("turn") + 1) * F.col("block")) - F.greatest("begin", F.col("turn") * F.col("block"))
    taken = (laid.where("length > 0 and start < given").withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), again)))
             .withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("length"), "given"))
             .withColumn("turn", F.explode(F.sequence(F.floor(F.col("begin") / F.col("block")),
                                                      F.floor((F.col("end") - 1) / F.col("block")))))
             .join(order, ["no", "turn"]).groupBy("entry").agg(F.sum(words).alias("words")))
    shares = laid.join(taken, "entry", "left").withColumn("taken", F.floor(F.coalesce("words", F.lit(0)) / F.col("copies")))
    return entries, shares, order


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (1,), most: int = 3, block: int = BLOCK, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns one row for each document: its id, ``source``, ``size`` in words,
    ``source_size`` and ``target`` of its source, and ``taken``. Null and blank
    texts have no words and nothing is taken of them; a null source is a source
    like others. Rows equal in id, source and size share evenly what is taken of
    them. The order in which a source's documents come depends on ``seed`` and
    ids only, so that reruns agree.
    """
    entries, shares, _ = _shares(docs, key, text, source, weights, most, block, seed)
    return (entries.join(shares.select("entry", "source_size", "target", "taken"), "entry")
            .select(F.col("entry.id").alias(key), F.col("entry.source").alias(source), "entry.size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    weights: Sequence[float] = (1,), most: int = 3, block: int = BLOCK, seed: int = 7) -> DataFrame:
    """``docs`` with the column ``taken`` of ``mix_sources`` added."""
    shares = (_shares(docs, key, text, source, weights, most, block, seed)[1]
              .select(F.col("entry").alias("_entry"), F.col("taken").alias("_taken")))
    # The entry is a column of its own, so that words are counted once and not whenever the join compares rows.
    return (docs.withColumn("_entry", _entry(docs[key], docs[text], docs[source])).join(shares, "_entry")
            .select(*[c for c in docs.columns if c != "taken"], F.col("_taken").alias("taken")))


def _first_words(text: Column, number: Column) -> Column:
    """``text`` up to its ``number``-th word."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # a word and the space behind it, or leading space
    leading = F.when(F.rlike(text, F.lit(r"^[\x20\x09-\x0D]")), 1).otherwise(0)
    return F.rtrim(F.array_join(F.slice(pieces, F.lit(1), (number + leading).cast("int")), ""))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  weights: Sequence[float] = (1,), most: int = 3, block: int = BLOCK, seed: int = 7) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time that a document is played, none for those left out.

    Adds ``taken``, the words played, and ``slot``, the slot of the block in which
    the document begins: rows in this order hold the sources in proportion. Texts
    stay whole across blocks; one that its source's target cuts is played up to there.
    """
    _, shares, order = _shares(docs, key, text, source, weights, most, block, seed)
    place = F.col("pass") * F.col("source_size") + F.col("start")
    plays = (shares.where("taken > 0")
             .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))))
             .withColumn("turn", F.floor(F.least(place, F.col("given") - 1) / F.col("block")))
             .join(order, ["no", "turn"])
             .select(F.col("entry").alias("_entry"), "slot",
                     F.least(F.col("size"), F.col("taken") - F.col("pass") * F.col("size")).alias("_taken")))
    played = F.when(F.col("_taken") < F.col("_entry.size"), _first_words(F.col(text), F.col("_taken"))).otherwise(F.col(text))
    return (docs.withColumn("_entry", _entry(docs[key], docs[text], docs[source])).join(plays, "_entry")
            .select(*[played.alias(c) if c == text else F.col(c) for c in docs.columns if c not in ("taken", "slot")],
                    F.col("_taken").alias("taken"), "slot"))
