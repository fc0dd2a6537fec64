"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.spread import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (orderable, not null); the result has
    ``node`` and ``root``, with one row for each node that is not its own root.
    Each pass hooks the larger neighbours of a node, then its smaller ones, to
    the smallest of them. Only links move between tasks, never whole
    components, and the number of passes grows with the logarithm of their size.
    """
    edges = saved(_tidy(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))))
    state = _state(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = _tidy(both.where("root > node").join(least, "node")
                       .select(F.col("root").alias("node"), F.col("least").alias("root")))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = saved(_tidy(smaller.union(least)))
        before, state = state, _state(edges)
        if state == before:
            return edges


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("node <> root").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
