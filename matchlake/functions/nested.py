"""Cutting lists of nested elements down to the fields a job reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_fields(array: str, paths: list[str]) -> Column:
    """The list cut down to ``paths``: one element per item, fields ``_0``, ``_1``, ...

    Spark prunes nested Parquet columns through an explode only when one
    element field is used; reading each path as an array of its own (which
    pruning follows) and zipping them keeps the scan to those leaves instead
    of whole elements with names, logos and venues. A null element gives an
    element whose fields are all null, read the same way.
    """
    return F.arrays_zip(*[F.col(f"{array}.{p}").alias(f"_{i}") for i, p in enumerate(paths)])


def nested_element(element: Column, paths: list[str]) -> Column:
    """One exploded element of ``only_fields`` nested again as the landed layout."""
    tree: dict = {}
    for i, p in enumerate(paths):
        node = tree
        *parents, leaf = p.split(".")
        for part in parents:
            node = node.setdefault(part, {})
        node[leaf] = element[f"_{i}"]

    def build(node: dict) -> Column:
        return F.struct(*[(build(v) if isinstance(v, dict) else v).alias(k)
                          for k, v in node.items()])
    return build(tree)
