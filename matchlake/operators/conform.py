"""Conforming tables to a target shape: mappings, field selection, schema casts.

These are the small table-shaping steps that sit between landing and
serving. Each is a single ``select``, so Catalyst folds it into the
neighbouring projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _ref(name: str) -> Column:
    # Back-quoted so names with spaces, dots or brackets are taken literally.
    return F.col("`" + name.replace("`", "``") + "`")


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast: (source name, target name, target type) per kept column.

    Unlisted columns are dropped; a value that does not convert becomes null.
    """
    return df.select(*[_ref(src).try_cast(typ).alias(dst) for src, dst, typ in mappings])


def drop_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The table without the named columns."""
    return df.drop(*names)


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Only the named columns, in the given order."""
    return df.select(*[_ref(n) for n in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Each target field from the same-named column, converted to its type (null when it cannot).

    Fields the table lacks come out null, so the result always has the
    target's names, order and types.
    """
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        value = _ref(src).try_cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def split_by_type(df: DataFrame, column: str) -> DataFrame:
    """Split a text column of mixed values into ``<column>_long``, ``_double``, ``_string``.

    A whole number goes to the first, another decimal number to the second,
    any other non-null text to the third; at most one is set per row.
    """
    from matchlake.functions.parse import DECIMAL_RE, WHOLE_RE, trimmed
    t = trimmed(column)
    as_long = F.when(t.rlike(WHOLE_RE), t.try_cast("bigint"))
    as_double = F.when(as_long.isNull() & t.rlike(DECIMAL_RE), t.try_cast("double"))
    as_string = F.when(F.col(column).isNotNull() & as_long.isNull() & as_double.isNull(),
                       F.col(column))
    return df.select("*", as_long.alias(f"{column}_long"), as_double.alias(f"{column}_double"),
                     as_string.alias(f"{column}_string"))


def select_by_position(df: DataFrame, positions: slice | Sequence[int]) -> DataFrame:
    """Columns by position: a Python slice (``slice(3, None)``) or a list of indexes (``[0, 1, -1]``)."""
    names = df.columns
    chosen = names[positions] if isinstance(positions, slice) else [names[i] for i in positions]
    return df.select(*[_ref(n) for n in chosen])
