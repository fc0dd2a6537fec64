"""Profiling of a training table: one aggregate pass per report, never a scan per column.

Each report computes all columns' figures in a single ``agg`` and then turns
the one wide row into one row per column with ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from matchlake.functions import trimmed
from matchlake.functions.parse import DECIMAL_RE


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, StringType)


def _is_number(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NumericType)


def missing(df: DataFrame, c: str) -> Column:
    """Null; NaN for numbers; empty, white space or 'nan' (any case) for text."""
    col = F.col(c)
    if _is_text(df, c):
        t = trimmed(col)
        return col.isNull() | (t == "") | (F.lower(t) == "nan")
    if _is_number(df, c):
        return col.isNull() | F.isnan(col.cast("double"))
    return col.isNull()


def _per_column(wide: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row with '<field>__<column>' cells into one row per column."""
    stacks = ", ".join(
        f"'{c}', " + ", ".join(f"`{f}__{c}`" for f in fields) for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stacks}) AS (column_name, {', '.join(fields)})")


def profile_dataset(df: DataFrame, target: str = "goals", minimum_rows: int = 500) -> DataFrame:
    """Rows, columns, label range and mean, missing labels, and the minimum-size check."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"),
        F.min(target).alias("label_min"), F.max(target).alias("label_max"),
        F.avg(F.col(target).cast("double")).alias("label_mean"),
        F.count_if(F.col(target).isNull()).alias("label_missing"),
    ).withColumn("meets_minimum", F.col("rows") >= minimum_rows)


def profile_missing(df: DataFrame) -> DataFrame:
    """Missing entries and their percent per column."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(missing(df, c)).alias(f"missing__{c}") for c in cols])
    rows = _per_column(wide.select(*[F.col(f"missing__{c}") for c in cols],
                                   *[F.col("_rows").alias(f"rows__{c}") for c in cols]),
                       cols, ["missing", "rows"])
    return rows.select("column_name", "missing",
                       F.when(F.col("rows") > 0, 100.0 * F.col("missing") / F.col("rows"))
                       .otherwise(0.0).alias("percent"))


def profile_distinct(df: DataFrame) -> DataFrame:
    """Different non-missing values per column, compared exactly as stored."""
    cols = df.columns
    wide = df.agg(*[F.count_distinct(F.when(~missing(df, c), F.col(c))).alias(f"distinct__{c}")
                    for c in cols])
    return _per_column(wide, cols, ["distinct"])


def _numeric(df: DataFrame, c: str) -> Column:
    if _is_text(df, c):
        return ~missing(df, c) & trimmed(c).rlike(DECIMAL_RE)
    return ~missing(df, c)


def profile_numeric_share(df: DataFrame) -> DataFrame:
    """Non-missing entries that read as numbers, and their percent."""
    cols = df.columns
    wide = df.agg(*[F.count_if(_numeric(df, c)).alias(f"numeric__{c}") for c in cols],
                  *[F.count_if(~missing(df, c)).alias(f"present__{c}") for c in cols])
    rows = _per_column(wide, cols, ["numeric", "present"])
    return rows.select("column_name", "numeric",
                       F.when(F.col("present") > 0, 100.0 * F.col("numeric") / F.col("present"))
                       .alias("percent"))


def profile_vocabulary(df: DataFrame) -> DataFrame:
    """Entries, unique entries and unique words (runs of non-space characters) per text column.

    Each value is exploded into its words once; the value count comes from
    its first word, so one aggregate yields all three figures.
    """
    cols = [c for c in df.columns if _is_text(df, c)]
    out = None
    for c in cols:
        words = F.filter(F.split(F.col(c), r"\s+"), lambda w: w != "")
        exploded = (df.where(~missing(df, c))
                    .select(F.col(c).alias("v"), F.posexplode_outer(words).alias("pos", "w")))
        row = exploded.agg(
            F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("entries"),
            F.count_distinct("v").alias("unique_entries"),
            F.count_distinct("w").alias("unique_words")
        ).select(F.lit(c).alias("column_name"), "entries", "unique_entries", "unique_words")
        out = row if out is None else out.unionByName(row)
    return out


def profile_describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, exact median, minimum and maximum per numeric column.

    The exact median keeps a count per distinct value, so its memory follows
    the column's cardinality (small for goal and shot counts), not its rows.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.median(v).alias(f"median__{c}"), F.min(v).alias(f"min__{c}"),
                 F.max(v).alias(f"max__{c}")]
    return _per_column(df.agg(*aggs), columns, ["count", "mean", "median", "min", "max"])


def profile_quantiles_approx(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error 1/accuracy of n) per numeric column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        aggs += [F.count(v).alias(f"n__{c}"), q.alias(f"q__{c}")]
    rows = _per_column(df.agg(*aggs), columns, ["n", "q"])
    return rows.select("column_name", "n", F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"),
                       F.get("q", 2).alias("q75"))


def infer_column_roles(df: DataFrame, target: str = "goals", max_categories: int = 100) -> DataFrame:
    """target, numeric, categorical or text per column, from the numeric share and distinct counts."""
    share = profile_numeric_share(df).select("column_name", F.col("percent").alias("numeric_pct"))
    distinct = profile_distinct(df)
    t = F.col(target)
    whole = F.when(t.isNotNull(), t.cast("double") == F.floor(t.cast("double")))
    reg = df.agg((F.coalesce(F.min(whole.cast("int")), F.lit(1)) == 1)
                 .alias("all_whole"), F.count_distinct(t).alias("n"))
    base = share.join(distinct, "column_name", "inner")
    is_target = F.col("column_name") == target
    role = (F.when(is_target, "target").when(F.col("numeric_pct") == 100.0, "numeric")
            .when(F.col("distinct") <= max_categories, "categorical").otherwise("text"))
    regression = reg.select(F.lit(target).alias("column_name"),
                            (F.col("all_whole") & (F.col("n") > 2)).alias("regression"))
    return (base.join(regression, "column_name", "left")
            .select("column_name", role.alias("role"),
                    F.when(is_target, F.coalesce(F.col("regression"), F.lit(False)))
                    .alias("regression")))


def rank_columns(df: DataFrame) -> DataFrame:
    """Columns ordered by unique entries (ascending) and by numeric share (descending).

    The profile has one row per column, so the ordering windows see only a
    handful of rows.
    """
    prof = profile_distinct(df).join(
        profile_numeric_share(df).select("column_name", F.col("percent").alias("numeric_percent")),
        "column_name", "inner")
    by_distinct = Window.orderBy(F.col("distinct").asc(), F.col("column_name"))
    by_numeric = Window.orderBy(F.col("numeric_percent").desc_nulls_last(), F.col("column_name"))
    return prof.select("column_name", "distinct",
                       F.row_number().over(by_distinct).cast("int").alias("distinct_rank"),
                       "numeric_percent",
                       F.row_number().over(by_numeric).cast("int").alias("numeric_rank"))


def sample_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable preview: the first ``n`` rows by MD5 of 'idfixture:idteam', then idfixture."""
    key = F.md5(F.concat_ws(":", F.col("idfixture").cast("string"), F.col("idteam").cast("string")))
    return df.orderBy(key, F.col("idfixture")).limit(n)

