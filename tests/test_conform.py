"""Table-shaping helpers: mappings, field selection, schema conformance, type splits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from matchlake.functions.parse import object_key, request_window
from matchlake.operators import conform


def test_apply_mapping_handles_odd_names_and_bad_values(spark):
    df = spark.createDataFrame([("7", "x", "a"), ("oops", "y", "b")],
                               "`shots on goal` string, `ball[pct]` string, extra string")
    out = conform.apply_mapping(df, [("shots on goal", "shotsongoal", "int"),
                                     ("ball[pct]", "ballpossession", "string")])
    assert out.columns == ["shotsongoal", "ballpossession"]
    assert [r["shotsongoal"] for r in out.collect()] == [7, None]


def test_select_drop_and_positions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int")
    assert conform.drop_fields(df, ["a", "b"]).columns == ["c", "d", "e"]
    assert conform.select_fields(df, ["e", "a"]).columns == ["e", "a"]
    assert conform.select_by_position(df, slice(3, None)).columns == ["d", "e"]
    assert conform.select_by_position(df, [0, 1, -1]).columns == ["a", "b", "e"]


def test_conform_to_schema(spark):
    target = StructType([StructField("idteam", IntegerType()), StructField("code", StringType()),
                         StructField("name", StringType())])
    df = spark.createDataFrame([("12", "ABC"), ("x", None)], "IDTEAM string, code string")
    out = conform.conform_to_schema(df, target)
    assert out.schema == target
    assert [tuple(r) for r in out.collect()] == [(12, "ABC", None), (None, None, None)]


def test_split_by_type(spark):
    df = spark.createDataFrame([("7",), ("6.5",), ("64%",), ("",), (None,)], "v string")
    rows = [tuple(r)[1:] for r in conform.split_by_type(df, "v").collect()]
    assert rows == [(7, None, None), (None, 6.5, None), (None, None, "64%"), (None, None, ""),
                    (None, None, None)]


def test_request_window_and_object_keys(spark):
    df = spark.createDataFrame([(date(2021, 1, 12), 592251)], "as_of date, idfixture bigint")
    lo, hi = request_window("as_of")
    key = object_key("raw-data/provider/statistics/", "idfixture", F.lit("statistics.json"))
    r = df.select(lo.alias("lo"), hi.alias("hi"), key.alias("k"), key.alias("k2")).first()
    assert (r["lo"], r["hi"]) == ("2021-01-05", "2021-01-18")
    assert r["k"] == r["k2"] and r["k"].startswith("raw-data/provider/statistics/")
    assert len(r["k"].split("/")[-1].split("-")[0]) == 6
