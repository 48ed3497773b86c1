"""Conforming frames to a table's schema by column and member name."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import types as T

from martkit.operators.conform import SchemaMismatch, conform


def test_text_to_numbers_and_case_insensitive_names(spark):
    df = spark.createDataFrame([(1, " 1.5 ", "x"), (2, "-2e3", "1"), (3, "", "1d"), (4, None, "NaN"),
                                (5, "1.5d", "+7")], "ID long, lat string, n string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("lat", T.DoubleType()),
                           T.StructField("n", T.IntegerType())])
    got = {r["id"]: (r["lat"], r["n"]) for r in conform(df, target).collect()}
    assert got == {1: (1.5, None), 2: (-2000.0, 1), 3: (None, None), 4: (None, None), 5: (None, 7)}


def test_structs_match_by_name_not_position(spark):
    src = T.StructType([T.StructField("external_id", T.StringType()),
                        T.StructField("ev", T.ArrayType(T.StructType([
                            T.StructField("count", T.LongType()), T.StructField("first", T.StringType()),
                            T.StructField("last", T.StringType()), T.StructField("name", T.StringType())]))),
                        T.StructField("rev", T.DoubleType()), T.StructField("bucket", T.LongType())])
    df = spark.createDataFrame([("a", [(5, "f", "l", "n"), None], 2.675, 3_000_000_000),
                                ("b", None, 1e20, 7)], src)
    target = T.StructType([T.StructField("external_id", T.StringType()),
                           T.StructField("ev", T.ArrayType(T.StructType([
                               T.StructField("name", T.StringType()), T.StructField("count", T.IntegerType()),
                               T.StructField("last", T.StringType()), T.StructField("first", T.StringType())]))),
                           T.StructField("rev", T.DecimalType(12, 2)), T.StructField("bucket", T.IntegerType())])
    got = {r["external_id"]: r for r in conform(df, target).collect()}
    assert got["a"]["ev"][0].asDict() == {"name": "n", "count": 5, "last": "l", "first": "f"}
    assert got["a"]["ev"][1] is None
    assert got["a"]["rev"] == decimal.Decimal("2.68") and got["a"]["bucket"] is None
    assert got["b"]["ev"] is None and got["b"]["rev"] is None and got["b"]["bucket"] == 7


def test_missing_and_extra_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id long, extra string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("zip", T.StringType())])
    with pytest.raises(SchemaMismatch):
        conform(df, target)
    with pytest.raises(SchemaMismatch):
        conform(df, target, on_missing="null")
    out = conform(df, target, on_missing="null", on_extra="drop").collect()
    assert [tuple(r) for r in out] == [(1, None)]


def test_strict_mode_fails_on_a_bad_value(spark):
    df = spark.createDataFrame([(1, "1.5"), (2, "bad")], "id long, lat string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("lat", T.DoubleType())])
    assert [r["lat"] for r in conform(df, target).orderBy("id").collect()] == [1.5, None]
    with pytest.raises(Exception):
        conform(df, target, strict=True).collect()
