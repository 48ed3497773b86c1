"""Classification of zone geometry text."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.functions.wkt import parse_rings, polygon_rings, ring_area, vertex_count, wkt_status


def test_status_of_each_shape(spark):
    cases = {
        "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))": "polygon",
        "polygon((0 0,4 0,4 4,0 4,0 0),(1 1,2 1,2 2,1 1))": "polygon",
        "  POLYGON((0 0,4 0,4 4,0 4,0 0))  ": "polygon",
        "POLYGON((0 0,4 0,4 4,0 4))": "unclosed",
        "POLYGON EMPTY": "empty",
        "point empty": "empty",
        "POINT (1 2)": "point",
        "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))": "multipolygon",
        "MULTIPOLYGON(((0 0,1 0,1 1,0 1)))": "unclosed",
        "POLYGON((0 0,4 0,4 abc,0 4,0 0))": "malformed",
        "POLYGON((0 0,4 0,4 4,0 4,0 0)": "malformed",
        "POLYGON((0 0,4 0,4 4,0 4,0 0)),": "malformed",
        "POLYGON((0 0 0,4 0 0,0 0 0))": "malformed",
        "LINESTRING(0 0,1 1)": "malformed",
    }
    df = spark.createDataFrame([(k,) for k in cases], "g string")
    got = {r["g"]: r["s"] for r in df.select("g", wkt_status(F.col("g")).alias("s")).collect()}
    assert got == cases


def test_rings_vertices_and_area(spark):
    df = spark.createDataFrame([("POLYGON((0 0,6 0,6 6,0 6,0 0),(2 2,2 4,4 4,4 2,2 2))",)], "g string")
    row = df.select(vertex_count(parse_rings(F.col("g"))).alias("n"),
                    (ring_area(F.element_at(polygon_rings(F.col("g")), 1))
                     - ring_area(F.element_at(polygon_rings(F.col("g")), 2))).alias("area")).first()
    assert row["n"] == 10
    assert row["area"] == 32.0
