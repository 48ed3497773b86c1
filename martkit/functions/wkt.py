"""Reading WKT polygon text with Spark expressions.

The text is checked in two passes that stay linear in its length: every innermost bracket group
(a ring, or a point's coordinates) is collapsed to ``()`` and the remaining skeleton is matched
against the shape of the geometry type; each ring's vertex list is then split on commas and every
vertex must be exactly two plain numbers. A single regular expression over a polygon of thousands
of vertices would recurse once per vertex inside the JVM's regex engine, so it is avoided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.text import strip_blanks

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
VERTEX = rf"^\s*{NUMBER}\s+{NUMBER}\s*$"
INNER_GROUP = r"\(([^()]*)\)"
POLYGON_SKELETON = r"\(\s*\(\)(?:\s*,\s*\(\))*\s*\)"
POLYGON_SHAPE = rf"(?i)^POLYGON\s*{POLYGON_SKELETON}$"
MULTIPOLYGON_SHAPE = rf"(?i)^MULTIPOLYGON\s*\(\s*{POLYGON_SKELETON}(?:\s*,\s*{POLYGON_SKELETON})*\s*\)$"
POINT_SHAPE = rf"(?i)^POINT\s*\(\s*{NUMBER}\s+{NUMBER}\s*\)$"
EMPTY_SHAPE = (r"(?i)^(?:POINT|LINESTRING|POLYGON|MULTIPOINT|MULTILINESTRING|MULTIPOLYGON"
               r"|GEOMETRYCOLLECTION)\s+EMPTY$")


def _ring_texts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(INNER_GROUP), 1)


def _skeleton(text: Column) -> Column:
    return F.regexp_replace(text, r"\([^()]*\)", "()")


def _vertices_valid(rings: Column) -> Column:
    return F.forall(rings, lambda ring: F.forall(F.split(ring, ","), lambda v: v.rlike(VERTEX)))


def _parse_ring(ring: Column) -> Column:
    def vertex(v: Column) -> Column:
        parts = F.split(F.trim(F.regexp_replace(v, r"\s+", " ")), " ")
        return F.struct(parts.getItem(0).try_cast("double").alias("x"),
                        parts.getItem(1).try_cast("double").alias("y"))
    return F.transform(F.split(ring, ","), vertex)


def _closed(rings: Column) -> Column:
    return F.forall(rings, lambda r: (F.try_element_at(r, F.lit(1))["x"] == F.try_element_at(r, F.lit(-1))["x"])
                    & (F.try_element_at(r, F.lit(1))["y"] == F.try_element_at(r, F.lit(-1))["y"]))


def parse_rings(wkt: Column) -> Column:
    """All rings of a polygon or multipolygon text as ``array<array<struct<x, y>>>``.

    The result is only meaningful where :func:`wkt_status` says ``polygon`` or ``multipolygon``.
    """
    return F.transform(_ring_texts(strip_blanks(wkt)), _parse_ring)


def wkt_status(wkt: Column) -> Column:
    """Classify geometry text: 'empty', 'malformed', 'unclosed', 'polygon', 'multipolygon' or 'point'.

    Blanks around the text and the case of the keyword are ignored.
    """
    text = strip_blanks(wkt)
    ring_texts = _ring_texts(text)
    return status_of_parts(text, ring_texts, F.transform(ring_texts, _parse_ring))


def with_parsed_wkt(df, wkt_col: str, status_col: str = "_wkt_status", rings_col: str = "_wkt_rings"):
    """Add the WKT status and the parsed rings, each piece computed once per row.

    Staging the text, ring texts and rings in separate projections keeps the optimizer from
    repeating the regular expressions and array functions for every column that uses them.
    """
    staged = (df.withColumn("_wkt_text", strip_blanks(F.col(wkt_col)))
              .withColumn("_wkt_ring_texts", _ring_texts(F.col("_wkt_text")))
              .withColumn(rings_col, F.transform(F.col("_wkt_ring_texts"), _parse_ring)))
    staged = staged.withColumn(status_col, status_of_parts(
        F.col("_wkt_text"), F.col("_wkt_ring_texts"), F.col(rings_col)))
    return staged.drop("_wkt_text", "_wkt_ring_texts")


def status_of_parts(text: Column, ring_texts: Column, rings: Column) -> Column:
    """:func:`wkt_status` from the stripped text, its ring texts and their parsed rings."""
    skeleton = _skeleton(text)
    areal_ok = _vertices_valid(ring_texts)
    closed = _closed(rings)
    return (F.when(text.rlike(EMPTY_SHAPE), F.lit("empty"))
            .when(skeleton.rlike(POLYGON_SHAPE) & areal_ok,
                  F.when(closed, F.lit("polygon")).otherwise(F.lit("unclosed")))
            .when(skeleton.rlike(MULTIPOLYGON_SHAPE) & areal_ok,
                  F.when(closed, F.lit("multipolygon")).otherwise(F.lit("unclosed")))
            .when(text.rlike(POINT_SHAPE), F.lit("point"))
            .otherwise(F.lit("malformed")))


def polygon_rings(wkt: Column) -> Column:
    """Rings of a well-formed, non-empty, closed POLYGON text; NULL for anything else.

    The first ring is the outer boundary and the rest are holes.
    """
    return F.when(wkt_status(wkt) == "polygon", parse_rings(wkt))


def vertex_count(rings: Column) -> Column:
    """Vertices over all rings, closing vertices included."""
    return F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r))


def ring_area(ring: Column) -> Column:
    """Absolute planar area of one closed ring (shoelace formula), whatever its direction."""
    n = F.size(ring)
    pairs = F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1),
                       lambda a, b: a["x"] * b["y"] - b["x"] * a["y"])
    return F.abs(F.aggregate(pairs, F.lit(0.0), lambda acc, v: acc + v)) / 2.0
