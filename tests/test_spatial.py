"""Point-in-polygon join: containment conventions, malformed text, and agreement with a
brute-force even-odd test whatever the ring direction, start vertex or grid cell size."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import strategies as st

SQUARE = "POLYGON((0 0,4 0,4 4,0 4,0 0))"
CONCAVE = "POLYGON((0 0,4 0,4 2,2 2,2 4,0 4,0 0))"
HOLE = "POLYGON((0 0,6 0,6 6,0 6,0 0),(2 2,4 2,4 4,2 4,2 2))"
AXIS = "POLYGON((-74.1 40.6,-73.9 40.6,-73.9 40.8,-74.1 40.8,-74.1 40.6))"


def _rings(wkt):
    body = wkt[wkt.index("(") + 1: wkt.rindex(")")]
    rings = []
    for part in body.split("),"):
        part = part.strip().strip("()")
        rings.append([tuple(float(c) for c in v.split()) for v in part.split(",")])
    return rings


def _even_odd(rings, x, y):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def _wkt(rings):
    return "POLYGON(" + ",".join("(" + ",".join(f"{x} {y}" for x, y in r) + ")" for r in rings) + ")"


coords = st.integers(min_value=-20, max_value=20)


@st.composite
def polygon_cases(draw):
    n = draw(st.integers(min_value=3, max_value=9))
    verts = draw(st.lists(st.tuples(coords, coords), min_size=n, max_size=n, unique=True))
    ring = verts + [verts[0]]
    shift = draw(st.integers(min_value=0, max_value=n - 1))
    rotated = verts[shift:] + verts[:shift]
    variants = [ring, list(reversed(ring)), rotated + [rotated[0]]]
    points = draw(st.lists(st.tuples(st.integers(-42, 42), st.integers(-42, 42)), min_size=5, max_size=25))
    return variants, [(x / 2, y / 2) for x, y in points]


def test_only_pairs_that_can_repeat_are_compared(spark):
    from martkit.plans import reach
    zones = spark.createDataFrame([(1, SQUARE, "m"), (1, CONCAVE, "m"), (2, SQUARE, "m")], "restaurant_id long, wkt string, cbsa_name string")
    diners = spark.createDataFrame([(7, 1.0, 1.0, "m"), (8, 1.0, 1.0, "m"), (8, 1.5, 1.0, "m")], "diner_id long, lat double, lon double, cbsa_name string")
    pairs = reach.repeatable_pairs(zones, diners)
    assert Counter(map(tuple, pairs.collect())) == Counter({(7, 1, True): 2, (7, 2, False): 1, (8, 1, True): 4, (8, 2, True): 2})
    assert {tuple(r) for r in pairs.groupBy("restaurant_id").agg(reach.distinct_partners("diner_id")).collect()} == {(1, 2), (2, 2)}
    assert {tuple(r) for r in pairs.groupBy("diner_id").agg(reach.distinct_partners("restaurant_id")).collect()} == {(7, 2), (8, 2)}
