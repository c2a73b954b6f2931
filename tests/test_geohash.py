from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoenrich.functions.geohash import cell_text, cell_xy, geohash, is_cell

from . import bruteforce as B

VECTORS = [
    (48.8702, 2.3021, "u09wh"),
    (0.0, 0.0, "s0000"),
    (-1e-20, -1e-20, "7zzzz"),
    (90.0, 180.0, "zzzzz"),
    (-90.0, -180.0, "00000"),
    (22.4791, -105.5412, "9euzy"),
    (27.4791, -105.5412, "9suuq"),
    (32.4791, -105.5412, "9tuby"),
]


def spark_geohash(spark, points, precision=5):
    df = spark.createDataFrame(points, "lat double, lng double")
    return [r[0] for r in df.select(geohash(F.col("lat"), F.col("lng"), precision)).collect()]


def test_known_vectors(spark):
    got = spark_geohash(spark, [(lat, lng) for lat, lng, _ in VECTORS])
    assert got == [g for _, _, g in VECTORS]


def test_bisection_agrees_with_vectors():
    for lat, lng, g in VECTORS:
        assert B.geohash(lat, lng) == g


def edge_points():
    """Points on every 5-character cell edge along a few lines, and one ulp either side."""
    pts = []
    for k in range(0, 8193, 37):
        lng = -180 + k * 360 / 8192
        for v in (lng, math.nextafter(lng, -math.inf), math.nextafter(lng, math.inf)):
            if -180 <= v <= 180:
                pts.append((12.5, v))
    for k in range(0, 4097, 19):
        lat = -90 + k * 180 / 4096
        for v in (lat, math.nextafter(lat, -math.inf), math.nextafter(lat, math.inf)):
            if -90 <= v <= 90:
                pts.append((v, -33.3))
    return pts


def test_cell_edges_match_bisection(spark):
    pts = edge_points()
    assert spark_geohash(spark, pts) == [B.geohash(lat, lng) for lat, lng in pts]


@pytest.mark.parametrize("precision", [1, 3, 4, 6, 7])
def test_other_precisions(spark, precision):
    pts = [(lat, lng) for lat, lng, _ in VECTORS] + [(-45.1, 170.2), (61.0, -149.9)]
    assert spark_geohash(spark, pts, precision) == [B.geohash(lat, lng, precision) for lat, lng in pts]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False)), min_size=1, max_size=40
    )
)
def test_random_points_match_bisection(spark, pts):
    assert spark_geohash(spark, pts) == [B.geohash(lat, lng) for lat, lng in pts]


def test_prefix_names_enclosing_cell(spark):
    pts = [(48.8702, 2.3021), (-33.9, 151.2)]
    fine = spark_geohash(spark, pts, 5)
    coarse = spark_geohash(spark, pts, 3)
    assert [f[:3] for f in fine] == coarse


def test_cell_index_round_trip(spark):
    cells = ["u09wh", "s0000", "zzzzz", "00000", "7zzzz", "9euzy"]
    df = spark.createDataFrame([(c,) for c in cells], "g string")
    x, y = cell_xy(F.col("g"))
    back = df.select(cell_text(x, y).alias("g2"), is_cell(F.col("g")).alias("ok")).collect()
    assert [r.g2 for r in back] == cells
    assert all(r.ok for r in back)
    odd = spark.createDataFrame([("U09WH",), ("u09w",), ("u09wh1",), ("u09wa",)], "g string")
    assert [r[0] for r in odd.select(is_cell(F.col("g"))).collect()] == [False, False, False, False]
