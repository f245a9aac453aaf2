from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridepulse.functions.cells import GEOHASH_ALPHABET, geohash


def bisect_geohash(lat: float, lon: float, precision: int = 6) -> str:
    """Plain bisection, the textbook definition, to check the closed form against."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(5 * precision):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                bits.append(1)
                lon_lo = mid
            else:
                bits.append(0)
                lon_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
    out = []
    for d in range(precision):
        v = 0
        for b in bits[5 * d : 5 * d + 5]:
            v = v * 2 + b
        out.append(GEOHASH_ALPHABET[v])
    return "".join(out)


GOLDEN = [
    (57.64911, 10.40744, "u4pruy"),
    (40.758, -73.9855, "dr5ru7"),
    (40.6413, -73.7781, "dr5x1n"),
    (0.0, 0.0, "s00000"),
    (-1e-20, -1e-20, "7zzzzz"),
    (90.0, 180.0, "zzzzzz"),
    (-90.0, -180.0, "000000"),
    (None, 0.0, None),
    (float("nan"), 0.0, None),
    (91.0, 0.0, None),
    (0.0, -180.5, None),
    (40.0, None, None),
]


def _cells(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    return [r[0] for r in df.select(geohash("lat", "lon")).collect()]


def test_golden_cells(spark):
    got = _cells(spark, [(a, b) for a, b, _ in GOLDEN])
    assert got == [c for _, _, c in GOLDEN]


def test_bisection_reference_agrees_with_golden():
    for lat, lon, cell in GOLDEN:
        if cell is not None:
            assert bisect_geohash(lat, lon) == cell


def test_cell_edges_match_bisection(spark):
    # Points exactly on, just below and just above cell edges around the test city.
    w_lon, w_lat = 360.0 / (1 << 15), 180.0 / (1 << 15)
    points = []
    for k in range(-3, 4):
        base_lon = -80.0 + k * w_lon
        base_lat = 40.4 + k * w_lat
        edge_lon = math.floor((base_lon + 180) / w_lon) * w_lon - 180
        edge_lat = math.floor((base_lat + 90) / w_lat) * w_lat - 90
        for dl in (0.0, 1e-12, -1e-12):
            points.append((edge_lat + dl, edge_lon - dl))
    assert _cells(spark, points) == [bisect_geohash(a, b) for a, b in points]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.floats(min_value=-90, max_value=90, allow_nan=False),
            st.floats(min_value=-180, max_value=180, allow_nan=False),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_matches_bisection(spark, points):
    assert _cells(spark, points) == [bisect_geohash(a, b) for a, b in points]


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double").select(geohash("lat", "lon").alias("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert df.select(F.length("c")).first()[0] == 6
