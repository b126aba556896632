"""Geometry expressions against closed forms and a NumPy brute force over the stored boundaries."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from rxatlas.functions.geometry import EARTH_RADIUS, signed_area, with_centroid
from rxatlas.plans import maps
from rxatlas.tables import Tables

SCHEMA = "geoid string, geometry array<array<array<array<double>>>>, srid int"


def _shoelace(geometry):
    """Brute-force centroid: outer rings add, later rings subtract, any winding."""
    area = mx = my = 0.0
    for part in geometry:
        for k, ring in enumerate(part):
            xy = np.asarray(ring, dtype=float)
            x, y = xy[:-1, 0], xy[:-1, 1]
            x1, y1 = xy[1:, 0], xy[1:, 1]
            cross = x * y1 - x1 * y
            a = cross.sum() / 2
            if a == 0:
                continue
            cx = ((x + x1) * cross).sum() / (6 * a)
            cy = ((y + y1) * cross).sum() / (6 * a)
            role = 1.0 if k == 0 else -1.0
            area += role * abs(a)
            mx += role * abs(a) * cx
            my += role * abs(a) * cy
    if area == 0:
        return None, None, None
    return mx / area, my / area, area


def test_triangle_and_square_with_hole(spark):
    rows = [
        ("tri", [[[[0.0, 0.0], [4.0, 0.0], [0.0, 3.0], [0.0, 0.0]]]], 3857),
        # outer square clockwise, hole counter-clockwise
        ("sq", [[[[0.0, 0.0], [0.0, 4.0], [4.0, 4.0], [4.0, 0.0], [0.0, 0.0]],
                 [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]], 3857),
        ("flat", [[[[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [0.0, 0.0]]]], 3857),
        ("none", None, 3857),
    ]
    got = {r.geoid: r for r in maps.county_centroids(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["tri"].cx == pytest.approx(4 / 3) and got["tri"].cy == pytest.approx(1.0)
    assert got["tri"].area == pytest.approx(6.0)
    assert got["sq"].cx == pytest.approx(61 / 30) and got["sq"].cy == pytest.approx(61 / 30)
    assert got["sq"].area == pytest.approx(15.0)
    assert got["flat"].cx is None and got["flat"].area is None
    assert got["none"].cx is None


def test_centroids_match_brute_force(spark, data_dir):
    shapes = Tables(spark, str(data_dir / "sf0.01")).county_shapes
    got = {r.geoid: r for r in maps.county_centroids(shapes).collect()}
    for row in shapes.select("geoid", "geometry").collect():
        cx, cy, area = _shoelace(row.geometry) if row.geometry is not None else (None, None, None)
        g = got[row.geoid]
        if cx is None:
            assert g.cx is None
            continue
        assert g.cx == pytest.approx(cx, rel=1e-9, abs=1e-3)
        assert g.cy == pytest.approx(cy, rel=1e-9, abs=1e-3)
        assert g.area == pytest.approx(area, rel=1e-9)


def test_reprojection_matches_formula(spark, data_dir):
    shapes = Tables(spark, str(data_dir / "sf0.01")).county_shapes
    got = {r.geoid: r for r in maps.reproject_wgs84(shapes).collect()}
    for row in shapes.select("geoid", "geometry").collect():
        g = got[row.geoid]
        assert g.srid == 4326
        if row.geometry is None:
            assert g.geometry is None
            continue
        for part_in, part_out in zip(row.geometry, g.geometry):
            for ring_in, ring_out in zip(part_in, part_out):
                xy = np.asarray(ring_in)
                lon = np.degrees(xy[:, 0] / EARTH_RADIUS)
                lat = np.degrees(2 * np.arctan(np.exp(xy[:, 1] / EARTH_RADIUS)) - math.pi / 2)
                np.testing.assert_allclose(np.asarray(ring_out), np.column_stack([lon, lat]), rtol=0, atol=1e-9)


def test_map_center_is_latitude_first(spark, data_dir):
    shapes = Tables(spark, str(data_dir / "sf0.01")).county_shapes
    center = maps.map_center(shapes, "47001").collect()
    assert len(center) == 1
    lat, lon = center[0]
    assert 30 < lat < 40 and -95 < lon < -75
    assert maps.map_center(shapes, "00000").count() == 0


def test_geojson_rings_follow_the_right_hand_rule(spark):
    rows = [("a", [[[[0.0, 0.0], [0.0, 4.0], [4.0, 4.0], [4.0, 0.0], [0.0, 0.0]],
                    [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]], 4326)]
    df = spark.createDataFrame(rows, SCHEMA)
    from rxatlas.functions.geometry import orient_for_geojson
    from pyspark.sql import functions as F

    fixed = df.select(orient_for_geojson("geometry").alias("g")).first().g
    areas = spark.createDataFrame([(r,) for r in fixed[0]], "r array<array<double>>").select(
        signed_area("r").alias("a")).collect()
    assert areas[0].a > 0 and areas[1].a < 0
    parsed = json.loads(df.select(F.to_json(F.struct(F.col("geometry").alias("coordinates")))).first()[0])
    assert len(parsed["coordinates"][0]) == 2


def test_centroid_keeps_other_columns(spark):
    df = spark.createDataFrame([("t", [[[[0.0, 0.0], [4.0, 0.0], [0.0, 3.0], [0.0, 0.0]]]], 1)], SCHEMA)
    assert with_centroid(df, prefix="c_").columns == ["geoid", "geometry", "srid", "c_cx", "c_cy", "c_area"]
