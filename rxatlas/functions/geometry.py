"""Polygon geometry on nested arrays, as column expressions.

A geometry is ``array<array<array<array<double>>>>``: parts, rings, vertices, ``[x, y]``. The first
ring of a part is its outer boundary and later rings are holes; rings are closed (the last vertex
repeats the first). Everything is expressed with Spark's higher-order functions (``transform``,
``aggregate``), so it runs in the JVM on each row with no Python and no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS 84 semi-major axis in metres: the sphere radius of Web Mercator (EPSG:3857).
EARTH_RADIUS = 6378137.0
WEB_MERCATOR_SRIDS = (3857, 900913, 102100)
WGS84 = 4326


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_vertices(geometry, fn) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, keeping parts, rings and vertex order."""
    return F.transform(
        _col(geometry), lambda part: F.transform(part, lambda ring: F.transform(ring, fn))
    )


def inverse_web_mercator(geometry) -> Column:
    """Web Mercator metres to longitude and latitude in degrees (inverse spherical Mercator)."""
    r = F.lit(EARTH_RADIUS)

    def vertex(v: Column) -> Column:
        lon = F.degrees(v[0] / r)
        lat = F.degrees(F.lit(2.0) * F.atan(F.exp(v[1] / r)) - F.lit(math.pi / 2))
        return F.array(lon, lat)

    return map_vertices(geometry, vertex)


def to_wgs84(geometry, srid) -> Column:
    """Geometry in degrees: converted from Web Mercator, kept if already WGS 84, an error otherwise."""
    s = _col(srid)
    return (
        F.when(s == WGS84, _col(geometry))
        .when(s.isin(*WEB_MERCATOR_SRIDS), inverse_web_mercator(geometry))
        .when(_col(geometry).isNull(), F.lit(None))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "), s.cast("string"))))
    )


def _edge_terms(ring: Column, ox: Column, oy: Column) -> Column:
    """Per edge of a closed ring, relative to (ox, oy): the cross product and the coordinate sums."""
    n = F.size(ring)

    def edge(p: Column, q: Column) -> Column:
        x0, y0, x1, y1 = p[0] - ox, p[1] - oy, q[0] - ox, q[1] - oy
        return F.struct((x0 * y1 - x1 * y0).alias("c"), (x0 + x1).alias("sx"), (y0 + y1).alias("sy"))

    return F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), edge)


def _sum(arr: Column, term) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + term(e))


def ring_moments(geometry) -> Column:
    """Shoelace moments of every ring, flattened over parts: array of struct(role, a, mx, my).

    ``a`` is twice the signed area and ``mx``, ``my`` six times the signed first moments, all
    relative to the geometry's first vertex (which keeps the products small for projected
    coordinates in the millions). ``role`` is +1 for a part's first ring and -1 for its holes.
    """
    g = _col(geometry)
    first = F.get(F.get(F.get(g, 0), 0), 0)
    ox, oy = first[0], first[1]

    def ring_stats(ring: Column, k: Column) -> Column:
        edges = _edge_terms(ring, ox, oy)
        return F.struct(
            F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("role"),
            _sum(edges, lambda e: e["c"]).alias("a"),
            _sum(edges, lambda e: e["sx"] * e["c"]).alias("mx"),
            _sum(edges, lambda e: e["sy"] * e["c"]).alias("my"),
        )

    return F.flatten(F.transform(g, lambda part: F.transform(part, ring_stats)))


def with_centroid(df: DataFrame, geometry: str = "geometry", prefix: str = "") -> DataFrame:
    """Add the area-weighted planar centroid and area of ``geometry``: ``cx``, ``cy``, ``area``.

    The region of each part is its first ring minus its later rings, whatever their winding.
    All three are NULL for a NULL geometry or a zero area. Each step is its own projection so
    that no nested expression is evaluated more than once per row.
    """
    g = F.col(geometry)
    first = F.get(F.get(F.get(g, 0), 0), 0)
    step1 = df.withColumns({"_rings": ring_moments(g), "_ox": first[0], "_oy": first[1]})
    signed = F.signum
    step2 = step1.withColumns({
        "_area": _sum(F.col("_rings"), lambda r: r["role"] * F.abs(r["a"]) / 2),
        "_mx": _sum(F.col("_rings"), lambda r: r["role"] * signed(r["a"]) * r["mx"] / 6),
        "_my": _sum(F.col("_rings"), lambda r: r["role"] * signed(r["a"]) * r["my"] / 6),
    })
    ok = F.col("_area") != 0
    return step2.withColumns({
        f"{prefix}cx": F.when(ok, F.col("_mx") / F.col("_area") + F.col("_ox")),
        f"{prefix}cy": F.when(ok, F.col("_my") / F.col("_area") + F.col("_oy")),
        f"{prefix}area": F.when(ok, F.col("_area")),
    }).drop("_rings", "_ox", "_oy", "_area", "_mx", "_my")


def signed_area(ring) -> Column:
    """Signed area of a closed ring (positive when counter-clockwise)."""
    r = _col(ring)
    first = F.get(r, 0)
    return _sum(_edge_terms(r, first[0], first[1]), lambda e: e["c"]) / 2


def orient_for_geojson(geometry) -> Column:
    """Rings wound as GeoJSON asks: outer rings counter-clockwise, holes clockwise."""
    def ring_fix(ring: Column, k: Column) -> Column:
        a = signed_area(ring)
        wrong = F.when(k == 0, a < 0).otherwise(a > 0)
        return F.when(wrong, F.reverse(ring)).otherwise(ring)

    return F.transform(_col(geometry), lambda part: F.transform(part, ring_fix))
