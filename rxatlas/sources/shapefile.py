"""Reading polygon shapefiles into a table, in parallel across files.

A shapefile is a set of sibling files sharing a stem: ``.shp`` (geometry), ``.dbf`` (attributes)
and ``.prj`` (coordinate system). Spark's ``binaryFile`` source lists and reads them on the
executors; rows are grouped by stem so each shapefile's parts meet in one task, which decodes it
with NumPy and emits one row per record. Different shapefiles decode in parallel.

Only polygon records (shape type 5) and null shapes are handled. Rings are grouped into parts
by winding, as the format defines: a clockwise ring is a part's outline, a counter-clockwise ring
a hole of the part that contains it, wherever in the record it stands.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOUNDARY_SCHEMA = (
    "source STRING, record INT, attributes MAP<STRING, STRING>, "
    "geometry ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>, srid INT, crs_wkt STRING"
)
POLYGON = 5


def _ring_area(xy: np.ndarray) -> float:
    x, y = xy[:, 0], xy[:, 1]
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def _contains(ring: np.ndarray, point: np.ndarray) -> bool:
    (x0, y0), (x1, y1), (px, py) = ring[:-1].T, ring[1:].T, point
    crossing = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        right = px < (x1 - x0) * (py - y0) / (y1 - y0) + x0
    return bool((crossing & right).sum() % 2)


def _parts(rings: list[np.ndarray]) -> list:
    """Outlines, each followed by its holes; a hole within several outlines belongs to the smallest."""
    outlines = [r for r in rings if _ring_area(r) <= 0] or rings[:1]
    parts = [[r.tolist()] for r in outlines]
    for ring in rings:
        if any(ring is o for o in outlines):
            continue
        share = [(np.mean([_contains(o, p) for p in ring[:-1]]) < 0.5, abs(_ring_area(o)), i) for i, o in enumerate(outlines)]
        parts[min(share)[2]].append(ring.tolist())
    return parts


def decode_shp(data: bytes) -> list:
    """Geometries of a ``.shp`` file, one per record (None for a null shape)."""
    if len(data) < 100 or struct.unpack(">i", data[0:4])[0] != 9994:
        raise ValueError("not a shapefile")
    out, pos = [], 100
    while pos + 8 <= len(data):
        length = struct.unpack(">i", data[pos + 4:pos + 8])[0] * 2
        body = data[pos + 8:pos + 8 + length]
        pos += 8 + length
        shape_type = struct.unpack("<i", body[0:4])[0]
        if shape_type == 0:
            out.append(None)
            continue
        if shape_type != POLYGON:
            raise ValueError(f"unsupported shape type {shape_type}")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        starts = np.frombuffer(body, "<i4", n_parts, 44)
        points = np.frombuffer(body, "<f8", 2 * n_points, 44 + 4 * n_parts).reshape(-1, 2)
        bounds = list(starts) + [n_points]
        out.append(_parts([points[a:b] for a, b in zip(bounds[:-1], bounds[1:])]))
    return out


def decode_dbf(data: bytes) -> list[dict | None]:
    """Records of a ``.dbf`` file as text values (outer blanks removed); None for a deleted record."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, data[pos + 16]))
        pos += 32
    rows = []
    for i in range(n_records):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            rows.append(None)
            continue
        values, off = {}, 1
        for name, width in fields:
            raw = rec[off:off + width]
            off += width
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            text = text.strip()
            values[name] = text or None
        rows.append(values)
    return rows


def srid_from_wkt(wkt: str | None) -> int | None:
    """EPSG code of the coordinate systems the map jobs convert: Web Mercator or plain WGS 84."""
    if not wkt:
        return None
    w = wkt.upper()
    if "MERCATOR_AUXILIARY_SPHERE" in w or "WEB_MERCATOR" in w or "POPULAR VISUALISATION" in w:
        return 3857
    if w.startswith("GEOGCS") and "WGS" in w and "84" in w:
        return 4326
    return None


def _decode_group(files: pd.DataFrame) -> pd.DataFrame:
    by_ext = {ext: bytes(content) for ext, content in zip(files["ext"], files["content"])}
    stem = files["stem"].iloc[0]
    if "shp" not in by_ext:
        return pd.DataFrame(columns=["source", "record", "attributes", "geometry", "srid", "crs_wkt"])
    geoms = decode_shp(by_ext["shp"])
    attrs = decode_dbf(by_ext["dbf"]) if "dbf" in by_ext else [{} for _ in geoms]
    if len(attrs) != len(geoms):
        raise ValueError(f"{stem}: {len(geoms)} shapes but {len(attrs)} attribute records")
    present = [i for i, a in enumerate(attrs) if a is not None]  # a deleted record takes its shape along
    geoms, attrs = [geoms[i] for i in present], [attrs[i] for i in present]
    wkt = by_ext["prj"].decode("utf-8", "replace").strip() if "prj" in by_ext else None
    return pd.DataFrame({
        "source": stem,
        "record": range(len(geoms)),
        "attributes": attrs,
        "geometry": geoms,
        "srid": srid_from_wkt(wkt),
        "crs_wkt": wkt,
    })


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """All polygon shapefiles under ``path`` (searched recursively) as (source, record, attributes,
    geometry, srid, crs_wkt) rows; ``attributes`` maps each attribute name to its text value."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{shp,dbf,prj,SHP,DBF,PRJ}")
        .load(path)
        .select(
            F.regexp_extract("path", r"^(.*)\.[^./]+$", 1).alias("stem"),
            F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("ext"),
            "content",
        )
    )
    return files.groupBy("stem").applyInPandas(_decode_group, BOUNDARY_SCHEMA)


def as_county_shapes(boundaries: DataFrame) -> DataFrame:
    """County boundaries in the layout of the ``county_shapes`` table, from the usual attribute names."""
    a = F.col("attributes")

    def text(name: str):
        return a[name]

    def whole(name: str):
        return a[name].try_cast("bigint")

    return boundaries.select(
        text("GEOID").alias("geoid"),
        text("STATEFP").alias("statefp"),
        text("COUNTYFP").alias("countyfp"),
        text("NAME").alias("name"),
        text("NAMELSAD").alias("namelsad"),
        text("NAME_UPPER").alias("name_upper"),
        whole("POP_2019").alias("pop_2019"),
        whole("ALAND").alias("aland"),
        whole("AWATER").alias("awater"),
        "geometry",
        "srid",
    )
