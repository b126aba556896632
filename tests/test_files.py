"""File exports: GeoJSON features and the indexed CSV of the overdose metrics."""

from __future__ import annotations

import glob
import json

from rxatlas.plans import deaths, maps
from rxatlas.sources.files import read_indexed_csv, write_geojson_features, write_indexed_csv
from rxatlas.tables import Tables
from tests.compare import rows_of


def _ring_area(ring):
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:])) / 2


def test_geojson_features_parse(spark, data_dir, scratch_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    panel = maps.overdose_geo_panel(t)
    out = f"{scratch_dir}/geojson"
    write_geojson_features(maps.geojson_features(panel), out)
    folders = sorted(p.split("=")[-1] for p in glob.glob(f"{out}/year=*"))
    assert folders == sorted({str(r.year) for r in panel.select("year").distinct().collect()})
    lines = [json.loads(line) for f in glob.glob(f"{out}/year=*/part-*") for line in open(f)]
    assert len(lines) == panel.count()
    labels = [label for _, label in maps.TOOLTIP]
    for feature in lines:
        assert feature["type"] == "Feature"
        assert list(feature["properties"]) == labels
        geometry = feature["geometry"]
        if geometry is None:
            continue
        assert geometry["type"] == "MultiPolygon"
        for polygon in geometry["coordinates"]:
            assert _ring_area(polygon[0]) > 0
            assert all(_ring_area(hole) < 0 for hole in polygon[1:])
            for ring in polygon:
                assert ring[0] == ring[-1]
                assert all(-180 <= x <= 180 and -90 <= y <= 90 for x, y in ring)


def test_indexed_csv_round_trip(spark, data_dir, scratch_dir):
    t = Tables(spark, str(data_dir / "odd"))
    metrics = deaths.overdose_metrics(t)
    out = f"{scratch_dir}/csv"
    write_indexed_csv(metrics, out, ["fipscounty", "year"])
    header = open(sorted(glob.glob(f"{out}/part-*"))[0]).readline().strip()
    assert header.split(",")[0] in ('""', "")
    back = read_indexed_csv(spark, out, deaths.OVERDOSE_METRICS_SCHEMA)
    assert back.columns == ["row_id", *metrics.columns]
    assert sorted(r.row_id for r in back.select("row_id").collect()) == list(range(metrics.count()))
    assert rows_of(back.drop("row_id").toPandas(), digits=12) == rows_of(metrics.toPandas(), digits=12)
