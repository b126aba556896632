"""The county overdose map of one statistic and year as a web page, and the layer behind it."""

from __future__ import annotations

from html import escape

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxatlas.functions.colors import BLUES_6, choropleth_fill
from rxatlas.plans.maps import METRIC_LABELS, TOOLTIP, metric_slices, overdose_geo_panel
from rxatlas.tables import Tables

YEARS = (2015, 2016, 2017, 2018)
LAYER = ["fipscounty", "county", "value", "fill", "opacity", "caption", "low", "high", "geometry"]


def map_layer(t: Tables, statistic: str = "Total Overdose Deaths", year: int = 2015) -> DataFrame:
    """One row per county reported in ``year``: its value, colour and boundary, and the ends of the legend.

    ``tooltip`` holds the labelled fields, one per line. An unknown statistic or year raises ``ValueError``.
    """
    metric = {label: name for name, label in METRIC_LABELS.items()}.get(statistic)
    if metric is None or year not in YEARS:
        raise ValueError(f"no map of {statistic!r} in {year!r}")
    panel = overdose_geo_panel(t).where(F.col("year") == year)
    captions = metric_slices(panel).where(F.col("metric") == metric).select("fipscounty", "value", "caption")
    fields = [F.concat(F.lit(label.rstrip(":") + ": "), F.coalesce(F.col(c).cast("string"), F.lit("-"))) for c, label in TOOLTIP]
    whole = Window.partitionBy("caption")  # one map: a row per county
    layer = panel.select("fipscounty", "county", "geometry", F.concat_ws("\n", *fields).alias("tooltip")).join(captions, "fipscounty")
    layer = layer.withColumns({"low": F.min("value").over(whole), "high": F.max("value").over(whole)})
    fill, opacity = choropleth_fill("value", "low", "high")
    return layer.withColumns({"fill": fill, "opacity": opacity}).select(*LAYER, "tooltip")


def county_shapes_svg(layer: DataFrame) -> DataFrame:
    """``svg``, the path of each county that has geometry with its colour and tooltip, and the bounds of its vertices."""
    rings = F.flatten("geometry")
    point = lambda p: F.concat(F.round(p[0], 5).cast("string"), F.lit(" "), F.round(-p[1], 5).cast("string"))
    path = F.array_join(F.transform(rings, lambda ring: F.concat(F.lit("M"), F.array_join(F.transform(ring, point), "L"), F.lit("Z"))), "")
    text = F.col("tooltip")
    for mark, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(mark), F.lit(name))
    svg = F.concat(
        F.lit('<path fill="'), F.coalesce("fill", F.lit("none")), F.lit('" fill-opacity="'), F.coalesce(F.col("opacity").cast("string"), F.lit("0")),
        F.lit('" d="'), path, F.lit('"><title>'), text, F.lit("</title></path>"),
    )
    points = F.flatten(rings)
    along = {"x": F.transform(points, lambda p: p[0]), "y": F.transform(points, lambda p: p[1])}
    ends = {f"{side}_{axis}": end(v) for axis, v in along.items() for side, end in (("least", F.array_min), ("most", F.array_max))}
    return layer.where("geometry IS NOT NULL").select("fipscounty", svg.alias("svg"), *[c.alias(n) for n, c in ends.items()])


def write_map_page(spark: SparkSession, layer: DataFrame, path: str) -> None:
    """Write the layer to ``path`` as one HTML file. The page holds one shape per county, so the driver puts it together."""
    shapes = county_shapes_svg(layer).orderBy("fipscounty").collect()
    legend = layer.select("caption", "low", "high").first()
    caption, low, high = legend or ("No county reported", None, None)
    x, y = (min((r[f"least_{a}"] for r in shapes), default=0) for a in "xy")
    right, top = (max((r[f"most_{a}"] for r in shapes), default=1) for a in "xy")
    ends = ["-" if v is None else f"{v:g}" for v in (low, high)]
    page = f"""<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"><title>{escape(caption)}</title>
<style>body {{ font-family: sans-serif }} path {{ stroke: #555; stroke-width: 0.005 }}
.ramp {{ width: 20em; height: 1em; background: linear-gradient(to right, {", ".join(BLUES_6)}) }}
.ends {{ width: 20em; display: flex; justify-content: space-between }}</style></head>
<body><h1>{escape(caption)}</h1>
<div class="ramp"></div><div class="ends"><span>{ends[0]}</span><span>{ends[1]}</span></div>
<svg viewBox="{x} {-top} {right - x} {top - y}" width="100%">
{chr(10).join(r.svg for r in shapes)}
</svg></body></html>
"""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(page.encode("utf-8")))
    finally:
        out.close()
