"""Overdose maps: county boundaries with county-year metrics, map slices, colours and GeoJSON.

Everything is computed as tables on Spark; drawing is left to whatever map client reads them.
Boundaries are stored in Web Mercator metres and converted to degrees with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.colors import choropleth_fill
from rxatlas.functions.geometry import WGS84, orient_for_geojson, to_wgs84, with_centroid
from rxatlas.functions.rates import round_half_even
from rxatlas.plans.deaths import overdose_metrics
from rxatlas.tables import Tables

# The six mapped metrics and their display labels.
METRIC_LABELS = {
    "sum_od_1yr": "Total Overdose Deaths",
    "sum_od_4yr": "Total Overdose Deaths (2015-2018)",
    "od_per10000_1yr": "Overdose Deaths Per 10,000",
    "od_per10000_4yr": "Overdose Deaths Per 10,000 (2015-2018)",
    "perc_deaths_ofstate_1yr": "Percent of Statewide Overdose Deaths",
    "perc_deaths_ofstate_4yr": "Percent of Statewide Overdose Deaths (2015-2018)",
}
# Metrics of a single year: their captions name the year.
YEARLY_METRICS = ["sum_od_1yr", "od_per10000_1yr", "perc_deaths_ofstate_1yr"]
# The twelve tooltip fields of a county feature and their labels, in display order.
TOOLTIP = [
    ("county", "County:"),
    ("year", "Year:"),
    ("pop_census", "Population"),
    ("sum_od_1yr", "Total Overdose Deaths:"),
    ("od_per10000_1yr", "Overdose Deaths Per 10,000:"),
    ("sum_od_4yr", "Total Overdose Deaths (2015-2018):"),
    ("od_per10000_4yr", "Overdose Deaths Per 10,000 (2015-2018):"),
    ("perc_deaths_ofstate_1yr", "Percent of Statewide Overdose Deaths:"),
    ("sum_od_state_1yr", "Total Overdose Deaths in Tennessee:"),
    ("perc_deaths_ofstate_4yr", "Percent of Statewide Overdose Deaths (2015-2018):"),
    ("sum_od_state_4yr", "Total Overdose Deaths in Tennessee (2015-2018):"),
    ("avg_od_county_4yr", "Average Overdose Deaths (2015-2018):"),
]

PANEL_COLUMNS = [
    "fipscounty", "geoid", "name", "county", "year", "pop_census", "sum_od_1yr", "sum_od_4yr",
    "od_per10000_1yr", "od_per10000_4yr", "perc_deaths_ofstate_1yr", "perc_deaths_ofstate_4yr",
    "sum_od_state_1yr", "sum_od_state_4yr", "avg_od_county_4yr", "geometry", "srid",
]


def reproject_wgs84(shapes: DataFrame) -> DataFrame:
    """Every boundary converted to longitude/latitude degrees; NULL geometry stays NULL."""
    return shapes.select(
        "geoid", to_wgs84("geometry", "srid").alias("geometry"), F.lit(WGS84).alias("srid")
    )


def county_centroids(shapes: DataFrame) -> DataFrame:
    """Planar area-weighted centroid and area of every boundary, in its stored coordinates."""
    return with_centroid(shapes.select("geoid", "geometry")).select("geoid", "cx", "cy", "area")


def map_center(shapes: DataFrame, geoid: str = "47001") -> DataFrame:
    """Centre for the map: the centroid of one county after conversion to degrees, latitude first."""
    one = reproject_wgs84(shapes.where(F.col("geoid") == geoid))
    return with_centroid(one).select(F.col("cy").alias("lat"), F.col("cx").alias("lon"))


def overdose_geo_panel(t: Tables, metrics: DataFrame | None = None) -> DataFrame:
    """County-year overdose metrics with the county boundary in degrees.

    ``metrics`` defaults to ``overdose_metrics``; it can also be read from the CSV export. The
    state shares are turned into percentages, and the shares and rates are rounded to 4
    decimals half to even. Unused boundary attributes are dropped before the join (both sides
    are county-sized, so the join is broadcast).
    """
    m = overdose_metrics(t) if metrics is None else metrics
    shapes = t.county_shapes.select(
        "geoid", "name", F.col("geoid").try_cast("bigint").alias("_gid"),
        to_wgs84("geometry", "srid").alias("geometry"),
    )
    joined = m.join(shapes, m["fipscounty"] == shapes["_gid"])
    scaled = {
        "perc_deaths_ofstate_1yr": round_half_even(F.col("perc_deaths_ofstate_1yr") * 100, 4),
        "perc_deaths_ofstate_4yr": round_half_even(F.col("perc_deaths_ofstate_4yr") * 100, 4),
        "od_per10000_1yr": round_half_even("od_per10000_1yr", 4),
        "od_per10000_4yr": round_half_even("od_per10000_4yr", 4),
    }
    return joined.withColumns(scaled).withColumn("srid", F.lit(WGS84)).select(*PANEL_COLUMNS)


def metric_slices(panel: DataFrame) -> DataFrame:
    """One row per panel row and mapped metric: its value and the map caption."""
    long = panel.select(
        "year", "fipscounty", "county", *[F.col(m).cast("double").alias(m) for m in METRIC_LABELS]
    ).unpivot(["year", "fipscounty", "county"], list(METRIC_LABELS), "metric", "value")
    labels = F.create_map(*[x for m, label in METRIC_LABELS.items() for x in (F.lit(m), F.lit(label))])
    label = labels[F.col("metric")]
    caption = F.when(
        F.col("metric").isin(*YEARLY_METRICS), F.concat(label, F.lit(", "), F.col("year").cast("string"))
    ).otherwise(label)
    return long.select("metric", "year", "fipscounty", "county", "value", caption.alias("caption"))


def metric_ranges(slices: DataFrame) -> DataFrame:
    """Minimum and maximum of each metric in each year over non-NULL values (zeros count)."""
    return (
        slices.where(F.col("value").isNotNull())
        .groupBy("metric", "year")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )


def choropleth_style(slices: DataFrame) -> DataFrame:
    """Fill colour and opacity of every county on each metric-year map.

    The ramp runs from the slice minimum to its maximum, taken over a window per (metric, year):
    one window partition is one map, so it holds one row per county.
    """
    w = Window.partitionBy("metric", "year")
    ranged = slices.withColumns({"_lo": F.min("value").over(w), "_hi": F.max("value").over(w)})
    fill, opacity = choropleth_fill("value", "_lo", "_hi")
    return ranged.select("metric", "year", "fipscounty", "value", fill.alias("fill"), opacity.alias("opacity"))


def geojson_features(panel: DataFrame) -> DataFrame:
    """One GeoJSON Feature (text) per county and year, with the twelve labelled tooltip fields.

    Properties are keyed by the tooltip labels. Geometry is a MultiPolygon wound as GeoJSON
    asks; a county without geometry gets a ``null`` geometry.
    """
    props = F.struct(*[F.col(c).alias(label) for c, label in TOOLTIP])
    geometry = F.when(
        F.col("geometry").isNotNull(),
        F.struct(F.lit("MultiPolygon").alias("type"), orient_for_geojson("geometry").alias("coordinates")),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("geoid").alias("id"),
        geometry.alias("geometry"),
        props.alias("properties"),
    )
    return panel.select("year", "fipscounty", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
