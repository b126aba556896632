"""Groups of neighbouring counties whose overdose death rates are jointly high or low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.geometry import to_wgs84, with_centroid
from rxatlas.operators.materialize import materialize
from rxatlas.operators.totals import with_grand_totals
from rxatlas.plans.deaths import overdose_metrics
from rxatlas.tables import Tables


def overdose_hot_spots(t: Tables, k: int = 5, state: str = "TN") -> DataFrame:
    """Getis-Ord Gi* score of each county's four-year death rate, over itself and its ``k`` nearest counties.

    Distances are great-circle ones between centroids, and equal ones go to the lower code. ``z`` is NULL where all
    rates are equal or a group holds every county. Each county of the state is compared with each other
    one; their number is bounded by geography.
    """
    rates = overdose_metrics(t, state).select("fipscounty", "county", F.col("od_per10000_4yr").alias("rate")).distinct()
    shapes = t.county_shapes.select(F.col("geoid").try_cast("bigint").alias("fipscounty"), to_wgs84("geometry", "srid").alias("geometry"))
    placed = with_centroid(materialize(rates.join(shapes, "fipscounty")))  # or every vertex would be converted anew for each sum
    counties = materialize(
        placed.where("cx IS NOT NULL AND cy IS NOT NULL").select("fipscounty", "county", "rate", F.radians("cx").alias("lon"), F.radians("cy").alias("lat"))
    )
    other = counties.select(*[F.col(c).alias(f"other_{c}") for c in ("fipscounty", "rate", "lon", "lat")])
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    apart = F.asin(F.sqrt(F.least(F.lit(1.0), half("lat", "other_lat") + F.cos("lat") * F.cos("other_lat") * half("lon", "other_lon"))))
    itself = F.col("fipscounty") == F.col("other_fipscounty")
    nearest = Window.partitionBy("fipscounty").orderBy(F.when(itself, -1.0).otherwise(apart), "other_fipscounty")
    groups = (
        counties.crossJoin(F.broadcast(other))
        .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
        .groupBy("fipscounty", "county", "rate").agg(F.count("*").alias("m"), F.avg("other_rate").alias("group_mean"))
    )
    whole = with_grand_totals(
        groups, F.count("*").alias("n"), F.avg("rate").alias("mean"), F.stddev_pop("rate").alias("sd"), (F.max("rate") - F.min("rate") > F.max("rate") * 1e-12).alias("varies")
    )
    spread = F.col("sd") * F.sqrt(F.col("m") * (F.col("n") - F.col("m")) / F.nullif(F.col("n") - 1, F.lit(0)))
    z = F.when(F.col("varies") & (F.col("m") < F.col("n")), F.try_divide((F.col("group_mean") - F.col("mean")) * F.col("m"), spread))
    return whole.select("fipscounty", "county", "rate", "m", "group_mean", z.alias("z"))
