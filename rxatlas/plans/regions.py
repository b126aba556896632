"""Rates by region, for the two Tennessee region schemes of the region lookup.

The lookup is keyed by county name only, and its names differ from the county table by case or
outer blanks; ``region_name_match`` (in ``quality``) pairs them. Counties with a population row
are then summed per region of each scheme: 'tdot' (numbered transport regions) and 'emw'
(East, Middle, West).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.functions.rates import rate_per
from rxatlas.plans.deaths import overdose_reports_current
from rxatlas.plans.prescribing import county_opioid_rate
from rxatlas.plans.quality import region_name_match
from rxatlas.tables import Tables


def region_rates(t: Tables, year: int = 2017, state: str = "TN") -> DataFrame:
    """Opioid claims, overdose deaths and pooled rates per 10,000 for each region of both schemes.

    Claims come from ``county_opioid_rate`` and deaths from the current ``year`` reports; a
    county without either counts 0. Every input here is county-sized.
    """
    matched = region_name_match(t, state).where(F.col("match") == "matched").select("county_name", "fipscounty")
    regions = t.county_region.select("county_name", "tdot_region", "emw_region")
    claims = county_opioid_rate(t, state, ordered=False).select("fipscounty", "tot_opioid_scripts")
    deaths = overdose_reports_current(t).where(F.col("year") == year).select("fipscounty", "overdose_deaths")
    counties = (
        matched.join(regions, "county_name")
        .join(t.population.select("fipscounty", "population"), "fipscounty")
        .join(claims, "fipscounty", "left")
        .join(deaths, "fipscounty", "left")
    )
    schemes = F.explode(
        F.array(
            F.struct(F.lit("tdot").alias("scheme"), F.col("tdot_region").cast("string").alias("region")),
            F.struct(F.lit("emw").alias("scheme"), F.col("emw_region").alias("region")),
        )
    )
    per_scheme = counties.select("fipscounty", "population", "tot_opioid_scripts", "overdose_deaths", schemes.alias("s"))
    return (
        per_scheme.groupBy(F.col("s.scheme").alias("scheme"), F.col("s.region").alias("region"))
        .agg(
            F.count("fipscounty").alias("counties"),
            F.sum("population").alias("population"),
            F.coalesce(F.sum("tot_opioid_scripts"), F.lit(0)).alias("opioid_claims"),
            F.coalesce(F.sum("overdose_deaths"), F.lit(0)).alias("deaths"),
        )
        .withColumn("scripts_per_10k", rate_per("opioid_claims", "population", 10000, 6))
        .withColumn("od_rate_per_10k", rate_per("deaths", "population", 10000, 6))
        .orderBy("scheme", "region")
    )
