"""What lies behind a county's opioid claims: who changed them between two years, what its specialties explain, and a profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.rates import rate_per
from rxatlas.plans.crosswalk import zip_to_county
from rxatlas.plans.deaths import county_urban_rural, overdose_reports_current
from rxatlas.plans.deliveries import drug_names, name_key
from rxatlas.plans.prescribing import opioid_catalogue, opioid_claims_by_prescriber, prescriber_counties, with_rate_ratio
from rxatlas.tables import Tables


def county_change_drivers(t: Tables, from_year: int = 2015, to_year: int = 2018, state: str = "TN") -> DataFrame:
    """Each county's change in opioid claims, split into prescribers who started, stopped and carried on.

    A prescriber counts in full in every county that its ZIP is tied between. Claims are summed per prescriber before
    they meet the prescriber table.
    """
    if from_year == to_year:
        raise ValueError("the two years must differ")
    opioids = drug_names(t).where("is_opioid").select("name_key")
    before, after = F.col("year") == from_year, F.col("year") == to_year
    claims = lambda when: F.coalesce(F.sum(F.when(when, F.col("total_claim_count"))), F.lit(0))
    per_npi = (
        t.prescription_yearly.where(before | after)
        .select("year", "npi", "total_claim_count", name_key("drug_name").alias("name_key"))
        .join(opioids, "name_key")
        .groupBy("npi")
        .agg(claims(before).alias("was"), claims(after).alias("now"), F.bool_or(before).alias("_before"), F.bool_or(after).alias("_after"))
    )
    kinds = {"started": ~F.col("_before"), "stopped": ~F.col("_after"), "continued": F.col("_before") & F.col("_after")}
    change = F.col("now") - F.col("was")
    summed = per_npi.join(prescriber_counties(t, zip_to_county(t, state)), "npi").groupBy("fipscounty").agg(
        F.sum("was").alias("claims_from"), F.sum("now").alias("claims_to"),
        *[F.count_if(kind).alias(f"n_{name}") for name, kind in kinds.items()],
        *[F.sum(F.when(kind, change).otherwise(0)).alias(f"change_{name}") for name, kind in kinds.items()],
    )
    return t.fips_county.select("fipscounty", "county").join(summed, "fipscounty")


def specialty_adjusted_prescribing(t: Tables, state: str = "TN") -> DataFrame:
    """Opioid claims of each county beside those that its mix of specialties leads to expect.

    A specialty is expected to have the share of opioids that it has over all counties of the state. The window
    runs over one row per county and specialty.
    """
    opioids = opioid_catalogue(t, drugs="unique").withColumnRenamed("mult", "_opioid")
    per_npi = (
        t.prescription.select("npi", "drug_name", "total_claim_count")
        .join(opioids, "drug_name", "left")
        .groupBy("npi")
        .agg(F.sum("total_claim_count").alias("claims"),
             F.sum(F.when(F.col("_opioid").isNotNull(), F.col("total_claim_count")).otherwise(0)).alias("opioid"))
    )
    placed = t.prescriber.select("npi", F.col("nppes_provider_zip5").alias("zip"), F.col("specialty_description").alias("specialty")).join(
        F.broadcast(zip_to_county(t, state).select("zip", "fipscounty", "county")), "zip"  # bounded by geography
    )
    cells = per_npi.join(placed, "npi").groupBy("fipscounty", "county", "specialty").agg(
        F.sum("claims").alias("claims"), F.sum("opioid").alias("opioid")
    )
    everywhere = Window.partitionBy("specialty")
    share = F.try_divide(F.sum("opioid").over(everywhere).cast("double"), F.sum("claims").over(everywhere).cast("double"))
    return (
        cells.withColumn("expected", F.coalesce(F.col("claims") * share, F.lit(0.0)))
        .groupBy("fipscounty", "county")
        .agg(F.sum("claims").alias("all_claims"), F.sum("opioid").alias("opioid_claims"), F.sum("expected").alias("expected_claims"))
        .withColumn("ratio", F.try_divide(F.col("opioid_claims").cast("double"), F.col("expected_claims")))
    )


def county_profile(t: Tables, state: str = "TN", years: tuple[int, ...] = (2015, 2016, 2017, 2018)) -> DataFrame:
    """One row per county of ``state``: its prescribing level, main opioid, top prescriber and overdose deaths over time.

    The claims are read once, and summed by prescriber and by generic name in the same pass. Counties without
    opioid claims or without a population have no prescribing figures.
    """
    claims = opioid_claims_by_prescriber(t, ("generic_name",)).join(prescriber_counties(t, zip_to_county(t, state)), "npi")
    sums = claims.groupingSets([["fipscounty", "npi"], ["fipscounty", "generic_name"]], "fipscounty", "npi", "generic_name").agg(
        F.sum("claims").alias("n"), F.grouping("npi").alias("by_generic")
    )
    most = lambda kind, name: F.min(F.when(F.col("by_generic") == kind, F.struct((-F.col("n")).alias("n"), name)))[name]
    tops = sums.groupBy("fipscounty").agg(
        F.sum(F.when(F.col("by_generic") == 0, F.col("n"))).alias("tot_opioid_scripts"),
        most(1, "generic_name").alias("top_generic"), most(0, "npi").alias("top_npi"),
    )
    people = t.population.select("fipscounty", "population")
    rates = with_rate_ratio(tops.join(people, "fipscounty")).select(
        "fipscounty", F.col("tot_opioid_scripts").alias("opioid_claims"),
        rate_per("tot_opioid_scripts", "population", 10000, 6).alias("scripts_per_10k"), "rate_ratio", "top_generic", "top_npi",
    )
    deaths = overdose_reports_current(t).groupBy("fipscounty").agg(
        *[F.max(F.when(F.col("year") == y, F.col("overdose_deaths"))).alias(f"deaths_{y}") for y in years]
    )
    return (
        county_urban_rural(t, state).drop("cbsa_count")
        .join(people, "fipscounty", "left").join(rates, "fipscounty", "left").join(deaths, "fipscounty", "left")
        .withColumn("deaths_change", F.col(f"deaths_{years[-1]}") - F.col(f"deaths_{years[0]}"))
        .withColumn("od_rate_per_10k_2017", rate_per("deaths_2017", "population", 10000, 6))
    )
