"""Provider and specialty reports: who prescribes, where, and how much of it is opioids.

Claims are always summed per prescriber first (map-side partial aggregation, so one very large
prescriber does not overload a task), and only those per-prescriber sums meet the prescriber
table. Shares of a grand total use a one-row aggregate broadcast back instead of an unpartitioned
window, which would move every row into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.rates import percent_of, rate_per
from rxatlas.operators.joins import join_checked
from rxatlas.operators.materialize import materialize
from rxatlas.operators.totals import with_grand_totals, with_group_totals
from rxatlas.plans.crosswalk import zip_to_populated_county
from rxatlas.tables import Tables

PROVIDER_COLUMNS = [
    "npi", "provider_lname", "provider_fname", "nppes_credentials", "provider_city", "provider_state",
    "provider_zip5", "specialty_desc", "provider_county", "county_pop",
]


def drug_name_flags(t: Tables) -> DataFrame:
    """The catalogue reduced to one row per (drug_name, opioid flag) with the least generic name.

    A brand listed with both flags keeps two rows; a NULL flag is a value of its own.
    """
    return t.drug.groupBy("drug_name", "opioid_drug_flag").agg(F.min("generic_name").alias("generic"))


def _flag_weights(t: Tables) -> DataFrame:
    """Per brand name: rows of ``drug_name_flags`` in total, flagged 'Y' and flagged 'N'."""
    flags = drug_name_flags(t)
    flag = F.col("opioid_drug_flag")
    return flags.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("w_all"),
        F.count_if(flag == "Y").alias("w_op"),
        F.count_if(flag == "N").alias("w_nonop"),
    )


def prescriber_claim_split(t: Tables) -> DataFrame:
    """Total, opioid and non-opioid claims per prescriber, through ``drug_name_flags``.

    A brand with both flags counts twice in the total; NULL-flagged claims count only in the total.
    """
    per_npi = (
        t.prescription.select("npi", "drug_name", "total_claim_count")
        .join(_flag_weights(t), "drug_name")
        .groupBy("npi")
        .agg(
            F.sum(F.col("total_claim_count") * F.col("w_all")).alias("ttl_claims"),
            F.sum(F.col("total_claim_count") * F.col("w_op")).alias("opioid_ttl_claims"),
            F.sum(F.col("total_claim_count") * F.col("w_nonop")).alias("nonopioid_ttl_claims"),
        )
    )
    return per_npi.join(t.prescriber.select("npi", "specialty_description"), "npi").select(
        "npi", "specialty_description", "ttl_claims", "opioid_ttl_claims", "nonopioid_ttl_claims"
    )


def specialty_profile(t: Tables) -> DataFrame:
    """Each specialty's share of prescribers and of all, opioid and non-opioid claims.

    Built on ``prescriber_claim_split`` (so only prescribers with a matched prescription count).
    ``op_ratio`` is the specialty's opioid claims as a percentage of its own claims.
    """
    per_spec = prescriber_claim_split(t).groupBy("specialty_description").agg(
        F.count("npi").alias("specialty_count"),
        F.sum("ttl_claims").alias("specialty_claims"),
        F.sum("opioid_ttl_claims").alias("specialty_op_claims"),
        F.sum("nonopioid_ttl_claims").alias("specialty_nonop_claims"),
    )
    full = with_grand_totals(
        per_spec,
        F.sum("specialty_count").alias("all_count"),
        F.sum("specialty_claims").alias("all_claims"),
        F.sum("specialty_op_claims").alias("all_op_claims"),
        F.sum("specialty_nonop_claims").alias("all_nonop_claims"),
    )
    return full.select(
        "specialty_description",
        "specialty_count",
        "all_count",
        percent_of("specialty_count", "all_count").alias("pct_count"),
        "specialty_claims",
        "all_claims",
        percent_of("specialty_claims", "all_claims").alias("pct_claims"),
        "specialty_op_claims",
        "all_op_claims",
        percent_of("specialty_op_claims", "all_op_claims").alias("pct_op_claims"),
        percent_of("specialty_op_claims", "specialty_claims").alias("op_ratio"),
        "specialty_nonop_claims",
        "all_nonop_claims",
        percent_of("specialty_nonop_claims", "all_nonop_claims").alias("pct_nonop_claims"),
    ).orderBy(F.col("pct_op_claims").desc_nulls_first(), F.col("specialty_description").asc_nulls_last())


def specialty_claim_share(t: Tables) -> DataFrame:
    """Each specialty's share of the claims carrying each raw opioid flag.

    Every catalogue row of a brand counts. Groups are (specialty, raw flag); 'Opioids' labels
    flag 'Y' and 'Non-opioids' everything else (NULL too), so a specialty can have two
    'Non-opioids' rows. Ordered by raw flag, then share descending.
    """
    weights = t.drug.groupBy("drug_name", "opioid_drug_flag").agg(F.count(F.lit(1)).alias("w"))
    per_npi = (
        t.prescription.select("npi", "drug_name", "total_claim_count")
        .join(weights, "drug_name")
        .groupBy("npi", "opioid_drug_flag")
        .agg(F.sum(F.col("total_claim_count") * F.col("w")).alias("claims"))
    )
    spec = (
        per_npi.join(t.prescriber.select("npi", "specialty_description"), "npi")
        .groupBy("specialty_description", "opioid_drug_flag")
        .agg(F.sum("claims").alias("ttl_claims_spec"))
    )
    shares = with_group_totals(spec, ["opioid_drug_flag"], F.sum("ttl_claims_spec").alias("ttl_claims_ctgry"))
    return (
        shares.withColumn("pct_ctgry", percent_of("ttl_claims_spec", "ttl_claims_ctgry"))
        .orderBy(
            F.col("opioid_drug_flag").asc_nulls_last(),
            F.col("pct_ctgry").desc_nulls_first(),
            F.col("specialty_description").asc_nulls_last(),
        )
        .select(
            "specialty_description",
            F.when(F.col("opioid_drug_flag") == "Y", "Opioids").otherwise("Non-opioids").alias("drug_ctgry"),
            "ttl_claims_spec",
            "ttl_claims_ctgry",
            "pct_ctgry",
        )
    )


def prescriber_opioid_outliers(t: Tables, z: float = 3.0) -> DataFrame:
    """Prescribers whose opioid share of claims lies at least ``z`` standard deviations above the
    mean share of their specialty.

    Shares come from ``prescriber_claim_split`` (opioid claims over all claims, prescribers with
    claims only). Per specialty: the number of such prescribers, the mean and sample standard
    deviation of their shares and the pooled share (opioid over all claims of the specialty). A
    specialty needs two prescribers and a positive deviation to flag anyone; a NULL specialty is
    a group of its own. Highest ``z_score`` first.

    The per-prescriber split is stored once (one pass over the fact), the specialty statistics
    are aggregated from it with partial aggregation (a specialty holding a third of all
    prescribers is still one partial row per task), and they are joined back by broadcast when
    they prove small, by shuffle otherwise.
    """
    split = materialize(prescriber_claim_split(t).where(F.col("ttl_claims") > 0))
    per = split.withColumn("opioid_share", F.col("opioid_ttl_claims") / F.col("ttl_claims"))
    stats = per.groupBy("specialty_description").agg(
        F.count(F.lit(1)).alias("specialty_prescribers"),
        (F.sum("opioid_ttl_claims") / F.sum("ttl_claims")).alias("specialty_share"),
        F.avg("opioid_share").alias("specialty_mean_share"),
        F.stddev_samp("opioid_share").alias("specialty_std_share"),
    ).withColumnRenamed("specialty_description", "_spec")
    joined = join_checked(per, stats, per["specialty_description"].eqNullSafe(stats["_spec"]))
    score = (F.col("opioid_share") - F.col("specialty_mean_share")) / F.col("specialty_std_share")
    return (
        joined.where(F.col("specialty_std_share") > 0)
        .withColumn("z_score", score)
        .where(F.col("z_score") >= z)
        .select(
            "npi", "specialty_description", "ttl_claims", "opioid_ttl_claims", "opioid_share",
            "specialty_prescribers", "specialty_share", "specialty_mean_share", "specialty_std_share", "z_score",
        )
        .orderBy(F.col("z_score").desc(), "npi")
    )


def top_prescribers(t: Tables, k: int = 10, state: str = "TN") -> DataFrame:
    """The ``k`` prescribers of ``state`` with the most opioid claims, ties to the smaller npi.

    A prescription row is opioid if any catalogue row of its brand is flagged 'Y'; it counts once.
    The top ``k`` is taken with a distributed top-k (each task keeps ``k`` rows); only those ``k``
    rows are numbered.
    """
    opioid_names = t.drug.where(F.col("opioid_drug_flag") == "Y").select("drug_name").distinct()
    per_npi = (
        t.prescription.select("npi", "drug_name", "total_claim_count")
        .join(opioid_names, "drug_name", "left_semi")
        .groupBy("npi")
        .agg(F.sum("total_claim_count").alias("opioid_claims"))
    )
    people = t.prescriber.where(F.col("nppes_provider_state") == state).select(
        "npi", "nppes_provider_last_org_name", "nppes_provider_first_name", "specialty_description"
    )
    top = (
        per_npi.join(people, "npi")
        .where(F.col("opioid_claims") > 0)
        .orderBy(F.col("opioid_claims").desc(), F.col("npi").asc())
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(F.col("opioid_claims").desc(), F.col("npi").asc())).alias("rank"),
        "npi",
        "nppes_provider_last_org_name",
        "nppes_provider_first_name",
        "specialty_description",
        "opioid_claims",
    )


def provider_county_rows(t: Tables, prefix: str = "47") -> DataFrame:
    """Every prescriber with the county and population of its ZIP (``zip_to_populated_county``).

    A prescriber in a tied ZIP gets one row per tied county; one whose ZIP has no county gets one
    row with county 'NA' and population 0. The lookup is bounded by geography and is sent to the prescribers,
    so those without a ZIP or with a common one don't gather in one task.
    """
    lookup = zip_to_populated_county(t, prefix).select(
        F.col("zip").alias("_zip"), F.col("county").alias("_county"), F.col("population").alias("_pop")
    )
    p = t.prescriber
    return p.join(F.broadcast(lookup), p["nppes_provider_zip5"] == lookup["_zip"], "left").select(
        "npi",
        F.col("nppes_provider_last_org_name").alias("provider_lname"),
        F.col("nppes_provider_first_name").alias("provider_fname"),
        "nppes_credentials",
        F.col("nppes_provider_city").alias("provider_city"),
        F.col("nppes_provider_state").alias("provider_state"),
        F.col("nppes_provider_zip5").alias("provider_zip5"),
        F.col("specialty_description").alias("specialty_desc"),
        F.coalesce("_county", F.lit("NA")).alias("provider_county"),
        F.coalesce("_pop", F.lit(0).cast("bigint")).alias("county_pop"),
    )


def opioid_scrips_rows(t: Tables, prefix: str = "47") -> DataFrame:
    """Opioid prescription rows enriched with drug, prescriber and county attributes.

    One row per prescription row and matching opioid catalogue row (repeated names multiply),
    for prescribers that exist; the county comes from ``provider_county_rows`` (so unplaced
    prescribers keep county 'NA' and population 0, and tied ZIPs give one row per county).
    """
    opioid = t.drug.where(F.col("opioid_drug_flag") == "Y").select(
        "drug_name", "generic_name", F.col("opioid_drug_flag").alias("opioid"),
        F.col("long_acting_opioid_drug_flag").alias("long_acting"),
    )
    scrips = t.prescription.select("npi", "drug_name", "total_claim_count", "total_drug_cost").join(opioid, "drug_name")
    return scrips.join(provider_county_rows(t, prefix), "npi").select(
        "generic_name", "opioid", "long_acting", "total_claim_count", "total_drug_cost", *PROVIDER_COLUMNS
    )


def specialty_density(providers: DataFrame) -> DataFrame:
    """Providers per 10,000 residents by county and specialty, for counties with a positive population.

    ``providers`` holds ``provider_county_rows`` (or the loaded table). Rows are counted, not
    distinct npis. Sorted by county, then count descending.
    """
    return (
        providers.where(F.col("county_pop") > 0)
        .groupBy("provider_county", "specialty_desc", "county_pop")
        .agg(F.count("npi").alias("count_provider"))
        .withColumn("count_per10k", rate_per("count_provider", "county_pop", 10000, 2))
        .orderBy(
            F.col("provider_county").asc_nulls_last(), F.col("count_provider").desc(),
            F.col("specialty_desc").asc_nulls_last(),
        )
    )


def provider_density(providers: DataFrame) -> DataFrame:
    """Each county's providers per 10,000 beside the pooled density of all counties with providers."""
    counties = (
        providers.where(F.col("county_pop") > 0)
        .groupBy("provider_county", "county_pop")
        .agg(F.count("npi").alias("count_provider"))
    )
    full = with_grand_totals(
        counties, F.sum("county_pop").alias("state_pop"), F.sum("count_provider").alias("state_count")
    )
    return full.select(
        "provider_county",
        "county_pop",
        "count_provider",
        rate_per("count_provider", "county_pop", 10000, 2).alias("count_per10k"),
        "state_pop",
        "state_count",
        rate_per("state_count", "state_pop", 10000, 2).alias("state_per10k"),
    ).orderBy(F.col("count_provider").desc(), F.col("provider_county").asc_nulls_last())
