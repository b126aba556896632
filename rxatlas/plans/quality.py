"""Data checks: what joins lose or double count, and what the lookups cover.

Inner joins drop rows silently (a prescription whose prescriber is unknown, a brand missing from
the catalogue, a ZIP outside the lookup), and the repeated brand names of the catalogue inflate
claim totals. These analyses measure those effects so reports can be read with them in mind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.functions.rates import percent_of
from rxatlas.operators.joins import join_checked, key_coverage, missing_keys
from rxatlas.plans.crosswalk import zip_to_populated_county
from rxatlas.tables import Tables


def _state_overlaps(t: Tables, state: str) -> DataFrame:
    counties = t.fips_county.where(F.col("state") == state).select("fipscounty", "county", "state")
    return t.zip_fips.select("zip", "fipscounty").join(counties, "fipscounty")


def state_zip_count(t: Tables, state: str = "TN") -> DataFrame:
    """Distinct ZIP codes overlapping at least one county of ``state`` (one row)."""
    return _state_overlaps(t, state).agg(F.count_distinct("zip").alias("count"))


def state_counties(t: Tables, state: str = "TN") -> DataFrame:
    """Sorted distinct county names of ``state``, the statewide entry included."""
    return t.fips_county.where(F.col("state") == state).select("county").distinct().orderBy("county")


def county_zip_counts(t: Tables, state: str = "TN") -> DataFrame:
    """Distinct ZIPs overlapping each (county, state) name pair of ``state``, whatever the ratio."""
    return _state_overlaps(t, state).groupBy("county", "state").agg(F.count_distinct("zip").alias("num_fips"))


def _catalogue_rows(t: Tables) -> DataFrame:
    """Catalogue rows per brand name: how many times a claim counts after the catalogue join."""
    return t.drug.groupBy("drug_name").agg(F.count(F.lit(1)).alias("catalogue_rows"))


def _claims_before_after(df: DataFrame) -> list:
    return [
        F.sum("total_claim_count").alias("base_claims"),
        F.coalesce(F.sum(F.col("total_claim_count") * F.col("catalogue_rows")), F.lit(0)).alias("joined_claims"),
    ]


def _excess(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "excess_pct", percent_of(F.col("joined_claims") - F.col("base_claims"), "base_claims")
    )


def claim_reconciliation(t: Tables) -> DataFrame:
    """Total claims before and after the catalogue join, and the inflation in percent (one row).

    One pass over the fact: each row carries its brand's catalogue row count from a broadcast
    lookup, so both totals come from the same partial aggregation.
    """
    rows = t.prescription.select("drug_name", "total_claim_count").join(_catalogue_rows(t), "drug_name", "left")
    return _excess(rows.agg(*_claims_before_after(rows)))


def claim_reconciliation_by_specialty(t: Tables) -> DataFrame:
    """``claim_reconciliation`` per prescriber specialty (prescriptions without a prescriber drop)."""
    rows = t.prescription.select("npi", "drug_name", "total_claim_count").join(_catalogue_rows(t), "drug_name", "left")
    per_npi = rows.groupBy("npi").agg(*_claims_before_after(rows))
    by_spec = (
        per_npi.join(t.prescriber.select("npi", "specialty_description"), "npi")
        .groupBy("specialty_description")
        .agg(F.sum("base_claims").alias("base_claims"), F.sum("joined_claims").alias("joined_claims"))
    )
    return _excess(by_spec).select("specialty_description", "base_claims", "joined_claims", "excess_pct")


def unmatched_providers(t: Tables, prefix: str = "47") -> DataFrame:
    """Prescribers the populated-county ZIP lookup cannot place, with the reason.

    'no_zip': the ZIP is NULL; 'unknown_zip': the crosswalk has no row for it; 'outside_lookup':
    the ZIP exists but has no county in the lookup. Both ZIP sets are bounded by geography
    and broadcast, so prescribers are not shuffled by ZIP.
    """
    kept = zip_to_populated_county(t, prefix).select("zip").distinct().withColumn("_kept", F.lit(True))
    known = t.zip_fips.select("zip").distinct().withColumn("_known", F.lit(True))
    p = t.prescriber.select("npi", "nppes_provider_zip5", "nppes_provider_state")
    z = F.col("nppes_provider_zip5")
    return (
        p.join(F.broadcast(kept), z == kept["zip"], "left")
        .drop("zip")
        .join(F.broadcast(known), z == known["zip"], "left")
        .where(F.col("_kept").isNull())
        .select(
            "npi",
            "nppes_provider_zip5",
            "nppes_provider_state",
            F.when(z.isNull(), "no_zip").when(F.col("_known").isNull(), "unknown_zip")
            .otherwise("outside_lookup").alias("reason"),
        )
    )


def unmatched_prescriptions(t: Tables) -> DataFrame:
    """Prescription rows (repeats kept) naming an unknown prescriber or a brand absent from the catalogue.

    The fact is never shuffled: the catalogue names are broadcast, and the prescriber check uses
    the set of orphan npis, found by shuffling only the distinct npis of the fact against the
    prescriber table. That set is stored once in the shared folder (so sizing it and joining it
    do not each re-scan the fact), then broadcast when it proves small and joined by shuffle
    otherwise.
    """
    fact = t.prescription.select("npi", "drug_name", "total_claim_count", "total_drug_cost")
    names = t.drug.select("drug_name").distinct().withColumn("_has_drug", F.lit(True))
    orphans = missing_keys(fact, t.prescriber, "npi").withColumn("_no_prescriber", F.lit(True))
    flagged = join_checked(fact.join(names, "drug_name", "left"), orphans, "npi", "left")
    no_p = F.col("_no_prescriber").isNotNull()
    no_d = F.col("_has_drug").isNull()
    return flagged.where(no_p | no_d).select(
        "npi",
        "drug_name",
        "total_claim_count",
        "total_drug_cost",
        F.when(no_p & no_d, "both").when(no_p, "no_prescriber").otherwise("no_drug").alias("reason"),
    )


def _name_key(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def region_name_match(t: Tables, state: str = "TN") -> DataFrame:
    """Pair region lookup rows with counties of ``state`` by name, ignoring case and outer blanks.

    One row per matched pair, per lookup row without a county (``fipscounty`` NULL) and per
    county without a lookup row (``county_name`` NULL).
    """
    lookup = t.county_region.select("county_name", _name_key("county_name").alias("_key_l"))
    counties = t.fips_county.where((F.col("state") == state) & (F.col("county") != "STATEWIDE")).select(
        "fipscounty", "county", _name_key("county").alias("_key_r")
    )
    both = lookup.join(counties, F.col("_key_l") == F.col("_key_r"), "full_outer")
    return both.select(
        "county_name",
        "fipscounty",
        "county",
        F.when(F.col("_key_l").isNotNull() & F.col("_key_r").isNotNull(), "matched")
        .when(F.col("_key_l").isNotNull(), "lookup_only")
        .otherwise("county_only")
        .alias("match"),
    )


def merge_coverage(left: DataFrame, right: DataFrame, key: str = "fipscounty") -> DataFrame:
    """Distinct keys in both results, only in the left and only in the right (one row)."""
    return key_coverage(left, right, key)
