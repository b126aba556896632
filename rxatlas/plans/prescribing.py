"""County opioid prescribing rates.

Claims reach a county through a chain: prescription -> prescriber (npi) -> ZIP -> county, with the
drug catalogue deciding which brand names are opioids. The catalogue repeats some brand names
(one row per generic), and every matching catalogue row counts, so a claim for such a name counts
once per opioid row; ``drugs="unique"`` counts each name once.

Plan shape, chosen for a fact table that is far larger than everything else:

1. The opioid rows of the catalogue (a few thousand, bounded by the drug list, not by the data)
   are broadcast, so the fact join is a broadcast hash join with no shuffle of the fact.
2. Claims are summed per prescriber (and generic, where asked) before meeting the prescriber
   table. Partial aggregation runs map-side, so a prescriber holding a third of all rows still
   sends only one partial row per task; the join then sees one row per prescriber.
3. Prescribers are mapped to counties through the small ZIP lookup, joined on npi to the
   per-prescriber sums (the only shuffle that grows with the data), and summed per county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.rates import percent_of, rate_per
from rxatlas.operators.totals import with_grand_totals
from rxatlas.plans.crosswalk import zip_to_county, zip_to_county_by_state, zip_to_county_overall, zip_to_county_single
from rxatlas.tables import Tables

RATE_COLUMNS = ["fipscounty", "county", "state", "population", "tot_opioid_scripts", "scripts_per_10k"]


def opioid_catalogue(t: Tables, by: tuple[str, ...] = (), drugs: str = "all") -> DataFrame:
    """Opioid brand names, one row per time a claim of that name counts (column ``mult`` = 1).

    ``drugs="all"``: every catalogue row flagged ``Y`` counts, so a name listed twice counts
    twice. ``drugs="unique"``: a name is an opioid if any of its rows is flagged ``Y`` and counts
    once (``by`` is not allowed then, as a name may have several generics). The catalogue is
    small (thousands of rows) and is broadcast into the fact join; the few extra rows from
    repeated names are absorbed by the per-prescriber partial aggregation that follows.
    """
    opioid = t.drug.where(F.col("opioid_drug_flag") == "Y")
    if drugs == "all":
        return opioid.select("drug_name", *by, F.lit(1).cast("bigint").alias("mult"))
    if drugs == "unique":
        if by:
            raise ValueError("per-generic splits need drugs='all'")
        return opioid.select("drug_name").distinct().withColumn("mult", F.lit(1).cast("bigint"))
    raise ValueError(f"unknown drugs option {drugs!r}")


def opioid_claims_by_prescriber(t: Tables, by: tuple[str, ...] = (), drugs: str = "all") -> DataFrame:
    """Opioid claims per prescriber (and ``by`` group): ``claims`` and ``rows``, the joined row count."""
    catalogue = opioid_catalogue(t, by, drugs)
    return (
        t.prescription.select("npi", "drug_name", "total_claim_count")
        .join(F.broadcast(catalogue), "drug_name")
        .groupBy("npi", *by)
        .agg(
            F.sum(F.col("total_claim_count") * F.col("mult")).alias("claims"),
            F.sum("mult").alias("rows"),
        )
    )


def prescriber_counties(t: Tables, lookup: DataFrame) -> DataFrame:
    """(npi, fipscounty) for prescribers whose ZIP is in ``lookup``; a tied ZIP gives several rows.

    The lookup is bounded by geography (at most one row per ZIP and overlapping county), so it is
    the side that is broadcast; the prescriber table, which grows with the data, streams past it
    and a ZIP holding a large share of prescribers causes no skew.
    """
    return (
        t.prescriber.select("npi", F.col("nppes_provider_zip5").alias("zip"))
        .join(F.broadcast(lookup.select("zip", "fipscounty")), "zip")
        .select("npi", "fipscounty")
    )


def county_lookup(t: Tables, state: str, ties: str = "all", scope: str = "state") -> DataFrame:
    """The ZIP lookup behind the county rates.

    ``ties="all"`` keeps every top county of a ZIP (a prescriber then counts fully in each);
    ``"first"`` keeps the lowest county code. ``scope="state"`` ranks within the state's counties;
    ``"all"`` ranks over all states first and keeps the ZIPs whose winner is in the state.
    """
    if scope == "all":
        if ties != "all":
            raise ValueError("scope='all' keeps ties")
        return zip_to_county_overall(t, state)
    if scope != "state":
        raise ValueError(f"unknown scope {scope!r}")
    if ties == "all":
        return zip_to_county(t, state)
    if ties == "first":
        return zip_to_county_single(t, state)
    raise ValueError(f"unknown ties option {ties!r}")


def _county_claims(t: Tables, state: str, by: tuple[str, ...] = (), drugs: str = "all", ties: str = "all",
                   scope: str = "state") -> DataFrame:
    lookup = county_lookup(t, state, ties, scope)
    per_npi = opioid_claims_by_prescriber(t, by, drugs)
    summed = (
        per_npi.join(prescriber_counties(t, lookup), "npi")
        .groupBy("fipscounty", *by)
        .agg(F.sum("claims").alias("tot_opioid_scripts"), F.sum("rows").alias("joined_rows"))
    )
    counties = t.fips_county.select("fipscounty", "county", "state")
    return summed.join(counties, "fipscounty").join(t.population.select("fipscounty", "population"), "fipscounty")


def county_opioid_rate(t: Tables, state: str = "TN", drugs: str = "all", ordered: bool = True, ties: str = "all",
                       scope: str = "state") -> DataFrame:
    """Opioid claims per 10,000 residents for each county of ``state`` with opioid claims.

    Prescribers are placed by ``zip_to_county`` (ties count fully in each tied county); counties
    without a population row drop. Sorted by population, largest first (``ordered=False`` leaves
    the rows unsorted, for use inside other plans). ``ties`` and ``scope`` choose the ZIP
    lookup (see ``county_lookup``).
    """
    rates = (
        _county_claims(t, state, drugs=drugs, ties=ties, scope=scope)
        .withColumn("scripts_per_10k", rate_per("tot_opioid_scripts", "population", 10000, 6))
        .select(*RATE_COLUMNS)
    )
    return rates.orderBy(F.col("population").desc(), "fipscounty") if ordered else rates


def county_opioid_rate_all_states(t: Tables) -> DataFrame:
    """``county_opioid_rate`` for every county of every state in the delivery, in one plan.

    Each ZIP is placed within each state it touches (``zip_to_county_by_state``), so a state's
    rows equal ``county_opioid_rate`` for that state; a prescriber in a ZIP spanning two states
    counts in both. ``state_rank`` ranks the counties of a state by rate, highest first (ties
    share a rank). The window is over counties of one state, a table bounded by geography.
    """
    per_npi = opioid_claims_by_prescriber(t)
    summed = (
        per_npi.join(prescriber_counties(t, zip_to_county_by_state(t)), "npi")
        .groupBy("fipscounty")
        .agg(F.sum("claims").alias("tot_opioid_scripts"))
    )
    rates = (
        summed.join(t.fips_county.select("fipscounty", "county", "state"), "fipscounty")
        .join(t.population.select("fipscounty", "population"), "fipscounty")
        .withColumn("scripts_per_10k", rate_per("tot_opioid_scripts", "population", 10000, 6))
    )
    in_state = Window.partitionBy("state").orderBy(F.col("scripts_per_10k").desc_nulls_last())
    return (
        rates.withColumn("state_rank", F.rank().over(in_state))
        .select(*RATE_COLUMNS, "state_rank")
        .orderBy("state", "state_rank", "fipscounty")
    )


def county_opioid_rate_unique_drugs(t: Tables, state: str = "TN") -> DataFrame:
    """``county_opioid_rate`` with each brand name counted once, whatever the catalogue repeats."""
    return county_opioid_rate(t, state, drugs="unique")


def county_opioid_rate_single(t: Tables, state: str = "TN") -> DataFrame:
    """``county_opioid_rate`` with each ZIP given to one county (ties to the lowest code), so no
    prescriber counts twice."""
    return county_opioid_rate(t, state, ties="first")


def county_opioid_rate_overall(t: Tables, state: str = "TN") -> DataFrame:
    """``county_opioid_rate`` with ZIPs assigned by the highest ratio over all states."""
    return county_opioid_rate(t, state, scope="all")


def county_opioid_cost(t: Tables, state: str = "TN") -> DataFrame:
    """Opioid claims, drug cost and cost per claim per county (same attribution as the rate).

    Cost is summed over rows that report it, and the cost per claim divides it by the claims of
    those same rows, rounded half up to cents. Every catalogue row of a brand counts, as in the rate.
    """
    catalogue = opioid_catalogue(t)
    cost = F.col("total_drug_cost")
    per_npi = (
        t.prescription.select("npi", "drug_name", "total_claim_count", "total_drug_cost")
        .join(catalogue, "drug_name")
        .groupBy("npi")
        .agg(
            F.sum(F.col("total_claim_count") * F.col("mult")).alias("claims"),
            F.sum(F.when(cost.isNotNull(), F.col("total_claim_count") * F.col("mult"))).alias("claims_with_cost"),
            F.sum(cost * F.col("mult")).alias("cost"),
        )
    )
    summed = (
        per_npi.join(prescriber_counties(t, zip_to_county(t, state)), "npi")
        .groupBy("fipscounty")
        .agg(
            F.sum("claims").alias("tot_opioid_scripts"),
            F.coalesce(F.sum("claims_with_cost"), F.lit(0)).alias("claims_with_cost"),
            F.sum("cost").cast("decimal(38,2)").alias("total_drug_cost"),
        )
    )
    cents = (F.col("total_drug_cost") * 100).cast("decimal(38,0)")
    per_claim = rate_per(cents, "claims_with_cost", per=1, digits=0) / 100  # whole cents, rounded once
    return (
        summed.join(t.fips_county.select("fipscounty", "county", "state"), "fipscounty")
        .select(
            "fipscounty", "county", "state", "tot_opioid_scripts", "claims_with_cost", "total_drug_cost",
            per_claim.cast("double").alias("cost_per_claim"),
        )
        .orderBy(F.col("tot_opioid_scripts").desc(), "fipscounty")
    )


def county_long_acting_share(t: Tables, state: str = "TN") -> DataFrame:
    """Share of each county's opioid claims that are long-acting, in percent (2 decimals half up)."""
    by = ("long_acting_opioid_drug_flag",)
    split = (
        opioid_claims_by_prescriber(t, by)
        .join(prescriber_counties(t, zip_to_county(t, state)), "npi")
        .groupBy("fipscounty")
        .agg(
            F.sum("claims").alias("tot_opioid_scripts"),
            F.coalesce(F.sum(F.when(F.col("long_acting_opioid_drug_flag") == "Y", F.col("claims"))), F.lit(0))
            .alias("long_acting_scripts"),
        )
    )
    return (
        split.join(t.fips_county.select("fipscounty", "county", "state"), "fipscounty")
        .select(
            "fipscounty", "county", "state", "tot_opioid_scripts", "long_acting_scripts",
            percent_of("long_acting_scripts", "tot_opioid_scripts").alias("pct_long_acting"),
        )
        .orderBy(F.col("pct_long_acting").desc_nulls_last(), "fipscounty")
    )


def county_opioid_rate_draft(t: Tables, state: str = "TN") -> DataFrame:
    """The early draft of the county rate, kept to document its flaw.

    It divides by population summed over the joined rows, i.e. by population times the number
    of joined rows, so the rate shrinks as a county gains prescription rows.
    """
    return (
        _county_claims(t, state)
        .withColumn(
            "scripts_per_10k",
            rate_per("tot_opioid_scripts", F.col("population").cast("decimal(19,0)") * F.col("joined_rows").cast("decimal(18,0)"), 10000, 6),
        )
        .select(*RATE_COLUMNS)
        .orderBy(F.col("population").desc(), "fipscounty")
    )


def county_generic_rate(t: Tables, state: str = "TN", ordered: bool = True) -> DataFrame:
    """``county_opioid_rate`` split by generic name and long-acting flag."""
    by = ("generic_name", "long_acting_opioid_drug_flag")
    rates = (
        _county_claims(t, state, by)
        .withColumnRenamed("tot_opioid_scripts", "tot_scripts")
        .withColumn("scripts_per_10k", rate_per("tot_scripts", "population", 10000, 6))
        .select("fipscounty", "county", "state", "population", *by, "tot_scripts", "scripts_per_10k")
    )
    return rates.orderBy(F.col("population").desc(), "fipscounty", *by) if ordered else rates


def with_rate_ratio(rates: DataFrame) -> DataFrame:
    """Add ``state_per_10k``, the pooled rate of all counties in ``rates``, and each county's ``rate_ratio`` to it.

    The pooled rate is one row computed from the (county-sized) rate table and broadcast back.
    """
    pooled = F.sum("tot_opioid_scripts").cast("double") / F.sum("population") * 10000
    return with_grand_totals(rates, pooled.alias("state_per_10k")).withColumn(
        "rate_ratio",
        F.col("tot_opioid_scripts").cast("double") / F.col("population") * 10000 / F.col("state_per_10k"),
    )


def high_prescribing_counties(t: Tables, threshold: float = 1.0, state: str = "TN") -> DataFrame:
    """Counties whose rate exceeds the pooled rate of all rated counties by more than ``threshold``."""
    return (
        with_rate_ratio(county_opioid_rate(t, state, ordered=False))
        .where(F.col("rate_ratio") > threshold)
        .select("fipscounty", "county", "scripts_per_10k", "state_per_10k", "rate_ratio")
    )


def zip_generic_claims(t: Tables) -> DataFrame:
    """Opioid claims by ZIP, overlapping county and generic, with no ranking or state filter.

    Every county overlapping a prescriber's ZIP and having a population row receives the ZIP's
    full claims. Claims are summed per ZIP before the (small) overlap expansion.
    """
    by = ("generic_name", "long_acting_opioid_drug_flag")
    per_zip = (
        opioid_claims_by_prescriber(t, by)
        .join(t.prescriber.select("npi", F.col("nppes_provider_zip5").alias("zip")), "npi")
        .groupBy("zip", *by)
        .agg(F.sum("claims").alias("tot_scripts"))
    )
    overlaps = (
        t.zip_fips.select("zip", "tot_ratio", "fipscounty")
        .join(t.fips_county.select("fipscounty", "county", "state"), "fipscounty")
        .join(t.population.select("fipscounty"), "fipscounty")
    )
    return per_zip.join(overlaps, "zip").select(
        "zip", "tot_ratio", "fipscounty", "county", "state", *by, "tot_scripts"
    )


def opioid_county_coverage(t: Tables) -> DataFrame:
    """How many distinct counties receive any opioid claim through the unranked ZIP overlap."""
    return zip_generic_claims(t).agg(F.count_distinct("fipscounty").alias("count"))
