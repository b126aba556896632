"""A hand-sized delivery with values worked out by hand.

It pins the choices that are easy to get wrong: tied ZIPs count in full in each county, the state
filter comes before ranking, repeated catalogue names multiply claims, rates round half up from
the exact quotient, and a NULL ratio wins its ZIP.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxatlas.functions.rates import percent_of, rate_per, round_half_even
from rxatlas.operators.ranking import top_with_ties
from rxatlas.operators.stats import corr_matrix, describe_numeric, ols_by_group
from rxatlas.plans import crosswalk, deaths, prescribing, providers, quality
from rxatlas.tables import SCHEMAS, Tables


def _frame(spark, name, rows, cols):
    """Rows of table ``name`` with only ``cols`` given; the other declared columns are NULL."""
    full = spark.createDataFrame([], SCHEMAS[name])
    given = spark.createDataFrame(rows, ", ".join(f"{c} {full.schema[c].dataType.simpleString()}" for c in cols))
    return given.select(*[F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in full.schema.fields])


@pytest.fixture(scope="module")
def t(spark):
    def f(*a):
        return _frame(spark, *a)

    return Tables.from_frames(
        spark,
        fips_county=f("fips_county", [("47001", "Alder", "TN"), ("47003", "Birch", "TN"), ("47005", "Cedar", "TN"),
                                      ("47000", "STATEWIDE", "TN"), ("21001", "Elm", "KY")],
                      ["fipscounty", "county", "state"]),
        population=f("population", [("47001", 30001), ("47003", 20000), ("21001", 5000)], ["fipscounty", "population"]),
        zip_fips=f("zip_fips", [("37001", "47001", 1.0), ("37002", "47001", 0.5), ("37002", "47003", 0.5),
                                ("37003", "21001", 0.9), ("37003", "47003", 0.1), ("37004", "47005", 0.8),
                                ("37004", "47001", 0.2)], ["zip", "fipscounty", "tot_ratio"]),
        prescriber=f("prescriber", [(1, "37001", "Family", "A"), (2, "37002", "Family", "B"), (3, "37003", "Pain", "C"),
                                    (4, "37004", "Pain", "D"), (5, "99999", "Dental", "E"), (6, "37001", "Dental", "F")],
                     ["npi", "nppes_provider_zip5", "specialty_description", "nppes_provider_last_org_name"]),
        drug=f("drug", [("A", "ALPHA", "Y", "N"), ("B", "BETA", "Y", "Y"), ("B", "BETA HCL", "Y", "N"),
                        ("C", "GAMMA", "N", "N"), ("D", "DELTA", "Y", "N"), ("D", "DELTA COMBO", "N", "N")],
               ["drug_name", "generic_name", "opioid_drug_flag", "long_acting_opioid_drug_flag"]),
        prescription=f("prescription", [(1, "A", 7), (1, "C", 20), (2, "B", 10), (3, "A", 30), (4, "D", 5), (5, "A", 11)],
                       ["npi", "drug_name", "total_claim_count"]),
        overdose_deaths=spark.createDataFrame(
            [("47001", 2017, 7), ("47003", 2017, 0), ("21001", 2017, 2), ("47001", 2016, 3)],
            "fipscounty string, year int, overdose_deaths bigint").withColumn(
            "reported_at", F.to_timestamp(F.concat((F.col("year") + 1).cast("string"), F.lit("-03-01")))),
        cbsa=f("cbsa", [("c1", "Area", "47001")], ["cbsa", "cbsaname", "fipscounty"]),
    )


def _pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


def test_zip_lookups(t):
    assert _pairs(crosswalk.zip_to_county(t), "zip", "county") == [
        ("37001", "Alder"), ("37002", "Alder"), ("37002", "Birch"), ("37003", "Birch"), ("37004", "Cedar")]
    assert _pairs(crosswalk.zip_to_populated_county(t), "zip", "county") == [
        ("37001", "Alder"), ("37002", "Alder"), ("37002", "Birch"), ("37003", "Birch"), ("37004", "Alder")]


def test_provider_tables(t):
    rows = providers.provider_county_rows(t)
    assert rows.count() == 7
    assert [(r.provider_county, r.county_pop) for r in rows.where("npi = 5").collect()] == [("NA", 0)]
    assert providers.opioid_scrips_rows(t).count() == 8
    dens = {r.provider_county: r for r in providers.provider_density(rows).collect()}
    assert (dens["Alder"].count_provider, dens["Alder"].count_per10k) == (4, 1.33)
    assert (dens["Birch"].count_provider, dens["Birch"].count_per10k) == (2, 1.0)
    assert (dens["Alder"].state_count, dens["Alder"].state_pop, dens["Alder"].state_per10k) == (6, 50001, 1.2)


def test_specialty_profile(t):
    prof = {r.specialty_description: r for r in providers.specialty_profile(t).collect()}
    assert {(r.all_count, r.all_claims, r.all_op_claims) for r in prof.values()} == {(5, 88, 63)}
    assert (prof["Pain"].pct_op_claims, prof["Family"].pct_op_claims, prof["Dental"].pct_op_claims) == (55.56, 26.98, 17.46)
    ordered = [r.specialty_description for r in providers.specialty_profile(t).collect()]
    assert ordered == ["Pain", "Family", "Dental"]


def test_reconciliation(t):
    r = quality.claim_reconciliation(t).first()
    assert (r.base_claims, r.joined_claims) == (83, 98)
    assert r.excess_pct == 18.07


def test_county_rates(t):
    rates = {r.county: (r.tot_opioid_scripts, r.scripts_per_10k) for r in prescribing.county_opioid_rate(t).collect()}
    assert rates == {"Alder": (27, 8.9997), "Birch": (50, 25.0)}
    draft = {r.county: r.scripts_per_10k for r in prescribing.county_opioid_rate_draft(t).collect()}
    assert draft == {"Alder": 2.9999, "Birch": 8.333333}
    assert [r.county for r in prescribing.county_opioid_rate(t).collect()] == ["Alder", "Birch"]


def test_death_rates(t):
    typed = {r.fipscounty: tuple(r)[1:] for r in deaths.county_death_rate_typed(t).collect()}
    assert typed == {"47001": ("urban", 7, 2.333256), "47003": ("rural", 0, 0.0)}
    pct = [(r.county, r.od_rate_per_cap_2017) for r in deaths.county_death_percent(t).collect()]
    assert pct == [("Elm", 0.04), ("Alder", 0.0233), ("Birch", 0.0)]


def test_counts(t):
    assert quality.state_zip_count(t).first()[0] == 4
    assert [r.county for r in quality.state_counties(t).collect()] == ["Alder", "Birch", "Cedar", "STATEWIDE"]
    assert prescribing.opioid_county_coverage(t).first()[0] == 3


def test_statistics_on_small_inputs(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 5.0, 5.0), (4.0, None, 5.0)], "x double, y double, c double")
    d = {r.column_name: r for r in describe_numeric(df, ["x", "y", "c"]).collect()}
    assert (d["x"].p25, d["x"].p50, d["x"].p75) == (1.75, 2.5, 3.25)
    assert d["x"].std == pytest.approx(1.290994, abs=1e-6)
    assert d["y"]["count"] == 3
    corr = {(r.col_a, r.col_b): r for r in corr_matrix(df, ["x", "y", "c"]).collect()}
    assert corr[("x", "y")].n == 3 and corr[("x", "y")].r == pytest.approx(0.981981, abs=1e-6)
    assert corr[("x", "c")].r is None and corr[("x", "x")].r == pytest.approx(1.0)
    line = ols_by_group(df.withColumn("g", F.lit("a")), ["g"], "x", "y").first()
    assert (line.n, line.slope) == (3, pytest.approx(1.5)) and line.intercept == pytest.approx(0.666667, abs=1e-6)
    flat = ols_by_group(df.withColumn("g", F.lit("a")), ["g"], "c", "y").first()
    assert flat.slope is None and flat.r2 is None


def test_rounding(spark):
    df = spark.createDataFrame([(201, 20000, 7, 30001, -1, 8)], "a bigint, b bigint, c bigint, d bigint, e bigint, f bigint")
    r = df.select(
        percent_of("a", "b").alias("p"), percent_of("a", F.lit(0)).alias("z"),
        rate_per("c", "d", 10000, 6).alias("r"), percent_of("e", "f").alias("neg"),
        round_half_even(F.lit(0.00015), 4).alias("even"),
    ).first()
    assert (r.p, r.z, r.r, r.neg, r.even) == (1.01, None, 2.333256, -12.5, 0.0001)


def test_null_ratio_wins_its_zip(spark):
    df = spark.createDataFrame([("1", "a", 0.9), ("1", "b", None)], "zip string, c string, r double")
    assert [r.c for r in top_with_ties(df, "zip", "r").collect()] == ["b"]
