"""County, specialty and association reports with values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxatlas.plans import association, crosswalk, deaths, deliveries, maps, prescribing, providers, quality, regions
from tests.test_comparison import _counties
from tests.test_golden import _frame, t


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_zip_lookups_for_each_rule(t):
    place = lambda df: sorted((r.zip, r.county) for r in df.collect())
    assert place(crosswalk.zip_to_county_single(t)) == [("37001", "Alder"), ("37002", "Alder"), ("37003", "Birch"), ("37004", "Cedar")]
    assert place(crosswalk.zip_to_county_overall(t)) == [("37001", "Alder"), ("37002", "Alder"), ("37002", "Birch"), ("37004", "Cedar")]
    assert _rows(quality.county_zip_counts(t)) == [("Alder", "TN", 3), ("Birch", "TN", 2), ("Cedar", "TN", 1)]


def test_claims_by_generic(t):
    assert sorted(tuple(r)[1:2] + tuple(r)[4:] for r in prescribing.county_generic_rate(t).collect()) == [
        ("Alder", "ALPHA", "N", 7, 2.333256), ("Alder", "BETA", "Y", 10, 3.333222), ("Alder", "BETA HCL", "N", 10, 3.333222),
        ("Birch", "ALPHA", "N", 30, 15.0), ("Birch", "BETA", "Y", 10, 5.0), ("Birch", "BETA HCL", "N", 10, 5.0)]
    assert sorted((r.zip, r.tot_ratio, r.county, r.generic_name, r.tot_scripts) for r in prescribing.zip_generic_claims(t).collect()) == [
        ("37001", 1.0, "Alder", "ALPHA", 7), ("37002", 0.5, "Alder", "BETA", 10), ("37002", 0.5, "Alder", "BETA HCL", 10),
        ("37002", 0.5, "Birch", "BETA", 10), ("37002", 0.5, "Birch", "BETA HCL", 10), ("37003", 0.1, "Birch", "ALPHA", 30),
        ("37003", 0.9, "Elm", "ALPHA", 30), ("37004", 0.2, "Alder", "DELTA", 5)]


def test_high_prescribing(t):
    state = pytest.approx(77 / 50001 * 10000)
    assert _rows(prescribing.high_prescribing_counties(t)) == [("47003", "Birch", 25.0, state, pytest.approx(50001 / 77 * 50 / 20000))]
    assert prescribing.high_prescribing_counties(t, threshold=0.5).count() == 2


def test_deaths(t):
    assert _rows(deaths.county_death_rate(t)) == [("47001", 7, 2.333256), ("47003", 0, 0.0)]
    assert [tuple(r) for r in deaths.overdose_trend(t).collect()] == [(2016, 3, None, None), (2017, 7, 4, 133.33)]


def test_regions(spark, t):
    lookup = _frame(spark, "county_region", [("Alder ", 1, "East"), ("BIRCH", 2, "East"), ("Nowhere", 3, "West")], ["county_name", "tdot_region", "emw_region"])
    t = t.with_frames(county_region=lookup)
    assert _rows(quality.region_name_match(t)) == [
        ("Alder ", "47001", "Alder", "matched"), ("BIRCH", "47003", "Birch", "matched"), ("Nowhere", None, None, "lookup_only"), (None, "47005", "Cedar", "county_only")]
    assert _rows(regions.region_rates(t)) == [
        ("emw", "East", 2, 50001, 77, 7, 15.399692, 1.399972), ("tdot", "1", 1, 30001, 27, 7, 8.9997, 2.333256), ("tdot", "2", 1, 20000, 50, 0, 25.0, 0.0)]


def test_specialties(t):
    assert _rows(providers.drug_name_flags(t)) == [("A", "Y", "ALPHA"), ("B", "Y", "BETA"), ("C", "N", "GAMMA"), ("D", "N", "DELTA COMBO"), ("D", "Y", "DELTA")]
    assert [tuple(r) for r in providers.specialty_claim_share(t).collect()] == [
        ("Family", "Non-opioids", 20, 25, 80.0), ("Pain", "Non-opioids", 5, 25, 20.0),
        ("Pain", "Opioids", 35, 73, 47.95), ("Family", "Opioids", 27, 73, 36.99), ("Dental", "Opioids", 11, 73, 15.07)]
    assert [tuple(r) for r in providers.specialty_density(providers.provider_county_rows(t)).collect()] == [
        ("Alder", "Family", 30001, 2, 0.67), ("Alder", "Dental", 30001, 1, 0.33), ("Alder", "Pain", 30001, 1, 0.33),
        ("Birch", "Family", 20000, 1, 0.5), ("Birch", "Pain", 20000, 1, 0.5)]
    assert _rows(quality.claim_reconciliation_by_specialty(t)) == [("Dental", 11, 11, 0.0), ("Family", 37, 47, 27.03), ("Pain", 35, 40, 14.29)]


def test_top_prescribers(t):
    people = t.prescriber.withColumn("nppes_provider_state", F.when(F.col("npi") == 3, "KY").otherwise("TN"))
    t = t.with_frames(prescriber=people)
    got = [(r["rank"], r.npi, r.nppes_provider_last_org_name, r.specialty_description, r.opioid_claims) for r in providers.top_prescribers(t, k=3).collect()]
    assert got == [(1, 5, "E", "Dental", 11), (2, 2, "B", "Family", 10), (3, 1, "A", "Family", 7)]
    assert [r.npi for r in providers.top_prescribers(t, state="KY").collect()] == [3]


def test_unmatched_rows(spark, t):
    rows = [(1, "A", 11), (9, "A", 12), (9, "A", 12), (1, "a", 13), (9, "Z", 14)]
    for table, found in (("prescription", quality.unmatched_prescriptions), ("prescription_yearly", deliveries.classified_claims)):
        got = found(t.with_frames(**{table: _frame(spark, table, rows, ["npi", "drug_name", "total_claim_count"])})).where("reason IS NOT NULL")
        other_case = [] if table == "prescription_yearly" else [(1, "a", "no_drug")]
        assert sorted((r.npi, r.drug_name, r.reason) for r in got.collect()) == other_case + [(9, "A", "no_prescriber")] * 2 + [(9, "Z", "both")]


@pytest.fixture(scope="module")
def six(spark):
    """Three urban counties whose claims are 10 + 2 x deaths, and three rural ones with deaths 0, 2, 4 and claims 11, 11, 14; 10,000 people in each."""
    codes = [f"4700{i}" for i in range(1, 7)]

    def f(*a):
        return _frame(spark, *a)

    return _counties(spark, codes, [(c, 2017, n) for c, n in zip(codes, (1, 2, 3, 0, 2, 4))]).with_frames(
        cbsa=f("cbsa", [("c", c) for c in codes[:3]], ["cbsa", "fipscounty"]), zip_fips=f("zip_fips", [(c, c, 1.0) for c in codes], ["zip", "fipscounty", "tot_ratio"]),
        prescriber=f("prescriber", list(enumerate(codes)), ["npi", "nppes_provider_zip5"]), drug=f("drug", [("A", "ALPHA", "Y")], ["drug_name", "generic_name", "opioid_drug_flag"]),
        prescription=f("prescription", list(zip(range(6), "A" * 6, (12, 14, 16, 11, 11, 14))), ["npi", "drug_name", "total_claim_count"]),
    )


def test_association(six):
    table = association.county_association_table(six)
    assert _rows(table)[3] == ("47004", "rural", 0, 0.0, "47004", "TN", 10000, 11, 11.0) and table.count() == 6
    summary = {r.column_name: tuple(r)[1:] for r in association.describe_association(six).collect()}
    assert summary["scripts_per_10k"] == pytest.approx((6, 13, 2, 11, 11.25, 13, 14, 16)) and summary["population"][2] == 0
    r = lambda df, *by: {tuple(x[c] for c in by): (x.n, x.r) for x in df.where("col_a = 'scripts_per_10k' AND col_b = 'num_ods_2017'").collect()}
    assert r(association.corr_association(six)) == {(): (6, pytest.approx(10 / 200**0.5))}
    assert r(association.corr_by_county_type(six), "county_type") == {("urban",): (3, pytest.approx(1)), ("rural",): (3, pytest.approx(6 / 48**0.5))}
    assert _rows(association.ols_by_county_type(six).select("county_type", "n", "slope", "intercept", "r2")) == [
        ("rural", 3, pytest.approx(0.75), pytest.approx(10.5), pytest.approx(0.75)), ("urban", 3, pytest.approx(2), pytest.approx(10), pytest.approx(1))]
    points = {r.fipscounty: tuple(r)[2:] for r in association.scatter_points(six).collect()}
    assert points["47002"] == ("urban", 2.0, 14.0, 10000, pytest.approx(14)) and points["47006"] == ("rural", 4.0, 14.0, 10000, pytest.approx(13.5))


def test_coverage(six):
    some_deaths = six.with_frames(overdose_deaths=six.overdose_deaths.where("fipscounty != '47001'"))
    some_rates = six.with_frames(prescription=six.prescription.where("npi < 4"))
    got = quality.merge_coverage(deaths.county_death_rate_typed(some_deaths), prescribing.county_opioid_rate(some_rates))
    assert _rows(got) == [(3, 2, 1)]


def test_map_panel(spark):
    square = [[[[-86.0, 36.0], [-85.0, 36.0], [-85.0, 37.0], [-86.0, 36.0]]]]
    t = _counties(spark, ["47001", "47003"], [("47001", 2016, 1), ("47003", 2016, 2)])
    shapes = _frame(spark, "county_shapes", [("47001", "ALDER", square, 4326), ("47003", "Birch", None, None), ("47009", "Elm", square, 4326)], ["geoid", "name", "geometry", "srid"])
    people = _frame(spark, "population", [("47001", 30001), ("47003", 20000)], ["fipscounty", "population"])
    panel = maps.overdose_geo_panel(t.with_frames(county_shapes=shapes, population=people))
    got = {r.geoid: r for r in panel.collect()}
    figures = lambda r: (r.name, r.od_per10000_1yr, r.od_per10000_4yr, r.perc_deaths_ofstate_1yr, r.perc_deaths_ofstate_4yr, r.geometry, r.srid)
    assert {k: figures(r) for k, r in got.items()} == {
        "47001": ("ALDER", 0.3333, 0.3333, 33.3333, 33.3333, square, 4326), "47003": ("Birch", 1.0, 1.0, 66.6667, 66.6667, None, 4326)}
    ranges = {(r.metric, r.year): (r.min_value, r.max_value) for r in maps.metric_ranges(maps.metric_slices(panel)).collect()}
    assert len(ranges) == 6 and ranges["sum_od_1yr", 2016] == (1.0, 2.0) and ranges["perc_deaths_ofstate_4yr", 2016] == (33.3333, 66.6667)
