"""Analyses that compare years, specialties and neighbours, with values worked out by hand or by a dense solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxatlas.plans import comparison, deliveries, yearly
from rxatlas.plans.hot_spots import overdose_hot_spots
from rxatlas.plans.map_page import map_layer, write_map_page
from rxatlas.tables import Tables
from tests.test_golden import _frame, t

YEARLY = ["year", "npi", "drug_name", "total_claim_count"]
ROWS = [(2015, 1, "A", 10), (2018, 1, " a ", 4), (2015, 2, "B", 6), (2018, 3, "b", 9), (2016, 6, "C", 100),
        (2018, 9, "A", 5), (2018, 9, " zz", 5), (2018, 1, "zz", 5)]


def test_yearly_delivery(spark, t, scratch_dir):
    path = f"{scratch_dir}/claims"
    accepted = [(2015, 1, "A", "Y", 10), (2015, 2, "B", "Y", 6), (2016, 6, "C", "N", 100), (2018, 1, "A", "Y", 4), (2018, 3, "B", "Y", 9)]

    def load(rows):
        deliveries.load_yearly_claims(t.with_frames(prescription_yearly=_frame(spark, "prescription_yearly", rows, YEARLY)), path)
        return sorted(tuple(r)[:5] for r in deliveries.accepted_claims(spark, path).collect())

    assert load(ROWS) == load(ROWS) == accepted
    rejected = {(r.npi, r.drug_name, r.reason) for r in deliveries.quarantined_claims(spark, path).collect()}
    assert rejected == {(9, "A", "no_prescriber"), (9, " zz", "both"), (1, "zz", "no_drug")}
    # a year delivered again without a valid row is emptied, and the others stay
    assert load([(2018, 9, "A", 5)]) == accepted[:3]
    assert deliveries.quarantined_claims(spark, path).count() == 1


def test_change_drivers(spark, t):
    t = t.with_frames(prescription_yearly=_frame(spark, "prescription_yearly", ROWS, YEARLY))
    got = {r.county: tuple(r)[2:] for r in comparison.county_change_drivers(t).collect()}
    assert got == {"Alder": (16, 4, 0, 1, 1, 0, -6, -6), "Birch": (6, 9, 1, 1, 0, 9, -6, 0)}


def test_specialty_mix(t):
    got = {r.county: tuple(r)[2:] for r in comparison.specialty_adjusted_prescribing(t).collect()}
    family = 27 / 47
    assert got == {"Alder": (37, 17, pytest.approx(37 * family), pytest.approx(17 / 37 / family)),
                   "Birch": (40, 40, pytest.approx(30 + 10 * family), pytest.approx(40 / (30 + 10 * family))),
                   "Cedar": (5, 5, 5.0, 1.0)}


def test_profile(t):
    got = {r.county: tuple(r)[2:] for r in comparison.county_profile(t).collect()}
    pooled = 77 / 50001
    assert got == {
        "Alder": ("urban", 30001, 27, 8.9997, pytest.approx(27 / 30001 / pooled), "BETA", 2, None, 3, 7, None, None, 2.333256),
        "Birch": ("rural", 20000, 50, 25.0, pytest.approx(50 / 20000 / pooled), "ALPHA", 3, None, None, 0, None, None, 0.0),
        "Cedar": ("rural", *[None] * 12),
    }


def _counties(spark, codes, deaths):
    """A county of 10,000 people for each code, so that rates equal counts."""
    def f(*a):
        return _frame(spark, *a)

    return Tables.from_frames(
        spark,
        fips_county=f("fips_county", [(c, c, "TN") for c in codes], ["fipscounty", "county", "state"]),
        population=f("population", [(c, 10000) for c in codes], ["fipscounty", "population"]),
        overdose_deaths=f("overdose_deaths", deaths, ["fipscounty", "year", "overdose_deaths"]).withColumn("reported_at", F.lit("2020-01-01").cast("timestamp")),
    )


def test_hot_spots(spark):
    places = {"47001": (-86, 1), "47003": (-85, 2), "47005": (-83, 3), "47007": (-80, 10)}
    box = lambda x: [[[[x, 36.0], [x + 0.5, 36.0], [x + 0.5, 36.5], [x, 36.5], [x, 36.0]]]]
    shapes = _frame(spark, "county_shapes", [(c, box(float(x)), 4326) for c, (x, _) in places.items()], ["geoid", "geometry", "srid"])
    t = _counties(spark, list(places), [(c, 2017, n) for c, (_, n) in places.items()]).with_frames(county_shapes=shapes)
    got = {r.county: (r.rate, r.m, r.group_mean, r.z) for r in overdose_hot_spots(t, k=1).collect()}
    z = lambda mean: pytest.approx((mean - 4) * 2 / np.sqrt(12.5 * 4 / 3))
    assert got == {"47001": (1, 2, 1.5, z(1.5)), "47003": (2, 2, 1.5, z(1.5)), "47005": (pytest.approx(3), 2, 2.5, z(2.5)), "47007": (10, 2, 6.5, z(6.5))}
    assert {(r.m, r.z) for r in overdose_hot_spots(t, k=9).collect()} == {(4, None)}


def test_map_page(spark, scratch_dir):
    codes = ["47001", "47003", "47005"]
    square = [[[[-86.0, 36.0], [-85.0, 36.0], [-85.0, 37.0], [-86.0, 37.0], [-86.0, 36.0]]]]
    shapes = _frame(spark, "county_shapes", [("47001", square, 4326), ("47003", square, 4326), ("47005", None, 4326)], ["geoid", "geometry", "srid"])
    t = _counties(spark, codes, [("47001", 2016, 0), ("47003", 2016, 8), ("47005", 2016, 3)]).with_frames(county_shapes=shapes)
    layer = map_layer(t, year=2016)
    got = {r.county: tuple(r)[2:8] for r in layer.collect()}
    same = ("Total Overdose Deaths, 2016", 0.0, 8.0)
    assert got["47001"] == (0.0, "#9b9b9b", 0.25, *same)
    assert got["47003"] == (8.0, "#08519c", 0.75, *same)
    assert got["47005"][0] == 3.0
    write_map_page(spark, layer, f"{scratch_dir}/map.html")
    page = open(f"{scratch_dir}/map.html", encoding="utf-8").read()
    assert page.count("<path ") == page.count("<title>County: ") == 2
    assert 'fill="#08519c" fill-opacity="0.75" d="M-86.0 -36.0L-85.0 -36.0' in page
    assert 'viewBox="-86.0 -37.0 1.0 1.0"' in page and "Average Overdose Deaths (2015-2018): 8" in page
    for wrong in ({"statistic": "Deaths"}, {"year": 2014}):
        with pytest.raises(ValueError):
            map_layer(t, **wrong)


def test_panel_fit(spark):
    rng = np.random.default_rng(3)
    codes = [f"4700{i}" for i in range(1, 8)]
    seen = [(i, y, int(rng.integers(50, 900)), int(rng.integers(0, 60))) for i in range(7) for y in (2015, 2016, 2017, 2018) if (i + y) % 5]

    def fit(rows):
        def f(*a):
            return _frame(spark, *a)

        t = _counties(spark, codes, [(codes[i], y, od) for i, y, _, od in rows]).with_frames(
            zip_fips=f("zip_fips", [(c, c, 1.0) for c in codes], ["zip", "fipscounty", "tot_ratio"]),
            prescriber=f("prescriber", list(enumerate(codes)), ["npi", "nppes_provider_zip5"]),
            drug=f("drug", [("A", "ALPHA", "Y")], ["drug_name", "generic_name", "opioid_drug_flag"]),
            prescription_yearly=f("prescription_yearly", [(y, i, "A", rx) for i, y, rx, _ in rows], YEARLY),
        )
        return tuple(yearly.death_rate_panel_fit(t).first())

    i, y, rx, od = np.array(seen, dtype=float).T
    constants = np.column_stack([*(i == k for k in range(7)), *(y == k for k in range(2015, 2019))]).astype(float)
    x, d = (v - constants @ np.linalg.lstsq(constants, v, rcond=None)[0] for v in (rx, od))
    slope = x @ d / (x @ x)
    e = d - slope * x
    error = np.sqrt(sum((x[i == k] @ e[i == k]) ** 2 for k in range(7))) / (x @ x)
    assert fit(seen) == (len(seen), 7, pytest.approx(slope), pytest.approx(error), pytest.approx(1 - e @ e / (d @ d)))
    assert fit([(a, b, 100 * a + b, n) for a, b, _, n in seen])[2:] == (None, None, None)
    assert fit([(a, b, n, 7) for a, b, n, _ in seen])[4] is None
    assert fit([]) == (0, 0, None, None, None)
