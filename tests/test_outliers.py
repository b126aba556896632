"""Prescriber opioid outliers on small hand-built tables, checked against a direct computation.

The prescribers, drugs and claim counts below are made up for the test.
"""

from __future__ import annotations

import statistics

import pytest

from rxatlas.plans.providers import prescriber_opioid_outliers
from rxatlas.tables import Tables

DRUGS = [("OPI", "OXY", "Y"), ("NON", "AMOX", "N"), ("NON", "AMOX2", "N")]


def _claims(npi: int, opioid: int, other: int) -> list[tuple]:
    # "NON" has two catalogue rows with the same flag, which count once through the name-and-flag view
    return [(npi, "OPI", opioid), (npi, "NON", other)]


@pytest.fixture(scope="module")
def tables(spark):
    prescribers, scrips = [], []
    # specialty A and the NULL specialty: ten prescribers at a 10% share and one at 90%
    for base, spec in ((100, "A"), (200, None)):
        for i in range(10):
            prescribers.append((base + i, spec))
            scrips += _claims(base + i, 11, 99)
        prescribers.append((base + 50, spec))
        scrips += _claims(base + 50, 99, 11)
    # B has one prescriber (no deviation); C three with equal shares (zero deviation)
    prescribers.append((300, "B"))
    scrips += _claims(300, 50, 0)
    for i in range(3):
        prescribers.append((400 + i, "C"))
        scrips += _claims(400 + i, 20, 20)
    # an exact repeated row counts twice; a brand outside the catalogue and an unknown npi drop
    scrips += [(300, "OPI", 50), (102, "UNLISTED", 500), (999, "OPI", 500)]
    return Tables.from_frames(
        spark,
        prescription=spark.createDataFrame(scrips, "npi bigint, drug_name string, total_claim_count bigint"),
        prescriber=spark.createDataFrame(prescribers, "npi bigint, specialty_description string"),
        drug=spark.createDataFrame(DRUGS, "drug_name string, generic_name string, opioid_drug_flag string"),
    )


def _expected(tables, z: float) -> dict[int, float]:
    spec = {r.npi: r.specialty_description for r in tables.prescriber.collect()}
    flags = {r.drug_name: r.opioid_drug_flag for r in tables.drug.collect()}
    ttl, op = {}, {}
    for r in tables.prescription.collect():
        if r.npi not in spec or r.drug_name not in flags:
            continue
        ttl[r.npi] = ttl.get(r.npi, 0) + r.total_claim_count
        op[r.npi] = op.get(r.npi, 0) + (r.total_claim_count if flags[r.drug_name] == "Y" else 0)
    groups: dict = {}
    for npi in ttl:
        groups.setdefault(spec[npi], []).append(npi)
    out = {}
    for members in groups.values():
        shares = [op[n] / ttl[n] for n in members]
        if len(shares) < 2 or statistics.stdev(shares) == 0:
            continue
        mean, sd = statistics.mean(shares), statistics.stdev(shares)
        for n, s in zip(members, shares):
            if (s - mean) / sd >= z:
                out[n] = (s - mean) / sd
    return out


@pytest.mark.parametrize("z", [3.0, 0.5])
def test_outliers_match_direct_computation(tables, z):
    rows = prescriber_opioid_outliers(tables, z=z).collect()
    got = {r.npi: r.z_score for r in rows}
    want = _expected(tables, z)
    assert set(got) == set(want)
    for npi, score in want.items():
        assert got[npi] == pytest.approx(score)
    assert [r.z_score for r in rows] == sorted((r.z_score for r in rows), reverse=True)


def test_null_specialty_is_its_own_group(tables):
    rows = prescriber_opioid_outliers(tables).collect()
    assert {r.npi for r in rows} == {150, 250}
    null_row = next(r for r in rows if r.npi == 250)
    assert null_row.specialty_description is None and null_row.specialty_prescribers == 11
