"""Neighbours, clustering, smoothing, intervals, rank tests, misspelled names and suppressed counts, against values worked out another way."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from rxatlas.operators.distributions import log_normal_tail, two_sided_t
from rxatlas.plans import drug_effects, drug_spelling, neighbours, patients, small_counts
from rxatlas.tables import Tables
from tests.test_comparison import _counties
from tests.test_golden import _frame, t


def _box(x0, y0, x1, y1):
    return [[x0, y0], [x0, y1], [x1, y1], [x1, y0], [x0, y0]]


def _shapes(spark, parts, shift=0.0):
    moved = {k: v and [[[[float(x + shift), float(y - shift)] for x, y in ring] for ring in part] for part in v] for k, v in parts.items()}
    return Tables.from_frames(spark, county_shapes=_frame(spark, "county_shapes", list(moved.items()), ["geoid", "geometry"]))


def test_neighbours(spark):
    parts = {
        "A": [[_box(0, 0, 10000, 10000), _box(2000, 2000, 8000, 8000)]],
        "B": [[_box(10500, 0, 20000, 10000)[::-1]]],
        "C": [[_box(3000, 3000, 4000, 4000)]],  # in the hole of A
        "D": [[_box(14000, 4000, 15000, 5000)]],  # wholly inside B
        "E": [[_box(10000, 10000, 12000, 12000)]],
        "F": [[_box(50000, 50000, 51000, 51000)], [_box(20300, 10400, 21000, 11000)]],
        "G": None,
    }
    near = {("A", "B"): 500, ("A", "C"): 1000, ("A", "E"): 0, ("B", "D"): 0, ("B", "E"): 0, ("B", "F"): 500}
    both = lambda pairs: {**pairs, **{(b, a): gap for (a, b), gap in pairs.items()}}
    found = lambda t, reach=1000: {(r.geoid, r.neighbour): r.gap for r in neighbours.county_neighbours(t, reach).collect()}
    for shift in (0, 3_000_000.5):
        assert found(_shapes(spark, parts, shift)) == pytest.approx(both(near))
    assert found(_shapes(spark, parts), 100) == both({k: v for k, v in near.items() if v <= 100})
    every = found(_shapes(spark, parts), 1e5)
    assert len(every) == 30 and {k: every[k] for k in both(near)} == both(near)
    assert (every["E", "F"], every["B", "C"]) == (8300, 6500)
    assert found(_shapes(spark, {"G": None})) == {}


def test_neighbours_of_random_triangles(spark):
    rng = np.random.default_rng(5)
    corners = rng.uniform(0, 9000, (14, 1, 2)) + rng.uniform(-900, 900, (14, 3, 2))
    got = {(r.geoid, r.neighbour): r.gap for r in neighbours.county_neighbours(
        _shapes(spark, {f"{i:02}": [[[*c.tolist(), c[0].tolist()]]] for i, c in enumerate(corners)}), 700).collect()}
    share = np.array([(a, b, 1 - a - b) for a in np.linspace(0, 1, 41) for b in np.linspace(0, 1, 41) if a + b <= 1.0001])
    inside = [share @ c for c in corners]  # points all over each triangle
    for i, j in itertools.combinations(range(14), 2):
        about = np.sqrt(((inside[i][:, None] - inside[j]) ** 2).sum(axis=2)).min()
        gap = got.get((f"{i:02}", f"{j:02}"))
        assert gap == got.get((f"{j:02}", f"{i:02}"))
        assert about > 700 if gap is None else gap <= about <= gap + 70


def test_clustering_is_that_of_all_deals(spark):
    codes, rates = [f"4700{i}" for i in range(1, 8)], [9, 8, 5, 5, 1, 2, 7]
    boxes = {c: [[_box(1000 * i, 0, 1000 * i + 990, 900)]] for i, c in enumerate(codes[:6])} | {codes[6]: [[_box(90000, 0, 91000, 900)]]}
    deaths = [(c, 2016, n) for c, n in zip(codes, rates)] + [(c, 2017, 3) for c in codes[:3]]
    t = _counties(spark, codes, deaths).with_frames(county_shapes=_shapes(spark, boxes).county_shapes)
    got = {r.year: tuple(r)[1:] for r in neighbours.death_rate_clustering(t, reach=50).collect()}
    d = np.array(rates[:6]) - np.mean(rates[:6])  # the last county has no neighbour
    index = lambda d: 6 / 5 * (d[:-1] * d[1:]).sum() / (d**2).sum()
    chance = np.mean([index(d[list(p)]) >= index(d) - 1e-12 for p in itertools.permutations(range(6))])
    assert got == {2016: (6, 5, pytest.approx(index(d)), pytest.approx(chance, abs=0.02)), 2017: (3, 2, None, None)}


def test_smoothed_rates(spark):
    rng = np.random.default_rng(2)
    exposure = rng.integers(500, 90_000, 60).astype(float)
    deaths = rng.poisson(exposure * rng.gamma(4, 1 / 8000, 60)).astype(float)
    a, b = small_counts.fit_gamma(deaths, exposure)
    likelihood = lambda a, b: sum(math.lgamma(a + d) - math.lgamma(a) + a * math.log(b / (b + e)) - d * math.log(b + e) for d, e in zip(deaths, exposure))
    assert all(likelihood(a, b) > likelihood(a * x, b * y) for x in (0.999, 1, 1.001) for y in (0.999, 1, 1.001) if (x, y) != (1, 1))
    assert small_counts.fit_gamma(np.array([5.0, 5, 5]), np.ones(3)) is None

    codes = ["47001", "47003", "47005"]
    rows = {r.county: r for r in small_counts.smoothed_death_rates(_counties(spark, codes, [("47001", 2015, 1), ("47001", 2016, 0), ("47003", 2015, 90), ("47005", 2015, 12)])).collect()}
    a, b = small_counts.fit_gamma(np.array([1.0, 90, 12]), np.array([20000.0, 10000, 10000]))
    assert tuple(rows["47001"])[2:] == pytest.approx((1, 20000, 0.5, a / b * 10000, (1 + a) / (20000 + b) * 10000))
    same = small_counts.smoothed_death_rates(_counties(spark, codes, [(c, 2015, 7) for c in codes])).collect()
    assert [x for r in same for x in (r.common_rate, r.smoothed_rate)] == pytest.approx([7] * 6)
    assert small_counts.smoothed_death_rates(_counties(spark, codes, [])).count() == 0


def test_rate_intervals(t):
    got = {r.county: r for r in small_counts.county_rate_intervals(t).collect()}
    assert {c: (r.prescribers, r.scripts_per_10k) for c, r in got.items()} == {"Alder": (2, 8.9997), "Birch": (2, 25.0)}
    chance = [math.exp(-1) / math.factorial(k) for k in range(30)]
    for county, claims, people in (("Alder", (7, 20), 30001), ("Birch", (20, 30), 20000)):
        draws = [(p * q, (i * claims[0] + j * claims[1]) / people * 10000) for (i, p), (j, q) in itertools.product(enumerate(chance), repeat=2)]
        r, tail = got[county], lambda test: sum(p for p, rate in draws if test(rate))
        assert tail(lambda x: x < r.low - 1e-9) <= 0.04 and tail(lambda x: x <= r.low + 1e-9) >= 0.01
        assert tail(lambda x: x > r.high + 1e-9) <= 0.04 and tail(lambda x: x >= r.high - 1e-9) >= 0.01
        assert r.level == "unclear"
    nobody = t.with_frames(population=t.population.selectExpr("fipscounty", "if(fipscounty = '47001', 0L, population) AS population"))
    assert [tuple(r)[3:] for r in small_counts.county_rate_intervals(nobody).where("county = 'Alder'").collect()] == [(None,) * 4]


def test_t_distribution():
    for x, n, want in ((2.228139, 10, 0.05), (1.0, 1, 0.5), (12.7062, 1, 0.05), (0.0, 7, 1.0), (3.3905, 100, 0.001)):
        assert two_sided_t(x, n) == two_sided_t(-x, n) == pytest.approx(want, rel=2e-3)
    x = np.linspace(2, 400, 4_000_001)  # the density, summed up
    density = math.exp(math.lgamma(3) - math.lgamma(2.5)) / math.sqrt(5 * math.pi) * (1 + x * x / 5) ** -3
    assert two_sided_t(2, 5) == pytest.approx(2 * np.trapezoid(density, x), rel=1e-6)
    assert log_normal_tail(-30.001) == pytest.approx(log_normal_tail(-29.999), abs=0.1) and log_normal_tail(0) == pytest.approx(math.log(0.5))


def test_opioid_ranks(spark):
    rng = np.random.default_rng(8)
    codes, names = [f"470{i:02}" for i in range(12)], list("ABCD")
    claims = [(i, d, int(rng.integers(1, 4)) * 11) for i in range(12) for k, d in enumerate(names) if rng.random() < (0.9, 0.5, 0.3, 1.0)[k]]
    claims = [(i, d, 11 if d == "D" else n) for i, d, n in claims]
    deaths = [int(x) for x in rng.integers(0, 6, 12)]

    def f(*a):
        return _frame(spark, *a)

    t = _counties(spark, codes, [(c, 2017, n) for c, n in zip(codes, deaths)]).with_frames(
        zip_fips=f("zip_fips", [(c, c, 1.0) for c in codes], ["zip", "fipscounty", "tot_ratio"]),
        prescriber=f("prescriber", list(enumerate(codes)), ["npi", "nppes_provider_zip5"]),
        drug=f("drug", [(d, f"G{d}", "Y", "N") for d in names], ["drug_name", "generic_name", "opioid_drug_flag", "long_acting_opioid_drug_flag"]),
        prescription=f("prescription", claims, ["npi", "drug_name", "total_claim_count"]),
    )
    got = {r.generic_name: r for r in drug_effects.opioid_type_death_test(t).collect()}
    grid = pd.DataFrame(0.0, index=range(12), columns=names)
    for i, d, n in claims:
        grid.loc[i, d] += n
    rho = {d: np.corrcoef(grid[d].rank(), pd.Series(deaths).rank())[0, 1] for d in "ABC"}
    p = {d: two_sided_t(r * math.sqrt(10 / (1 - r * r)), 10) for d, r in rho.items()}
    for d in "ABC":
        q = min(1, *(p[e] * 3 / sum(v <= p[e] for v in p.values()) for e in "ABC" if p[e] >= p[d]), 1)
        assert tuple(got[f"G{d}"])[1:] == (12, pytest.approx(rho[d]), pytest.approx(p[d]), pytest.approx(q))
    assert tuple(got["GD"])[1:] == (12, None, None, None)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names(spark):
    rng = np.random.default_rng(7)
    word = lambda n, letters: "".join(rng.choice(list(letters), n))
    catalogue = sorted({word(rng.integers(1, 14), "abcdé") for _ in range(150)})
    names = {word(rng.integers(1, 12), "abcdéxyz") for _ in range(150)} | {x[:3] + "q" + x[4:] for x in catalogue} | {"", "zzzzzzzzzzzzzzzzzzzzzz"}
    names = sorted(names - set(catalogue))
    drug = _frame(spark, "drug", [(f" {x.upper()}" if i % 2 else x,) for i, x in enumerate(catalogue)], ["drug_name"])
    stored = {r.drug_name: r.drug_name.strip(" ").lower() for r in drug.collect()}
    rows = [(1, n, 11) for n in names] + [(2, f"{names[5].upper()} ", 20), (1, catalogue[0], 11), (3, None, 11)]
    bundle = Tables.from_frames(
        spark, drug=drug, prescription=_frame(spark, "prescription", rows, ["npi", "drug_name", "total_claim_count"]),
        prescription_yearly=_frame(spark, "prescription_yearly", [(1, names[5], 4)], ["npi", "drug_name", "total_claim_count"]),
    )
    got = {r.name: tuple(r)[1:] for r in drug_spelling.unknown_drug_names(bundle).collect()}
    assert set(got) == set(names) and got[names[5]][:2] == (3, 35)
    for n in names:
        distance, suggestion = min((_distance(n, key), name.encode()) for name, key in stored.items())
        assert got[n][2:] == (suggestion.decode(), distance)
    alone = drug_spelling.unknown_drug_names(bundle.with_frames(drug=drug.limit(0)))
    assert {tuple(r)[3:] for r in alone.collect()} == {(None, None)}


def test_patients_behind_suppressed_counts(spark, t):
    rng = np.random.default_rng(6)
    x = np.log(rng.integers(11, 200, 9000))
    y = 0.4 + 0.6 * x + rng.normal(0, 0.5, 9000)
    limit = math.log(11)
    shown = y >= limit
    kinds, weight = np.unique(x[~shown], return_counts=True)
    known = np.array([shown.sum(), x[shown].sum(), y[shown].sum(), (x[shown] ** 2).sum(), (x * y)[shown].sum(), (y[shown] ** 2).sum()])
    a, b, s = patients.fit_censored_line(known, kinds, weight.astype(float), limit)
    assert (a, b, s) == pytest.approx((0.4, 0.6, 0.5), abs=0.15)

    def likelihood(a, b, s):
        below = sum(log_normal_tail((limit - a - b * v) / s) for v in x[~shown])
        return below - shown.sum() * math.log(s) - (((y - a - b * x)[shown] / s) ** 2).sum() / 2

    assert all(likelihood(a, b, s) >= likelihood(a + i * 1e-3, b + j * 1e-3, s + k * 1e-3) for i, j, k in itertools.product((-1, 0, 1), repeat=3))
    draws = np.exp(rng.normal(2, 0.7, 2_000_000))
    assert patients.mean_below(limit, 2, 0.7) == pytest.approx(draws[draws < 11].mean(), rel=3e-3)

    rows = [(1, "A", 20, 12), (1, "B", 90, 60), (1, "A", 15, None), (2, "A", 40, 18), (2, "D", 70, 44), (3, "A", 12, None), (3, "C", 50, 50), (9, "A", 33, 15), (4, "A", 0, None)]
    t = t.with_frames(prescription=_frame(spark, "prescription", rows, ["npi", "drug_name", "total_claim_count", "bene_count"]))
    got = {r.county: tuple(r)[2:] for r in patients.county_opioid_patients(t).collect()}
    assert {c: v[:3] for c, v in got.items()} == {"Alder": (4, 1, 134), "Birch": (2, 1, 62)}
    assert all(0 < v[3] < 11 for v in got.values())
    line = t.with_frames(prescription=_frame(spark, "prescription", [(1, "A", n, n) for n in (11, 20, 40)], ["npi", "drug_name", "total_claim_count", "bene_count"]))
    assert [tuple(r)[2:] for r in patients.county_opioid_patients(line).collect()] == [(3, 0, 71, None)]
