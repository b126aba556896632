"""How many patients stand behind county opioid claims, although small counts are suppressed."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.distributions import log_normal_tail
from rxatlas.operators.materialize import materialize
from rxatlas.plans.crosswalk import zip_to_county
from rxatlas.plans.prescribing import prescriber_counties
from rxatlas.tables import Tables

#: Patient counts below this are suppressed.
LEAST_SHOWN = 11


def _tail(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithm of the normal chance below each z, and its slope."""
    log = np.array([log_normal_tail(v) for v in z.tolist()])
    return log, np.exp(-z * z / 2 - math.log(math.sqrt(2 * math.pi)) - log)


def fit_censored_line(known: np.ndarray, x: np.ndarray, weight: np.ndarray, limit: float) -> tuple[float, float, float] | None:
    """``a``, ``b`` and the error's spread ``s`` of the likeliest line y = a + b x, where some y are only known to be below ``limit``.

    ``known`` holds the number of known rows and their sums of x, y, xx, xy and yy; ``weight`` tells how many suppressed rows have each ``x``.
    In 1/s, a/s and b/s the likelihood has one peak, which Newton's steps climb, halved where they would overshoot. None if there is no such peak.
    """
    n, sx, sy, sxx, sxy, syy = known.tolist()
    total, left = n + weight.sum(), n * sxx - sx * sx
    if n < 3 or left <= 1e-9 * max(1.0, n * sxx) and len(np.unique(x)) < 2:
        return None
    slope = (n * sxy - sx * sy) / left if left > 1e-9 * max(1.0, n * sxx) else 0.0
    spread = max(0.0, syy - sy * sy / n - slope * (sxy - sx * sy / n))
    if spread <= 1e-12 * max(1.0, syy):
        return None  # all on one line: the likelihood has no bound
    scale = math.sqrt(n / spread)
    p = np.array([(sy - slope * sx) / n * scale, slope * scale, scale])  # a/s, b/s, 1/s
    moments = np.array([[n, sx, -sy], [sx, sxx, -sxy], [-sy, -sxy, syy]])
    sides = np.column_stack([-np.ones(len(x)), -x, np.full(len(x), limit)])

    def likelihood(p: np.ndarray) -> float:
        return -math.inf if p[2] <= 0 else n * math.log(p[2]) - p @ moments @ p / 2 + float(weight @ _tail(sides @ p)[0] if len(x) else 0)

    now = likelihood(p)
    for _ in range(200):
        z = sides @ p
        ratio = _tail(z)[1] if len(x) else z
        gradient = -moments @ p + np.array([0, 0, n / p[2]]) + sides.T @ (weight * ratio)
        curve = moments + np.diag([0, 0, n / p[2] ** 2]) + (sides.T * (weight * ratio * (z + ratio))) @ sides
        step, share = np.linalg.lstsq(curve, gradient, rcond=None)[0], 1.0
        while (then := likelihood(p + share * step)) < now and share > 1e-12:
            share /= 2
        p, gain, now = p + share * step, then - now, then
        if gain <= 1e-13 * total and np.abs(step).max() < 1e-10 * np.abs(p).max():
            break
    return p[0] / p[2], p[1] / p[2], 1 / p[2]


def mean_below(limit: float, middle: float, spread: float) -> float:
    """The mean of a log-normal value, given that its logarithm is below ``limit``."""
    ratio = log_normal_tail((limit - middle) / spread - spread) - log_normal_tail((limit - middle) / spread)
    return math.exp(middle + spread * spread / 2 + ratio)


def county_opioid_patients(t: Tables, state: str = "TN") -> DataFrame:
    """Rows with and without a patient count behind each county's opioid claims, the patients counted, and an estimate for the others.

    Patient counts are taken to grow with claims along a line in logarithms. The line is fitted to all opioid rows, of which those with a
    suppressed count only say that it is below 11. Known rows enter as six sums and suppressed ones as how many there are for each number of
    claims, so the fit needs one pass over the rows. Estimates are NULL if no line fits best.
    """
    opioid = t.drug.where("opioid_drug_flag = 'Y'").select("drug_name").distinct()
    rows = (
        t.prescription.select("npi", "drug_name", F.col("total_claim_count").alias("claims"), F.col("bene_count").alias("patients"))
        .join(F.broadcast(opioid), "drug_name", "left_semi").where("claims >= 1 AND (patients IS NULL OR patients >= 1)")
    )
    hidden = F.col("patients").isNull()
    per_npi = materialize(rows.groupBy("npi", F.when(hidden, F.col("claims")).alias("claims")).agg(
        F.count("*").alias("rows"), F.sum("patients").alias("patients"), F.first(hidden).alias("hidden"),
    ))
    x, y = F.log("claims"), F.log("patients")
    known = rows.where(~hidden).agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0.0)) for c in (x, y, x * x, x * y, y * y)]).first()
    suppressed = per_npi.where("hidden").groupBy("claims").agg(F.sum("rows")).orderBy("claims").collect()  # a row for each number of claims
    claims, weight = np.array([tuple(r) for r in suppressed], dtype=float).reshape(-1, 2).T
    line = fit_censored_line(np.array(known, dtype=float), np.log(claims), weight, math.log(LEAST_SHOWN))
    means = [(int(c), mean_below(math.log(LEAST_SHOWN), line[0] + line[1] * math.log(c), line[2]) if line else None) for c in claims.tolist()]
    estimates = t.spark.createDataFrame(means, "claims bigint, mean double")

    sums = per_npi.join(estimates, "claims", "left").groupBy("npi").agg(
        F.sum(F.when(~F.col("hidden"), F.col("rows"))).alias("known"), F.sum(F.when(F.col("hidden"), F.col("rows"))).alias("suppressed"),
        F.sum("patients").alias("patients"), F.sum(F.col("rows") * F.col("mean")).alias("estimated"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    placed = sums.join(prescriber_counties(t, zip_to_county(t, state)), "npi").groupBy("fipscounty").agg(
        total("known").alias("known_rows"), total("suppressed").alias("suppressed_rows"), total("patients").alias("known_patients"), total("estimated").alias("estimated")
    )
    estimated = F.col("estimated").cast("double") if line else F.lit(None).cast("double")
    return placed.join(t.fips_county.select("fipscounty", "county"), "fipscounty").select(
        "fipscounty", "county", "known_rows", "suppressed_rows", "known_patients", estimated.alias("estimated_patients")
    )
