"""Rates that are fair to small counties: smoothed death rates, and how sure county prescribing rates are."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.plans.crosswalk import zip_to_county
from rxatlas.plans.deaths import overdose_metrics
from rxatlas.plans.prescribing import county_opioid_rate, opioid_claims_by_prescriber, prescriber_counties, with_rate_ratio
from rxatlas.tables import Tables

#: Draws behind an interval; the chance beyond each end is then 0.025 give or take 0.0025.
DRAWS = 4000


def fit_gamma(deaths: np.ndarray, exposure: np.ndarray) -> tuple[float, float] | None:
    """Shape and rate of the gamma distribution of true rates that makes the counts likeliest, or None if no finite one does.

    For any rate b, the likeliest shape has a closed form. What is left is one equation in b, solved by halving. Counts that differ
    no more than Poisson counts with one common rate would have no finite solution.
    """
    if not deaths.sum():
        return None
    expected = exposure * deaths.sum() / exposure.sum()
    if ((deaths - expected) ** 2 - deaths).sum() <= 0:
        return None
    above = np.cumsum(np.bincount(deaths.astype(np.int64))[::-1])[::-1][1:]  # how many counts exceed 0, 1, 2, ...
    steps = np.arange(len(above))

    def shape(b: float) -> float:
        return b * (deaths / (b + exposure)).sum() / (exposure / (b + exposure)).sum()

    def slope(log_b: float) -> float:
        b = math.exp(log_b)
        return (above / (shape(b) + steps)).sum() - np.log1p(exposure / b).sum()

    low = math.log(exposure.mean()) - 20
    high = next((x for x in np.arange(low + 1, low + 40) if slope(x) < 0), None)
    if high is None:
        return None
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    b = math.exp((low + high) / 2)
    return shape(b), b


def smoothed_death_rates(t: Tables, state: str = "TN") -> DataFrame:
    """Each county's four-year death rate, drawn towards the common one the more, the fewer people it has.

    True rates are taken to come from one gamma distribution and deaths to be Poisson counts. The distribution is fitted to the counts and
    resident-years of all counties, which are one short row each. If counties differ no more than by chance, all get the common rate.
    """
    counties = overdose_metrics(t, state).where("pop_census > 0").groupBy("fipscounty", "county", "pop_census").agg(
        F.max("sum_od_4yr").alias("deaths"), (F.col("pop_census") * F.count_distinct("year")).alias("resident_years")
    )
    seen = np.array([tuple(r) for r in counties.select("deaths", "resident_years").collect()], dtype=float).reshape(-1, 2)
    found = fit_gamma(*seen.T)
    raw = F.col("deaths") / F.col("resident_years") * 10000
    if found:
        common, smoothed = F.lit(found[0] / found[1] * 10000), (F.col("deaths") + found[0]) / (F.col("resident_years") + found[1]) * 10000
    else:
        common = smoothed = F.lit(float(seen[:, 0].sum() / seen[:, 1].sum() * 10000) if len(seen) else None).cast("double")
    return counties.select("fipscounty", "county", "deaths", "resident_years", raw.alias("raw_rate"), common.alias("common_rate"), smoothed.alias("smoothed_rate"))


def poisson_weight(*keys: str) -> Column:
    """A whole number from the Poisson distribution with mean 1, by a hash of the keys."""
    share = F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    return sum(((share >= float(c)).cast("int") for c in upto), F.lit(0))


def county_rate_intervals(t: Tables, state: str = "TN", draws: int = DRAWS) -> DataFrame:
    """County opioid rates with the range they could as well have had, given how few prescribers stand behind some.

    Each draw counts every prescriber's claims a random number of times, 1 on average; the range leaves out a fortieth of the draws at either
    end. The numbers are hashes of prescriber and draw, so all draws are summed in one pass, and a task sends one sum for each county and draw.
    ``level`` tells whether the whole range lies above or below the pooled rate of the state. All are NULL without population.
    """
    placed = opioid_claims_by_prescriber(t).join(prescriber_counties(t, zip_to_county(t, state)), "npi").select("fipscounty", "npi", "claims")
    sums = placed.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).groupBy("fipscounty", "draw").agg(
        F.sum(F.col("claims") * poisson_weight("npi", "draw")).alias("claims")
    )
    ranges = sums.groupBy("fipscounty").agg(F.percentile("claims", F.array(F.lit(0.025), F.lit(0.975))).alias("range"))
    behind = placed.groupBy("fipscounty").agg(F.count_distinct("npi").alias("prescribers"))
    rates = with_rate_ratio(county_opioid_rate(t, state, ordered=False)).join(behind, "fipscounty").join(ranges, "fipscounty")
    end = lambda k: F.try_divide(F.col("range")[k], "population") * 10000
    level = F.when(F.col("low") > F.col("state_per_10k"), "high").when(F.col("high") < F.col("state_per_10k"), "low").when(F.col("population") != 0, "unclear")
    return rates.withColumns({"low": end(0), "high": end(1)}).select("fipscounty", "county", "prescribers", "scripts_per_10k", "low", "high", level.alias("level"))
