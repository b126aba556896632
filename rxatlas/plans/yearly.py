"""County opioid rates year by year, and whether they go with overdose deaths of the same or later years."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.functions.rates import rate_per
from rxatlas.operators.materialize import materialize
from rxatlas.operators.totals import with_grand_totals
from rxatlas.plans.crosswalk import zip_to_county
from rxatlas.plans.deaths import county_type, overdose_reports_current
from rxatlas.plans.prescribing import opioid_catalogue, prescriber_counties
from rxatlas.tables import Tables


def county_rate_by_year(t: Tables, state: str = "TN") -> DataFrame:
    """Opioid claims per 10,000 residents of each county of ``state`` in each year with claims.

    Claims are summed per prescriber and year before they meet the prescribers, as in
    ``prescribing.county_opioid_rate``. The county's single population figure serves every year.
    """
    per_npi = (
        t.prescription_yearly.select("year", "npi", "drug_name", "total_claim_count")
        .join(F.broadcast(opioid_catalogue(t)), "drug_name")
        .groupBy("npi", "year")
        .agg(F.sum(F.col("total_claim_count") * F.col("mult")).alias("claims"))
    )
    summed = (
        per_npi.join(prescriber_counties(t, zip_to_county(t, state)), "npi")
        .groupBy("fipscounty", "year")
        .agg(F.sum("claims").alias("tot_opioid_scripts"))
    )
    return (
        summed.join(t.fips_county.select("fipscounty", "county", "state"), "fipscounty")
        .join(t.population.select("fipscounty", "population"), "fipscounty")
        .select(
            "fipscounty", "county", "state", "year", "population", "tot_opioid_scripts",
            rate_per("tot_opioid_scripts", "population", 10000, 6).alias("scripts_per_10k"),
        )
    )


def county_year_rates(t: Tables, state: str = "TN") -> DataFrame:
    """Prescription rate ``rx`` and death rate ``od`` per 10,000 of each county, for a year and the same or a later one."""
    rates = county_rate_by_year(t, state).select("fipscounty", F.col("year").alias("rx_year"), F.col("scripts_per_10k").alias("rx"))
    deaths = overdose_reports_current(t).join(t.population.select("fipscounty", "population"), "fipscounty").select(
        "fipscounty", F.col("year").alias("od_year"), rate_per("overdose_deaths", "population", 10000, 6).alias("od")
    )
    return rates.join(deaths, "fipscounty").where("od_year >= rx_year AND rx IS NOT NULL AND od IS NOT NULL")


def yearly_association(t: Tables, state: str = "TN") -> DataFrame:
    """Correlation and least-squares line of county prescription rates on death rates of the same or a later year.

    One row for each pair of years and each of all, urban and rural counties. Each county counts once, with its
    latest death report. ``r`` is NULL if either rate is the same everywhere, the line if the death rate is.
    """
    kind = F.when(F.col("_member").isNotNull(), "urban").otherwise("rural")
    points = (
        county_year_rates(t, state)
        .join(county_type(t, distinct=True), "fipscounty", "left")
        .select("rx_year", "od_year", "rx", "od", F.explode(F.array(F.lit("all"), kind)).alias("county_type"))
    )
    sums = points.groupBy("county_type", "rx_year", "od_year").agg(
        F.count("*").alias("n"), F.regr_sxx("rx", "od").alias("sxx"), F.regr_syy("rx", "od").alias("syy"),
        F.regr_sxy("rx", "od").alias("sxy"), F.avg("rx").alias("mean_rx"), F.avg("od").alias("mean_od"),
        (F.min("rx") < F.max("rx")).alias("rx_varies"), (F.min("od") < F.max("od")).alias("od_varies"),
    )
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    slope = F.when(F.col("od_varies"), F.col("sxy") / F.col("sxx"))
    return sums.select(
        "county_type", "rx_year", "od_year", "n", F.when(F.col("rx_varies") & F.col("od_varies"), r).alias("r"),
        slope.alias("slope"), (F.col("mean_rx") - slope * F.col("mean_od")).alias("intercept"),
    )


def death_rate_panel_fit(t: Tables, state: str = "TN") -> DataFrame:
    """Least-squares slope of county death rates on prescription rates, with a constant for each county and each year.

    County constants are taken out by centring each county's rows, year constants by solving a system with one
    equation per year; only its sums come to the driver. The standard error is clustered by county. All figures of the
    fit are NULL if the constants explain every prescription rate, and ``r2_within`` if they explain every death rate.
    """
    rows = materialize(county_year_rates(t, state).where("od_year = rx_year").select("fipscounty", F.col("rx_year").alias("year"), "rx", "od"))
    years = [r.year for r in rows.select("year").distinct().orderBy("year").collect()]
    county = Window.partitionBy("fipscounty")
    centred = lambda c: c - F.avg(c).over(county)
    marks = [f"_{y}" for y in years]
    flat = rows.select(
        "fipscounty", centred(F.col("rx")).alias("x"), centred(F.col("od")).alias("y"),
        *[centred((F.col("year") == y).cast("double")).alias(m) for y, m in zip(years, marks)],
    )
    total = lambda a, b: F.sum(F.col(a) * F.col(b))
    sums = flat.agg(F.count("*"), *[total(a, b) for a in marks for b in [*marks, "x", "y"]]).first()[1:]
    system = np.array(sums, dtype=float).reshape(len(years), len(years) + 2) if sums and sums[0] is not None else np.zeros((0, 2))
    effects = np.linalg.pinv(system[:, :-2]) @ system[:, -2:] if len(system) else system
    rest = lambda c, k: F.col(c) - sum((F.lit(float(e)) * F.col(m) for e, m in zip(effects[:, k], marks)), F.lit(0.0))
    left = flat.select("fipscounty", rest("x", 0).alias("x"), rest("y", 1).alias("y"))
    per_county = left.groupBy("fipscounty").agg(F.count("*").alias("n"), total("x", "x").alias("xx"), total("x", "y").alias("xy"), total("y", "y").alias("yy"))
    size = rows.agg(total("rx", "rx").alias("rx2"), total("od", "od").alias("od2"))  # what rounding errors are measured by
    slope = F.try_divide("sxy", "sxx")
    fit = with_grand_totals(per_county, F.sum("xx").alias("sxx"), F.sum("xy").alias("sxy")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("counties"), F.max("sxx").alias("sxx"), F.max("sxy").alias("sxy"),
        F.sum("yy").alias("syy"), F.sum(F.pow(F.col("xy") - slope * F.col("xx"), 2)).alias("clustered"),
    ).crossJoin(size)
    x_varies, y_varies = F.col("sxx") > F.col("rx2") * 1e-22, F.col("syy") > F.col("od2") * 1e-22
    return fit.select(
        "n", "counties", F.when(x_varies, slope).alias("slope"),
        F.when(x_varies, F.sqrt("clustered") / F.col("sxx")).alias("std_error"),
        F.when(x_varies & y_varies, F.col("sxy") * slope / F.col("syy")).alias("r2_within"),
    )
