"""Which opioids are prescribed more where more people die of overdoses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.operators.distributions import correlation_p_value
from rxatlas.operators.materialize import materialize
from rxatlas.operators.totals import with_row
from rxatlas.plans.deaths import overdose_reports_current
from rxatlas.plans.prescribing import county_generic_rate
from rxatlas.tables import Tables


def mean_rank(value: str, *within: str) -> Column:
    """Rank of a value within a group, from 1; equal values share the mean of their ranks."""
    return F.rank().over(Window.partitionBy(*within).orderBy(value)) + (F.count("*").over(Window.partitionBy(*within, value)) - 1) / 2


def with_q_value(tests: DataFrame, p: str = "p_value") -> DataFrame:
    """Add ``q_value``: ``p`` adjusted by Benjamini and Hochberg for how many tests were made. One row for each test, so a small table."""
    known = Window.partitionBy(F.col(p).isNull())
    ranked = tests.withColumn("_raw", F.col(p) * F.count("*").over(known) / F.count("*").over(known.orderBy(p)))
    from_here = known.orderBy(p).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return ranked.withColumn("q_value", F.least(F.lit(1.0), F.min("_raw").over(from_here))).withColumn("q_value", F.when(F.col(p).isNotNull(), F.col("q_value"))).drop("_raw")


def opioid_type_death_test(t: Tables, year: int = 2017, state: str = "TN") -> DataFrame:
    """Rank correlation of county prescribing with overdose deaths for each opioid, with its chance value and one adjusted for many tests.

    Counties without claims for an opioid tie at rate 0. They all share one rank, so sums run over the counties with claims only, and no
    table of all counties and opioids is built. ``rho`` is NULL with under three counties or where either rate is the same everywhere.
    """
    people = t.population.where("population > 0").join(t.fips_county.where(F.col("state") == state).select("fipscounty"), "fipscounty", "left_semi")
    deaths = overdose_reports_current(t).where(F.col("year") == year).join(people, "fipscounty").where("overdose_deaths IS NOT NULL")
    counties = deaths.select("fipscounty", "population", (F.col("overdose_deaths") / F.col("population")).alias("od"))
    counties = materialize(counties.withColumn("od_rank", mean_rank("od", F.lit(0))))  # a row for each county of a state
    whole = counties.agg(F.count("*").alias("n"), F.avg("od_rank").alias("middle"), (F.var_pop("od_rank") * F.count("*")).alias("syy"), (F.min("od") < F.max("od")).alias("od_varies"))

    claims = materialize(county_generic_rate(t, state, ordered=False).groupBy("generic_name", "fipscounty").agg(F.sum("tot_scripts").alias("claims")))
    present = claims.where("claims > 0").join(counties, "fipscounty").withColumn("rx", F.col("claims") / F.col("population"))
    ranked = with_row(present.withColumns({"above": mean_rank("rx", "generic_name"), "k": F.count("*").over(Window.partitionBy("generic_name"))}), whole)
    absent = F.col("n") - F.col("k")
    rx_rank, none = absent + F.col("above"), (absent + 1) / 2
    sums = ranked.groupBy("generic_name").agg(
        F.sum((rx_rank - F.when(absent > 0, none).otherwise(F.col("middle"))) * (F.col("od_rank") - F.col("middle"))).alias("sxy"),
        (F.sum(F.pow(rx_rank - F.col("middle"), 2)) + F.first(absent * F.pow(none - F.col("middle"), 2))).alias("sxx"),
        ((F.min("rx") < F.max("rx")) | (F.first(absent) > 0)).alias("rx_varies"),
    )
    every = with_row(claims.select("generic_name").distinct().join(sums, "generic_name", "left"), whole)
    rho = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    tests = every.select("generic_name", "n", F.when((F.col("n") >= 3) & F.col("rx_varies") & F.col("od_varies"), F.round(rho, 14)).alias("rho"))
    return with_q_value(materialize(tests.withColumn("p_value", correlation_p_value("rho", "n"))))
