"""Is there an association between opioid prescribing and overdose deaths by county?

``county_association_table`` puts each county's typed death rate beside its prescription rate;
the statistics (summary, correlations, least-squares lines, scatter data) are aggregations over
it. ``generic_death_association`` asks the same per opioid generic, counting a county with no
claims for a generic as rate 0 without building every county-generic pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.stats import corr_matrix, describe_small, ols_by_group
from rxatlas.operators.materialize import materialize
from rxatlas.operators.totals import with_row
from rxatlas.plans.deaths import county_death_rate, county_death_rate_typed
from rxatlas.plans.prescribing import county_generic_rate, county_opioid_rate
from rxatlas.tables import Tables

NUMERIC = ["num_ods_2017", "od_rate_per_10k_2017", "population", "tot_opioid_scripts", "scripts_per_10k"]
X, Y = "od_rate_per_10k_2017", "scripts_per_10k"


def county_association_table(t: Tables, state: str = "TN") -> DataFrame:
    """2017 typed death rates inner-joined to prescription rates on the county code.

    A county missing from either side drops; a county with several death report rows keeps one
    row per report row.
    """
    deaths = county_death_rate_typed(t, 2017, state)
    rates = county_opioid_rate(t, state, ordered=False)
    return deaths.join(rates, "fipscounty").select(
        "fipscounty", "county_type", "num_ods_2017", "od_rate_per_10k_2017",
        "county", "state", "population", "tot_opioid_scripts", "scripts_per_10k",
    )


def describe_association(t: Tables) -> DataFrame:
    """Summary statistics of the five numeric columns of the association table."""
    return describe_small(county_association_table(t), NUMERIC)


def corr_association(t: Tables) -> DataFrame:
    """Pearson correlation of every ordered pair of the five numeric columns (pairwise complete)."""
    return corr_matrix(county_association_table(t), NUMERIC)


def corr_by_county_type(t: Tables) -> DataFrame:
    """``corr_association`` separately for urban and rural counties."""
    return corr_matrix(county_association_table(t), NUMERIC, by=["county_type"])


def ols_by_county_type(t: Tables) -> DataFrame:
    """Least-squares line of prescription rate (y) on death rate (x) per county type."""
    return ols_by_group(county_association_table(t), ["county_type"], X, Y)


def scatter_points(t: Tables) -> DataFrame:
    """Points of the death-rate versus prescription-rate plots, with the fitted value of each group's line.

    The lines (one row per county type) are broadcast to the points.
    """
    table = materialize(county_association_table(t))  # read twice
    lines = ols_by_group(table, ["county_type"], X, Y).select("county_type", "slope", "intercept")
    return table.join(F.broadcast(lines), "county_type", "left").select(
        "fipscounty",
        "county",
        F.col("county_type").alias("grp"),
        F.col(X).alias("x"),
        F.col(Y).alias("y"),
        F.col("population").alias("size"),
        (F.col("intercept") + F.col("slope") * F.col(X)).alias("fitted"),
    )


def generic_death_association(t: Tables, state: str = "TN") -> DataFrame:
    """Correlation, per opioid generic and long-acting flag, of county prescription and death rates.

    Counties are those with a 2017 death rate (the mean of their report rows). Each county takes
    the generic's rate, or 0 if it has no claims for it. Instead of materialising every
    (county, generic) pair, the co-moments are computed from the rows that exist:
    with N counties, mean death rate my and mean prescription rate mx = sum(x) / N,
    Sxy = sum over present rows of x * (y - my), and
    Sxx = sum over present rows of (x - mx)^2 + (N - present) * mx^2.
    r is NULL when either rate is the same in every county.
    """
    deaths = materialize(
        county_death_rate(t, 2017, state).groupBy("fipscounty").agg(F.avg("od_rate_per_10k_2017").alias("y"))
    )
    moments = deaths.agg(
        F.count(F.lit(1)).alias("N"), F.avg("y").alias("my"), F.var_pop("y").alias("vy"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    pair = ["generic_name", "long_acting_opioid_drug_flag"]
    rates = materialize(
        county_generic_rate(t, state, ordered=False).select("fipscounty", *pair, F.col("scripts_per_10k").alias("x"))
    )
    all_pairs = rates.select(*pair).distinct()
    present = with_row(rates.join(deaths, "fipscounty"), moments)
    per_pair = present.groupBy(*pair).agg(F.sum("x").alias("sx"), F.count(F.lit(1)).alias("k"))
    with_mean = present.join(per_pair, pair).withColumn("mx", F.col("sx") / F.col("N"))
    sums = with_mean.groupBy(*pair).agg(
        F.sum(F.col("x") * (F.col("y") - F.col("my"))).alias("sxy"),
        F.sum((F.col("x") - F.col("mx")) ** 2).alias("sxx_present"),
        F.first("mx").alias("mx"),
        F.first("k").alias("k"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    full = with_row(all_pairs.join(sums, pair, "left"), moments)
    sxx = F.coalesce(F.col("sxx_present"), F.lit(0.0)) + (F.col("N") - F.coalesce("k", F.lit(0))) * F.coalesce(
        F.col("mx"), F.lit(0.0)
    ) ** 2
    syy = F.col("vy") * F.col("N")
    # whether rates differ is read from the rates, not from rounded sums; a county without the generic has rate 0
    absent = F.coalesce("k", F.lit(0)) < F.col("N")
    x_varies = F.when(absent, (F.col("low") != 0) | (F.col("high") != 0)).otherwise(F.col("low") < F.col("high"))
    raw = F.coalesce("sxy", F.lit(0.0)) / F.sqrt(sxx * syy)
    r = F.when(x_varies & F.col("y_varies") & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return full.select(*pair, F.col("N").cast("bigint").alias("n"), r.alias("r"))
