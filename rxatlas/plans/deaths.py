"""Overdose deaths: current counts from revised reports, county rates, trends and map metrics.

Counties report deaths per year; a report may be revised later (a new ``reported_at`` with another
count), repeated exactly, or arrive years late. ``overdose_reports_current`` resolves each county
and year to its latest report, and the trend and map metrics build on it. The county rate reports
(``county_death_rate`` and friends) keep the raw report rows, one output row per report, as the
original questions did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.functions.rates import rate_per, ratio
from rxatlas.operators.totals import with_grand_totals
from rxatlas.tables import Tables


# Column types of the overdose metrics table (also its CSV export, after the row id).
OVERDOSE_METRICS_SCHEMA = (
    "fipscounty BIGINT, county STRING, year INT, pop_census BIGINT, sum_od_1yr BIGINT, sum_od_4yr BIGINT, "
    "od_per10000_1yr DOUBLE, od_per10000_4yr DOUBLE, perc_deaths_ofstate_1yr DOUBLE, "
    "perc_deaths_ofstate_4yr DOUBLE, sum_od_state_1yr BIGINT, sum_od_state_4yr BIGINT, avg_od_county_4yr DOUBLE"
)


def overdose_reports_current(t: Tables) -> DataFrame:
    """The current count per (fipscounty, year): the latest report, the larger count on equal times.

    Exact repeats count as one report in ``n_reports``. One aggregation keyed by county and year;
    ``max`` over a (time, count) struct picks the latest report without a sort.
    """
    return (
        t.overdose_deaths.groupBy("fipscounty", "year")
        .agg(
            F.max(F.struct("reported_at", "overdose_deaths")).alias("latest"),
            F.count_distinct("reported_at", "overdose_deaths").alias("n_reports"),
        )
        .select(
            "fipscounty",
            "year",
            F.col("latest.overdose_deaths").alias("overdose_deaths"),
            F.col("latest.reported_at").alias("reported_at"),
            "n_reports",
        )
    )


def _report_rows(t: Tables, year: int, state: str | None) -> DataFrame:
    counties = t.fips_county.select("fipscounty", "county", "state")
    if state is not None:
        counties = counties.where(F.col("state") == state)
    return (
        t.overdose_deaths.where(F.col("year") == year)
        .select("fipscounty", "overdose_deaths")
        .join(counties, "fipscounty")
        .join(t.population.select("fipscounty", "population"), "fipscounty")
    )


def county_death_rate(t: Tables, year: int = 2017, state: str = "TN") -> DataFrame:
    """Deaths per 10,000 residents per county of ``state`` in ``year``, one row per report row."""
    return _report_rows(t, year, state).select(
        "fipscounty",
        F.col("overdose_deaths").alias(f"num_ods_{year}"),
        rate_per("overdose_deaths", "population", 10000, 6).alias(f"od_rate_per_10k_{year}"),
    )


def county_type(t: Tables, distinct: bool = False) -> DataFrame:
    """(fipscounty) rows of the statistical-area table; a county listed here is urban.

    With ``distinct=False`` repeated listings stay, so a plain left join repeats the county.
    """
    members = t.cbsa.select("fipscounty").withColumn("_member", F.lit(True))
    return members.distinct() if distinct else members


def county_death_rate_typed(t: Tables, year: int = 2017, state: str = "TN") -> DataFrame:
    """``county_death_rate`` with ``county_type`` 'urban' (listed in a statistical area) or 'rural'.

    The statistical-area join is a plain left join, as in the original query, so a county listed
    twice yields its rows twice.
    """
    rows = _report_rows(t, year, state).join(county_type(t), "fipscounty", "left")
    return rows.select(
        "fipscounty",
        F.when(F.col("_member").isNotNull(), "urban").otherwise("rural").alias("county_type"),
        F.col("overdose_deaths").alias(f"num_ods_{year}"),
        rate_per("overdose_deaths", "population", 10000, 6).alias(f"od_rate_per_10k_{year}"),
    )


def county_death_percent(t: Tables, year: int = 2017) -> DataFrame:
    """Deaths per 100 residents for every county of every state in ``year``, highest first."""
    return (
        _report_rows(t, year, None)
        .select(
            "county",
            "state",
            F.col("overdose_deaths").alias("num_ods"),
            "population",
            rate_per("overdose_deaths", "population", 100, 4).alias(f"od_rate_per_cap_{year}"),
        )
        .orderBy(F.col(f"od_rate_per_cap_{year}").desc_nulls_last(), "county", "state")
    )


def county_urban_rural(t: Tables, state: str = "TN") -> DataFrame:
    """Every county of ``state`` (not the statewide row) labelled urban or rural.

    ``cbsa_count`` is the number of distinct statistical areas listing the county; repeated
    listings do not repeat the county.
    """
    areas = t.cbsa.groupBy("fipscounty").agg(F.count_distinct("cbsa").alias("cbsa_count"))
    return (
        t.fips_county.where((F.col("state") == state) & (F.col("county") != "STATEWIDE"))
        .join(areas, "fipscounty", "left")
        .select(
            "fipscounty",
            "county",
            F.when(F.col("cbsa_count") > 0, "urban").otherwise("rural").alias("county_type"),
            F.coalesce("cbsa_count", F.lit(0)).cast("bigint").alias("cbsa_count"),
        )
    )


def state_current_deaths(t: Tables, state: str = "TN", years: tuple[int, int] = (2015, 2018)) -> DataFrame:
    """Current counts of the counties of ``state`` within ``years`` (inclusive)."""
    counties = t.fips_county.where(F.col("state") == state).select("fipscounty", "county")
    return (
        overdose_reports_current(t)
        .where(F.col("year").between(*years))
        .join(counties, "fipscounty")
    )


def overdose_trend(t: Tables, state: str = "TN") -> DataFrame:
    """State deaths per year (current counts) and the change from the previous calendar year."""
    yearly = state_current_deaths(t, state).groupBy("year").agg(F.sum("overdose_deaths").alias("deaths"))
    previous = yearly.select((F.col("year") + 1).alias("year"), F.col("deaths").alias("prev_deaths"))
    return (
        yearly.join(previous, "year", "left")
        .select(
            "year",
            "deaths",
            (F.col("deaths") - F.col("prev_deaths")).alias("change"),
            F.when(
                F.col("prev_deaths") != 0,
                rate_per(F.col("deaths") - F.col("prev_deaths"), "prev_deaths", 100, 2),
            ).alias("pct_change"),
        )
        .orderBy("year")
    )


def overdose_metrics(t: Tables, state: str = "TN", years: tuple[int, int] = (2015, 2018)) -> DataFrame:
    """County-year metrics read by the overdose map.

    One row per county of ``state`` with a population row and a year it reported (current
    counts). Four-year figures cover the county's reported years in the range; state figures sum
    the kept rows. Per-county and per-year totals are grouped and joined back; the all-years
    state total is a one-row broadcast.
    """
    rows = state_current_deaths(t, state, years).join(t.population, "fipscounty").select(
        "fipscounty", "county", "year", F.col("population").alias("pop_census"),
        F.col("overdose_deaths").alias("sum_od_1yr"),
    )
    per_county = rows.groupBy("fipscounty").agg(
        F.sum("sum_od_1yr").alias("sum_od_4yr"), F.count(F.lit(1)).alias("years_reported")
    )
    per_year = rows.groupBy("year").agg(F.sum("sum_od_1yr").alias("sum_od_state_1yr"))
    joined = rows.join(per_county, "fipscounty").join(per_year, "year")
    joined = with_grand_totals(joined, F.sum("sum_od_1yr").alias("sum_od_state_4yr"))
    return joined.select(
        F.col("fipscounty").cast("bigint").alias("fipscounty"),
        "county",
        "year",
        "pop_census",
        "sum_od_1yr",
        "sum_od_4yr",
        (ratio("sum_od_1yr", "pop_census") * 10000).alias("od_per10000_1yr"),
        (ratio("sum_od_4yr", "pop_census") * 10000).alias("od_per10000_4yr"),
        ratio("sum_od_1yr", "sum_od_state_1yr").alias("perc_deaths_ofstate_1yr"),
        ratio("sum_od_4yr", "sum_od_state_4yr").alias("perc_deaths_ofstate_4yr"),
        "sum_od_state_1yr",
        "sum_od_state_4yr",
        ratio("sum_od_4yr", "years_reported").alias("avg_od_county_4yr"),
    )
