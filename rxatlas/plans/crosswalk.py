"""Assigning ZIP codes to counties through the many-to-many ZIP/county crosswalk.

A ZIP can overlap several counties; ``tot_ratio`` is the share of its addresses in each. The rule
is "the county with the highest ratio", but there are several readings of it, each used by a
different report:

* ``zip_to_county``: filter to the state first, then keep the top in-state counties (ties kept).
  A ZIP that is mostly out of state still lands in its best in-state county.
* ``zip_to_county_single``: the same, but exactly one county per ZIP (ties to the lowest code).
* ``zip_to_county_overall``: rank over all states first, then keep the ZIPs whose winner is in
  the state.
* ``zip_to_populated_county``: filter by FIPS prefix and require a population row before
  ranking, so a county without population gives way to the next one.

A NULL ratio ranks above every number, as a descending sort does in the source database. The
crosswalk and county tables are bounded by geography (tens of thousands of rows for the whole
country), so these results are small and are broadcast into the fact joins by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.ranking import rank_within, top_one, top_with_ties
from rxatlas.tables import Tables

COLUMNS = ["fipscounty", "county", "state", "zip", "tot_ratio"]


def _zip_counties(t: Tables) -> DataFrame:
    return t.zip_fips.select("zip", "fipscounty", "tot_ratio").join(
        t.fips_county.select("fipscounty", "county", "state"), "fipscounty"
    )


def zip_to_county(t: Tables, state: str = "TN") -> DataFrame:
    """Each ZIP touching ``state`` with its in-state counties of highest ratio, ties kept."""
    in_state = _zip_counties(t).where(F.col("state") == state)
    return top_with_ties(in_state, "zip", "tot_ratio").select(*COLUMNS)


def zip_to_county_by_state(t: Tables) -> DataFrame:
    """``zip_to_county`` for every state at once: each ZIP, within each state it touches, to that
    state's counties of highest ratio (ties kept). A ZIP spanning two states has a row in each."""
    return top_with_ties(_zip_counties(t), ["state", "zip"], "tot_ratio").select(*COLUMNS)


def zip_to_county_single(t: Tables, state: str = "TN") -> DataFrame:
    """One in-state county per ZIP: highest ratio, ties to the lowest county code."""
    in_state = _zip_counties(t).where(F.col("state") == state)
    return top_one(in_state, "zip", "tot_ratio", tie_break=["fipscounty"]).select(*COLUMNS)


def zip_to_county_overall(t: Tables, state: str = "TN") -> DataFrame:
    """Rank each ZIP's counties over all states, then keep the winners lying in ``state``."""
    ranked = rank_within(_zip_counties(t), "zip", "tot_ratio")
    return ranked.where((F.col("rnk") == 1) & (F.col("state") == state)).select(*COLUMNS)


def zip_to_populated_county(t: Tables, prefix: str = "47") -> DataFrame:
    """Each ZIP with a county coded ``prefix*`` that has a population row, to its top such counties."""
    candidates = (
        t.zip_fips.select("zip", "fipscounty", "tot_ratio")
        .where(F.col("fipscounty").startswith(prefix))
        .join(t.population.select("fipscounty", "population"), "fipscounty")
    )
    top = top_with_ties(candidates, "zip", "tot_ratio")
    return top.join(t.fips_county.select("fipscounty", "county"), "fipscounty", "left").select(
        "zip", "fipscounty", "county", "population"
    )
