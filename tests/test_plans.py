"""Physical plans keep the properties the analyses rely on at scale.

* No Python evaluation in the relational analyses (only the shapefile decoder runs Python).
* The fact scan reads only the columns it needs and pushes filters into Parquet.
* No exchange funnels fact-sized rows into a single partition (partial global aggregates, one
  row per task, are the only input a single partition receives).
"""

from __future__ import annotations

import re

import pytest

from rxatlas import jobs
from rxatlas.plans import deliveries, providers
from rxatlas.tables import Tables

FACT_QUERIES = [
    "county_opioid_rate", "county_generic_rate", "zip_generic_claims", "specialty_profile",
    "specialty_claim_share", "prescriber_claim_split", "claim_reconciliation", "claim_reconciliation_by_specialty",
    "high_prescribing_counties", "county_opioid_cost", "county_long_acting_share", "top_prescribers",
    "describe_prescription_approx", "county_opioid_rate_all_states", "prescriber_opioid_outliers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange, other than partial global aggregates
    (one row per task, which is how a global total is meant to be merged)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i + 1 < len(lines):
            child = lines[i + 1]
            if not ("HashAggregate(keys=[]" in child and "partial_" in child):
                found.append(child.strip())
    return found


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_python_and_no_single_partition_over_the_fact(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.01"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    if name != "top_prescribers":  # its only single-partition step numbers the k rows already chosen
        assert _single_partition_inputs(plan) == []


def test_fact_scan_is_pruned(spark, data_dir):
    df = jobs.county_opioid_rate(spark, str(data_dir / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "total_claim_count" in s]
    assert fact and all("total_drug_cost" not in s and "bene_count" not in s for s in fact)


def test_filters_reach_the_scan(spark, data_dir):
    df = jobs.county_death_rate(spark, str(data_dir / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(year,2017\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(state,TN\)", plan)


def test_skew_handling_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def _broadcast_subtrees(plan: str) -> list[str]:
    """The text of every subtree below a BroadcastExchange (lines indented deeper than it)."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        at = line.find("BroadcastExchange")
        if at < 0:
            continue
        sub = []
        for child in lines[i + 1:]:
            if len(child) - len(child.lstrip(" :+-")) <= at:
                break
            sub.append(child)
        out.append("\n".join(sub))
    return out


@pytest.mark.parametrize(
    "name", ["county_opioid_rate", "county_generic_rate", "county_opioid_rate_single", "county_opioid_rate_all_states"]
)
def test_prescribers_stream_past_the_zip_lookup(spark, data_dir, name):
    # prescriber and prescription grow with the data: the bounded ZIP lookup and catalogue are the
    # broadcast sides, and at this size the per-prescriber join stays a shuffle join
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    subtrees = _broadcast_subtrees(plan)
    assert subtrees
    for sub in subtrees:
        assert "prescriber.parquet" not in sub and "prescription.parquet" not in sub


def test_growing_tables_stay_where_they_are(spark, data_dir):
    # with automatic broadcasts off, as if every table were large
    t = Tables(spark, str(data_dir / "sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed, loaded = _plan(providers.provider_county_rows(t)), _plan(deliveries.classified_claims(t))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for sub in _broadcast_subtrees(placed) + _broadcast_subtrees(loaded):
        assert "prescriber.parquet" not in sub and "prescription_yearly.parquet" not in sub
    for plan in (placed, loaded):
        top = plan.splitlines()
        below = [line for line in top if "Exchange" in line and ("nppes_provider_zip5" in line or "hashpartitioning(npi" in line)]
        assert below == []
