"""Analyses on the hand-sized delivery of ``test_golden``, with values worked out by hand."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from rxatlas.functions.rates import rate_per
from rxatlas.operators.stats import describe_approx
from rxatlas.plans import association, prescribing, quality, yearly
from rxatlas.session import shared_dir
from rxatlas.sources.files import read_indexed_csv, write_indexed_csv
from rxatlas.sources.shapefile import _parts
from rxatlas.sources.tables import read_versioned_table
from rxatlas.streaming.overdose import report_stream, start_current_reports_stream
from rxatlas.tables import Tables
from tests.test_golden import _frame, t


def _rates(df):
    return {r.county: (r.tot_opioid_scripts, r.scripts_per_10k) for r in df.collect()}


def test_rates_by_reading_of_the_rules(t):
    # the tied ZIP 37002 counts in Alder alone
    assert _rates(prescribing.county_opioid_rate_single(t)) == {"Alder": (27, 8.9997), "Birch": (30, 15.0)}
    # brand B counts once although two catalogue rows name it
    assert _rates(prescribing.county_opioid_rate_unique_drugs(t)) == {
        "Alder": (17, 5.666478), "Birch": (40, 20.0)}
    # ZIP 37003 lies mostly in Elm, in another state
    assert _rates(prescribing.county_opioid_rate_overall(t)) == {"Alder": (27, 8.9997), "Birch": (20, 10.0)}


def test_long_acting_share(t):
    got = {r.county: (r.tot_opioid_scripts, r.long_acting_scripts, r.pct_long_acting) for r in prescribing.county_long_acting_share(t).collect()}
    assert got == {"Alder": (27, 10, 37.04), "Birch": (50, 10, 20.0), "Cedar": (5, 0, 0.0)}


def test_unmatched(t):
    assert [(r.npi, r.reason) for r in quality.unmatched_providers(t).collect()] == [(5, "unknown_zip")]
    assert quality.unmatched_prescriptions(t).count() == 0


def test_cost_is_rounded_once(spark, t):
    rx = spark.createDataFrame([(1, "A", 1_000_000, "12344999.99")], "npi bigint, drug_name string, total_claim_count bigint, c string")
    rx = rx.select("npi", "drug_name", "total_claim_count", F.col("c").cast("decimal(18,2)").alias("total_drug_cost"))
    assert prescribing.county_opioid_cost(t.with_frames(prescription=rx)).first().cost_per_claim == 12.34
    with pytest.raises(ValueError):
        rate_per(F.lit(1), F.lit(3), 1, 8)


def test_years(spark, t):
    rows = [(2016, 1, "A", 7), (2017, 1, "A", 14), (2017, 3, "A", 30), (2017, 3, "C", 90)]
    t = t.with_frames(prescription_yearly=_frame(spark, "prescription_yearly", rows, ["year", "npi", "drug_name", "total_claim_count"]))
    got = {(r.county, r.year): (r.tot_opioid_scripts, r.scripts_per_10k) for r in yearly.county_rate_by_year(t).collect()}
    assert got == {("Alder", 2016): (7, 2.333256), ("Alder", 2017): (14, 4.666511), ("Birch", 2017): (30, 15.0)}
    found = {(r.county_type, r.rx_year, r.od_year): tuple(r)[3:] for r in yearly.yearly_association(t).collect()}
    assert found["all", 2017, 2017] == (2, pytest.approx(-1), pytest.approx(-4.428785), pytest.approx(15))
    assert found["urban", 2016, 2017] == found["all", 2016, 2016] == (1, None, None, None)
    assert set(found) == {("all", 2016, 2016), ("urban", 2016, 2016), ("all", 2016, 2017), ("urban", 2016, 2017),
                          ("all", 2017, 2017), ("urban", 2017, 2017), ("rural", 2017, 2017)}


@pytest.mark.parametrize("n", [6, 10, 30])
def test_generic_correlation(spark, n):
    def f(*a):
        return _frame(spark, *a)

    codes = [(f"47{i:03}", f"C{i}", "TN") for i in range(n)]
    bundle = Tables.from_frames(
        spark,
        fips_county=f("fips_county", codes, ["fipscounty", "county", "state"]),
        population=f("population", [(c[0], 7000) for c in codes], ["fipscounty", "population"]),
        zip_fips=f("zip_fips", [(f"37{i:03}", c[0], 1.0) for i, c in enumerate(codes)], ["zip", "fipscounty", "tot_ratio"]),
        prescriber=f("prescriber", [(i, f"37{i:03}") for i in range(n)], ["npi", "nppes_provider_zip5"]),
        drug=f("drug", [("A", "SAME", "Y", "N"), ("B", "MIXED", "Y", "N")], ["drug_name", "generic_name", "opioid_drug_flag", "long_acting_opioid_drug_flag"]),
        # everyone has 11 claims of A; only the county with the most deaths has B
        prescription=f("prescription", [(i, "A", 11) for i in range(n)] + [(n - 1, "B", 20)], ["npi", "drug_name", "total_claim_count"]),
        overdose_deaths=f("overdose_deaths", [(c[0], 2017, i // (n - 1)) for i, c in enumerate(codes)], ["fipscounty", "year", "overdose_deaths"]),
    )
    got = {r.generic_name: (r.n, r.r) for r in association.generic_death_association(bundle).collect()}
    assert got["SAME"] == (n, None)
    assert got["MIXED"] == (n, pytest.approx(1.0)) and got["MIXED"][1] <= 1


def test_approximate_summary_of_nothing(spark):
    empty = spark.createDataFrame([], "a double, b bigint")
    assert [(r.column_name, r["count"], r.p50) for r in describe_approx(empty, ["a", "b"]).collect()] == [("a", 0, None), ("b", 0, None)]


def test_stream_reads_files_with_old_dates(spark, scratch_dir):
    source, table = f"{scratch_dir}/in", f"{scratch_dir}/table"

    def land(name, year, age_days):
        row = spark.createDataFrame([("47001", year, 3)], "fipscounty string, year int, overdose_deaths bigint")
        row.withColumn("reported_at", F.to_timestamp(F.lit("2019-03-01"))).coalesce(1).write.parquet(f"{source}/{name}")
        for file in os.listdir(f"{source}/{name}"):
            os.utime(f"{source}/{name}/{file}", (time.time() - 86400 * age_days,) * 2)

    def run():
        start_current_reports_stream(spark, report_stream(spark, f"{source}/*"), table, f"{scratch_dir}/checkpoint").awaitTermination()
        return sorted(r.year for r in read_versioned_table(spark, table).collect())

    land("new", 2017, 0)
    assert run() == [2017]
    land("old", 2018, 30)
    assert run() == [2017, 2018]


def test_csv_keeps_text(spark, scratch_dir):
    rows = [(1, " a "), (2, ""), (3, None), (4, 'say "x", \\ y'), (5, "two\nlines")]
    write_indexed_csv(spark.createDataFrame(rows, "k int, v string"), f"{scratch_dir}/csv", ["k"])
    assert sorted((r.k, r.v) for r in read_indexed_csv(spark, f"{scratch_dir}/csv", "k int, v string").collect()) == rows


def test_holes_go_to_the_part_around_them():
    import numpy as np

    square = lambda x, y, s: np.array([[x, y], [x, y + s], [x + s, y + s], [x + s, y], [x, y]], dtype=float)  # clockwise
    first, second, hole = square(0, 0, 10), square(20, 0, 10), square(2, 2, 3)[::-1]
    assert _parts([first, second, hole]) == [[first.tolist(), hole.tolist()], [second.tolist()]]


def test_cluster_needs_a_shared_folder():
    class Session:  # stands for a session on a cluster without a shared folder
        class sparkContext:
            master = "yarn"

            @staticmethod
            def getConf():
                return {}

    with pytest.raises(ValueError):
        shared_dir(Session)
