"""Streaming analyses: the final table equals the batch analysis, across a stop and restart."""

from __future__ import annotations

import glob
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxatlas.plans import deaths, prescribing
from rxatlas.sources.tables import read_versioned_table
from rxatlas.streaming import county_rates, overdose
from rxatlas.tables import Tables
from tests.compare import rows_of


def _split(spark, df, folder: str, parts: int) -> list[str]:
    df.repartition(parts).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def test_county_rate_stream_survives_restart(spark, data_dir, scratch_dir):
    path = str(data_dir / "sf0.01")
    t = Tables(spark, path)
    files = _split(spark, t.prescription, f"{scratch_dir}/parts", 3)
    landing = Path(scratch_dir) / "landing"
    landing.mkdir()
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def run():
        rows = county_rates.prescription_stream(spark, str(landing), max_files_per_trigger=1)
        county_rates.start_county_rate_stream(t, rows, table, checkpoint).awaitTermination()

    for f in files[:2]:
        shutil.copy(f, landing)
    run()
    partial = read_versioned_table(spark, table)
    assert partial.count() > 0
    shutil.copy(files[2], landing)
    run()
    run()  # nothing new: the table must not change
    got = read_versioned_table(spark, table)
    want = prescribing.county_opioid_rate(t)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_county_rate_stream_replayed_batch_counts_once(spark, data_dir, scratch_dir):
    path = str(data_dir / "sf0.01")
    t = Tables(spark, path)
    files = _split(spark, t.prescription, f"{scratch_dir}/parts", 2)
    landing = Path(scratch_dir) / "landing"
    landing.mkdir()
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def run():
        rows = county_rates.prescription_stream(spark, str(landing), max_files_per_trigger=1)
        county_rates.start_county_rate_stream(t, rows, table, checkpoint).awaitTermination()

    for f in files:
        shutil.copy(f, landing)
    run()
    # a stop after the table was written but before the stream recorded the batch as done:
    # the restarted stream replays that batch, which must not add its rows again
    commit_dir = Path(checkpoint, "commits")
    last = max(int(p.name) for p in commit_dir.iterdir() if p.name.isdigit())
    (commit_dir / str(last)).unlink()
    (commit_dir / f".{last}.crc").unlink(missing_ok=True)
    run()
    got = read_versioned_table(spark, table)
    want = prescribing.county_opioid_rate(t)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())


def test_county_rate_stream_refuses_a_table_of_another_checkpoint(spark, data_dir, scratch_dir):
    t = Tables(spark, str(data_dir / "sf0.001"))
    files = _split(spark, t.prescription, f"{scratch_dir}/parts", 1)
    landing = Path(scratch_dir) / "landing"
    landing.mkdir()
    shutil.copy(files[0], landing)
    table = f"{scratch_dir}/table"
    rows = county_rates.prescription_stream(spark, str(landing))
    county_rates.start_county_rate_stream(t, rows, table, f"{scratch_dir}/checkpoint").awaitTermination()
    with pytest.raises(ValueError):
        county_rates.start_county_rate_stream(t, rows, table, f"{scratch_dir}/other_checkpoint")


def test_overdose_stream_takes_late_revisions(spark, data_dir, scratch_dir):
    path = str(data_dir / "odd")
    t = Tables(spark, path)
    # arrival order is independent of report time: revisions may land before the reports they replace
    shuffled = t.overdose_deaths.orderBy(F.xxhash64("fipscounty", "year", "reported_at", "overdose_deaths"))
    files = _split(spark, shuffled, f"{scratch_dir}/parts", 4)
    landing = Path(scratch_dir) / "landing"
    landing.mkdir()
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def run():
        reports = overdose.report_stream(spark, str(landing), max_files_per_trigger=1)
        overdose.start_current_reports_stream(spark, reports, table, checkpoint).awaitTermination()

    for f in files[:2]:
        shutil.copy(f, landing)
    run()
    for f in files[2:]:
        shutil.copy(f, landing)
    run()
    got = read_versioned_table(spark, table)
    want = deaths.overdose_reports_current(t)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())
