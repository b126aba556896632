"""Table loads: typed creation, appends with ids that never repeat, and atomic replacement."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxatlas.plans import loads, providers
from rxatlas.sources.tables import (
    committed, create_table_if_absent, read_append_table, read_versioned_table, replace_table,
)
from rxatlas.tables import Tables


def test_rerun_appends_with_new_ids(spark, data_dir, scratch_dir):
    t = Tables(spark, str(data_dir / "odd"))
    table = f"{scratch_dir}/provider_county"
    first = loads.load_provider_county(spark, t, table)
    n = first.count()
    assert n == providers.provider_county_rows(t).count()
    low, high, different = first.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert low >= 1 and different == n
    second = loads.load_provider_county(spark, t, table)
    assert second.count() == 2 * n
    assert second.select("id").distinct().count() == 2 * n
    assert second.where(F.col("id") > high).count() == n
    # the same rows twice, apart from the ids
    body = [c for c in second.columns if c != "id"]
    assert second.groupBy(*body).count().where("count != 2").count() == 0


def test_opioid_scrips_ids_unique(spark, data_dir, scratch_dir):
    t = Tables(spark, str(data_dir / "odd"))
    table = f"{scratch_dir}/opioid_scrips"
    loads.load_opioid_scrips(spark, t, table)
    both = loads.load_opioid_scrips(spark, t, table)
    assert both.select("id").distinct().count() == both.count()
    assert both.schema["total_drug_cost"].dataType.simpleString() == "decimal(18,2)"


def test_create_if_absent_keeps_existing(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert create_table_if_absent(spark, path, loads.PROVIDER_COUNTY_SCHEMA)
    assert not create_table_if_absent(spark, path, loads.PROVIDER_COUNTY_SCHEMA)
    assert read_append_table(spark, path, loads.PROVIDER_COUNTY_SCHEMA).count() == 0


def test_overwrite_keeps_one_copy(spark, data_dir, scratch_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    table = f"{scratch_dir}/pc"
    for _ in range(3):
        got = loads.replace_provider_county(spark, t, table)
    assert got.count() == providers.provider_county_rows(t).count()
    assert got.select("id").distinct().count() == got.count()


def test_failed_replace_leaves_previous_version(spark, scratch_dir):
    table = f"{scratch_dir}/v"
    replace_table(spark, spark.range(5), table)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    try:
        replace_table(spark, failing, table)
    except Exception:
        pass
    assert read_versioned_table(spark, table).count() == 5
    replace_table(spark, spark.range(3), table)
    assert read_versioned_table(spark, table).count() == 3


def test_known_version_skips_a_failed_attempt_and_records_the_batch(spark, scratch_dir):
    table = f"{scratch_dir}/s"
    assert committed(spark, table) == (None, None)
    v1 = replace_table(spark, spark.range(5), table, batch=0, after=0)
    assert committed(spark, table) == (v1, 0)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    try:
        replace_table(spark, failing, table, batch=1, after=v1)
    except Exception:
        pass
    assert committed(spark, table) == (v1, 0)
    v2 = replace_table(spark, spark.range(3), table, batch=1, after=v1)
    assert v2 > v1 + 1  # the folder of the failed attempt is left alone, not reused
    assert committed(spark, table) == (v2, 1)
    assert read_versioned_table(spark, table).count() == 3
    assert read_versioned_table(spark, table, v1).count() == 5


def test_serial_ids_follow_npi(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.01"))
    ids = loads.provider_serial_ids(t, start=100).orderBy("npi").toPandas()
    assert list(ids["id"]) == list(range(101, 101 + len(ids)))
