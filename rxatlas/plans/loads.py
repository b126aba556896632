"""Loading the enriched provider and prescription tables.

Both tables carry an ``id`` that no other row of the table has. Rows are numbered as they are written,
without sorting them. A rerun of an append load adds the rows again with new ids;
``replace_provider_county`` swaps the whole table atomically instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.plans.providers import PROVIDER_COLUMNS, opioid_scrips_rows, provider_county_rows
from rxatlas.sources.tables import append_with_ids, read_append_table, read_versioned_table, replace_table, with_fresh_ids
from rxatlas.operators.ids import add_serial_id
from rxatlas.tables import Tables

# Declared column types of the two loaded tables (text lengths are not enforced).
PROVIDER_COUNTY_SCHEMA = (
    "id BIGINT, npi BIGINT, provider_lname STRING, provider_fname STRING, nppes_credentials STRING, "
    "provider_city STRING, provider_state STRING, provider_zip5 STRING, specialty_desc STRING, "
    "provider_county STRING, county_pop BIGINT"
)
OPIOID_SCRIPS_SCHEMA = (
    "id BIGINT, generic_name STRING, opioid STRING, long_acting STRING, total_claim_count BIGINT, "
    "total_drug_cost DECIMAL(18,2), npi BIGINT, provider_lname STRING, provider_fname STRING, "
    "nppes_credentials STRING, provider_city STRING, provider_state STRING, provider_zip5 STRING, "
    "specialty_desc STRING, provider_county STRING, county_pop BIGINT"
)


def load_provider_county(spark: SparkSession, t: Tables, table_path: str) -> DataFrame:
    """Append every prescriber with its county (``provider_county_rows``) to the table; return the table."""
    rows = provider_county_rows(t)
    append_with_ids(spark, rows, table_path, PROVIDER_COUNTY_SCHEMA)
    return read_append_table(spark, table_path, PROVIDER_COUNTY_SCHEMA)


def load_opioid_scrips(spark: SparkSession, t: Tables, table_path: str) -> DataFrame:
    """Append the enriched opioid prescription rows (``opioid_scrips_rows``) to the table; return the table."""
    rows = opioid_scrips_rows(t)
    append_with_ids(spark, rows, table_path, OPIOID_SCRIPS_SCHEMA)
    return read_append_table(spark, table_path, OPIOID_SCRIPS_SCHEMA)


def replace_provider_county(spark: SparkSession, t: Tables, table_path: str) -> DataFrame:
    """Rebuild the provider county table as a new version; readers switch to it only when complete."""
    rows = with_fresh_ids(provider_county_rows(t))
    replace_table(spark, rows.select("id", *PROVIDER_COLUMNS), table_path)
    return read_versioned_table(spark, table_path)


def provider_serial_ids(t: Tables, start: int = 0) -> DataFrame:
    """Dense ids in npi order for every prescriber, continuing after ``start``."""
    return add_serial_id(t.prescriber.select("npi"), ["npi"], start=start, name="id").select(
        F.col("id").cast("bigint").alias("id"), "npi"
    )
