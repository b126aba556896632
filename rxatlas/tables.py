"""Declared schemas of the input tables and a lazy bundle that reads them from one folder.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of part files). Reading
with a declared schema keeps column types stable across deliveries (FIPS and ZIP codes stay
zero-padded text, money stays decimal) and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Age up to which a stream reads files that land late: a hundred years.
ANY_AGE = "36500d"

SCHEMAS: dict[str, str] = {
    # the fact: one row per reported prescriber and brand name, as delivered (repeats included)
    "prescription": (
        "npi BIGINT, drug_name STRING, total_claim_count BIGINT, total_day_supply BIGINT, "
        "total_drug_cost DECIMAL(18,2), bene_count BIGINT"
    ),
    # a separate delivery with one row per year, prescriber and brand name
    "prescription_yearly": (
        "year INT, npi BIGINT, drug_name STRING, total_claim_count BIGINT, total_day_supply BIGINT, "
        "total_drug_cost DECIMAL(18,2), bene_count BIGINT"
    ),
    "prescriber": (
        "npi BIGINT, nppes_provider_last_org_name STRING, nppes_provider_first_name STRING, "
        "nppes_credentials STRING, nppes_provider_city STRING, nppes_provider_state STRING, "
        "nppes_provider_zip5 STRING, specialty_description STRING, nppes_entity_code STRING"
    ),
    # drug_name is not unique: a brand may have several generic rows, even with different flags
    "drug": (
        "drug_name STRING, generic_name STRING, opioid_drug_flag STRING, "
        "long_acting_opioid_drug_flag STRING, antibiotic_drug_flag STRING, antipsychotic_drug_flag STRING"
    ),
    # ZIP to county crosswalk: many-to-many, one row per ZIP and overlapping county
    "zip_fips": (
        "zip STRING, fipscounty STRING, res_ratio DOUBLE, bus_ratio DOUBLE, oth_ratio DOUBLE, tot_ratio DOUBLE"
    ),
    "fips_county": "fipscounty STRING, county STRING, state STRING",
    "population": "fipscounty STRING, population BIGINT",
    "overdose_deaths": "fipscounty STRING, year INT, overdose_deaths BIGINT, reported_at TIMESTAMP",
    "cbsa": "cbsa STRING, cbsaname STRING, fipscounty STRING",
    "county_shapes": (
        "geoid STRING, statefp STRING, countyfp STRING, name STRING, namelsad STRING, name_upper STRING, "
        "pop_2019 BIGINT, aland BIGINT, awater BIGINT, geometry ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>, srid INT"
    ),
    "county_region": "county_name STRING, tdot_region INT, tdot_code INT, emw_region STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the bundle with its declared schema (or the stored one if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """The input tables of one delivery, read lazily and at most once per bundle.

    ``Tables(spark, folder).prescription`` is a DataFrame over ``folder/prescription.parquet``.
    ``Tables.from_frames`` wraps DataFrames built elsewhere (a stream, a test fixture).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle in which the given tables are replaced."""
        return Tables(self.spark, self.folder, {**self._frames, **frames})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} is not in this bundle")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
