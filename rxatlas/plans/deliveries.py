"""Loading yearly prescription deliveries: drug names in the catalogue's spelling, and a quarantine for what matches nothing.

A delivery writes one folder with two tables, ``status=accepted`` and ``status=quarantined``, both divided by
year. Loading replaces the years that are delivered, in both tables and in one write, and leaves other years
alone. A row of NULLs stands in each delivered year, so that a year is replaced even when no row is left
for one of the tables; the readers leave it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.operators.joins import join_checked, missing_keys
from rxatlas.tables import Tables

MEASURES = "total_claim_count BIGINT, total_day_supply BIGINT, total_drug_cost DECIMAL(18,2), bene_count BIGINT"
STORED = f"npi BIGINT, drug_name STRING, opioid STRING, {MEASURES}, reason STRING, year INT"
CLAIM_COLUMNS = ["year", "npi", "drug_name", "opioid", "total_claim_count", "total_day_supply", "total_drug_cost", "bene_count"]


def name_key(name: str) -> Column:
    """What two spellings of a drug name share."""
    return F.lower(F.trim(F.col(name)))


def drug_names(t: Tables) -> DataFrame:
    """One row per drug name whatever its spelling: ``name_key``, its ``spellings``, and whether any is an ``opioid``."""
    return t.drug.groupBy(name_key("drug_name").alias("name_key")).agg(
        F.array_sort(F.collect_set("drug_name")).alias("spellings"),
        F.coalesce(F.bool_or(F.col("opioid_drug_flag") == "Y"), F.lit(False)).alias("is_opioid"),
    )


def classified_claims(t: Tables) -> DataFrame:
    """Every yearly row with ``opioid`` and ``reason``: why it is rejected, or NULL if it is accepted.

    Rows stay where they are: they meet the catalogue, which is bounded by the list of drugs, and the few ids without a prescriber.
    """
    rows = t.prescription_yearly.withColumn("name_key", name_key("drug_name")).join(F.broadcast(drug_names(t)), "name_key", "left")
    orphans = missing_keys(t.prescription_yearly, t.prescriber, "npi").withColumn("_orphan", F.lit(True))
    rows = join_checked(rows, orphans, "npi", "left")
    no_drug, no_prescriber = F.col("spellings").isNull(), F.col("_orphan").isNotNull() | F.col("npi").isNull()
    reason = F.when(no_drug & no_prescriber, "both").when(no_drug, "no_drug").when(no_prescriber, "no_prescriber")
    own = F.array_contains("spellings", F.col("drug_name"))
    return rows.withColumn("reason", reason).withColumns({
        "drug_name": F.when(F.col("reason").isNotNull() | own, F.col("drug_name")).otherwise(F.col("spellings")[0]),
        "opioid": F.when(F.col("reason").isNull(), F.when(F.col("is_opioid"), "Y").otherwise("N")),
    }).select(*CLAIM_COLUMNS, "reason")


def load_yearly_claims(t: Tables, path: str) -> None:
    """Write the delivery to the tables below ``path``, in place of what they hold for its years."""
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    rows = classified_claims(t).withColumn("status", status)
    delivered = t.prescription_yearly.select("year").distinct()
    stand_in = delivered.select("year", F.explode(F.array(F.lit("accepted"), F.lit("quarantined"))).alias("status"))
    rows.unionByName(stand_in, allowMissingColumns=True).write.partitionBy("status", "year").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def accepted_claims(spark: SparkSession, path: str) -> DataFrame:
    """The accepted rows of all years loaded so far."""
    return spark.read.schema(STORED).parquet(f"{path}/status=accepted").where("opioid IS NOT NULL").select(*CLAIM_COLUMNS)


def quarantined_claims(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows of all years loaded so far, as delivered, each with its ``reason``."""
    stored = spark.read.schema(STORED).parquet(f"{path}/status=quarantined").where("reason IS NOT NULL")
    return stored.select(*[c for c in CLAIM_COLUMNS if c != "opioid"], "reason")
