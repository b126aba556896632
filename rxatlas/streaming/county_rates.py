"""County opioid rates kept current while prescription rows arrive.

New prescription files land in a folder. Each micro-batch is handled as a small batch job:

1. its rows meet the broadcast opioid catalogue and are summed per prescriber (partial
   aggregation first, so a prescriber holding a third of the batch is still one row per task);
2. the per-prescriber sums meet the prescriber-to-county table (stored once when the query
   starts; restart the query to pick up a new prescriber file). The sums are the side that is
   broadcast, after a size check, so the county table, which grows with the prescriber count,
   is scanned but never shuffled per batch; a batch too large for that is joined by shuffle;
3. the per-county sums of the batch are added to the running totals, which are the previous
   version of the result table (one row per county), and the complete result is written as a
   new version (``rxatlas.sources.tables.replace_table``), so readers always see a whole result.

Exactly once: the batch id is committed with each version. A batch that is replayed after a
stop (Spark replays the last batch if it had not recorded it as done) finds its id already
committed and is skipped, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxatlas.functions.rates import rate_per
from rxatlas.operators.joins import join_checked
from rxatlas.operators.materialize import materialize
from rxatlas.plans.crosswalk import zip_to_county
from rxatlas.plans.prescribing import RATE_COLUMNS, opioid_catalogue, prescriber_counties
from rxatlas.sources.tables import committed, path_exists, read_versioned_table, replace_table
from rxatlas.tables import ANY_AGE, SCHEMAS, Tables


def prescription_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Prescription rows from the Parquet files landing under ``source`` (a folder or a glob)."""
    # files with old timestamps (copies, backfills) count too: without this, those a week older than the newest are skipped
    reader = spark.readStream.schema(SCHEMAS["prescription"]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_county_rate_stream(t: Tables, rows: DataFrame, table_path: str, checkpoint: str,
                             state: str = "TN", available_now: bool = True) -> StreamingQuery:
    """Start the streaming query; ``rows`` is a streaming DataFrame of prescription rows.

    ``available_now`` processes what has landed and stops; otherwise the query keeps running.
    ``table_path`` and ``checkpoint`` belong together: batch ids restart with a new checkpoint
    folder, so starting a table that already holds batches with an unused checkpoint folder raises
    ``ValueError`` instead of skipping the new batches as already applied.
    """
    spark = t.spark
    catalogue = opioid_catalogue(t)
    # the prescriber-to-county lookup is static: computed once here, not in every micro-batch
    counties = materialize(prescriber_counties(t, zip_to_county(t, state)))
    attributes = t.fips_county.select("fipscounty", "county", "state").join(
        t.population.select("fipscounty", "population"), "fipscounty"
    )

    # the log is read once per query start; from then on this query is the table's only writer
    # and tracks its own last version and batch (publish runs on the driver, one batch at a time)
    version, done = committed(spark, table_path)
    if done is not None and not path_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{table_path} holds batches of another stream checkpoint than {checkpoint}")
    known = {"version": version, "batch": done}

    def publish(batch: DataFrame, batch_id: int) -> None:
        if known["batch"] is not None and batch_id <= known["batch"]:
            return
        # kept for the size check and the join of this batch only, then released; the batch's
        # files are replayed unchanged if a lost executor forces a recomputation
        per_npi = (
            batch.select("npi", "drug_name", "total_claim_count")
            .join(F.broadcast(catalogue), "drug_name")
            .groupBy("npi")
            .agg(F.sum(F.col("total_claim_count") * F.col("mult")).alias("tot_opioid_scripts"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            added = join_checked(counties, per_npi, "npi").select("fipscounty", "tot_opioid_scripts")
            if known["version"] is not None:
                previous = read_versioned_table(spark, table_path, known["version"])
                added = previous.select("fipscounty", "tot_opioid_scripts").unionByName(added)
            totals = added.groupBy("fipscounty").agg(F.sum("tot_opioid_scripts").alias("tot_opioid_scripts"))
            result = (
                F.broadcast(totals).join(attributes, "fipscounty")
                .withColumn("scripts_per_10k", rate_per("tot_opioid_scripts", "population", 10000, 6))
                .select(*RATE_COLUMNS)
            )
            known["version"] = replace_table(spark, result, table_path, batch=batch_id, after=known["version"] or 0)
            known["batch"] = batch_id
        finally:
            per_npi.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
