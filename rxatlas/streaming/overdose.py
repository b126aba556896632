"""Current overdose counts kept up to date as death reports arrive, in any order.

Each (fipscounty, year) keeps its latest report (the larger count on equal times) and the number
of distinct reports. Exact repeats are dropped by a deduplication step whose state holds one key
per distinct report; there is deliberately no watermark, because a report arriving years late
must still replace the count. The state therefore grows with the number of distinct reports
(counties x years x revisions), not with time.

After every batch the complete result is written as a new table version; restarting with the
same checkpoint resumes after the last committed batch without losing or double counting reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxatlas.sources.tables import committed, replace_table
from rxatlas.tables import ANY_AGE, SCHEMAS

COLUMNS = ["fipscounty", "year", "overdose_deaths", "reported_at", "n_reports"]


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Death reports from the Parquet files landing under ``source`` (a folder or a glob)."""
    # files with old timestamps (copies, backfills) count too: without this, those a week older than the newest are skipped
    reader = spark.readStream.schema(SCHEMAS["overdose_deaths"]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_current_reports_stream(spark: SparkSession, reports: DataFrame, table_path: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the streaming query over ``reports`` (a streaming DataFrame of death reports)."""
    current = (
        reports.select("fipscounty", "year", "overdose_deaths", "reported_at")
        .dropDuplicates(["fipscounty", "year", "overdose_deaths", "reported_at"])
        .groupBy("fipscounty", "year")
        .agg(
            F.max(F.struct("reported_at", "overdose_deaths")).alias("latest"),
            F.count(F.lit(1)).alias("n_reports"),
        )
        .select(
            "fipscounty",
            "year",
            F.col("latest.overdose_deaths").alias("overdose_deaths"),
            F.col("latest.reported_at").alias("reported_at"),
            "n_reports",
        )
    )

    # the table log is read once per query start; this query then tracks its own last version
    known = {"version": committed(spark, table_path)[0] or 0}

    def publish(batch: DataFrame, batch_id: int) -> None:
        known["version"] = replace_table(spark, batch.select(*COLUMNS), table_path, batch=batch_id,
                                         after=known["version"])

    writer = current.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
