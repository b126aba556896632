"""Dense serial ids in a chosen order, without numbering all rows in one task.

``row_number()`` over an unpartitioned window sorts every row in a single task. Here the rows are
range-partitioned on the order (Spark samples the keys to balance the ranges), sorted inside each
partition, and numbered locally; a tiny table of per-partition row counts gives each partition
its offset. The numbered rows are materialised once (checkpoint in the shared folder) before
the counts are taken, so the counts and the rows always describe the same partitioning.

Including enough columns in the order to make it total (ties are then identical rows) makes the
ids deterministic, which also keeps a recomputed task consistent after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.operators.materialize import materialize


def _asc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def add_serial_id(df: DataFrame, order: Sequence, start: int = 0, name: str = "id",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position of the row in ``order`` (ascending, NULLs last).

    ``start`` is typically the highest id already in use, so appended ids continue the sequence.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [_asc(c) for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        )
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.lit(start) + F.col("_before") + F.col("_pos") + 1).drop(
        "_part", "_pos", "_before"
    )
