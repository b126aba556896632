"""Join helpers for sides whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.materialize import materialize

# Largest number of rows sent to every task as a broadcast; above it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it proves to hold at most ``max_rows``.

    ``small`` should have few and narrow columns and be cheap to evaluate (already materialised or a short
    plan over small data): it is counted once, in its own partitions, of which only the counts travel.
    Beyond the limit the join is left to the optimizer, which shuffles both sides.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def missing_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key`` in ``rows`` that ``known`` lacks.

    Only distinct keys are shuffled, and the result is stored once, so that sizing it and joining it do
    not each read ``rows`` again.
    """
    return materialize(rows.select(key).distinct().join(known.select(key), key, "left_anti"))


def key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """How many distinct ``key`` values both sides share and how many each has alone (one row)."""
    a = left.select(key).distinct().withColumn("_l", F.lit(True))
    b = right.select(key).distinct().withColumn("_r", F.lit(True))
    both = a.join(b, key, "full_outer")
    return both.agg(
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("matched"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias("left_only"),
        F.count_if(F.col("_l").isNull() & F.col("_r").isNotNull()).alias("right_only"),
    )
