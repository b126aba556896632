"""Group and grand totals placed beside each row.

An unpartitioned window (``sum(x) over ()``) moves its whole input into one task. Grand totals are
instead computed as a one-row aggregate (partial sums run in every task) and broadcast back; the
broadcast side has exactly one row, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_grand_totals(df: DataFrame, *aggs: Column) -> DataFrame:
    """Add the columns of ``df.agg(*aggs)`` (one row) to every row of ``df``.

    The one-row aggregate is matched on a constant key and broadcast, so each task of ``df`` just
    appends the same values; nothing of ``df`` moves.
    """
    return with_row(df, df.agg(*aggs))


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (a global aggregate: exactly one row) to every row of ``df``."""
    key = "_totals_key"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(one_row.withColumn(key, F.lit(0))), key).drop(key)


def with_group_totals(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Add per-group aggregates to each row by aggregating and joining back on ``keys``.

    NULL keys form their own group, as in SQL GROUP BY and window partitions.
    """
    totals = df.groupBy(*keys).agg(*aggs)
    cond = [df[k].eqNullSafe(totals[k]) for k in keys]
    joined = df.join(totals, cond, "inner")
    return joined.select(df["*"], *[totals[c] for c in totals.columns if c not in keys])
