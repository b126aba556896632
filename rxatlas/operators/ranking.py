"""Ranking within groups.

The ZIP lookup keeps, for each ZIP, the rows whose ratio ranks first. SQL's RANK keeps ties, and a
descending sort in the source database ranks NULL first, so a NULL ratio wins its ZIP. Spark sorts
NULL last when descending, so the NULL order is always stated explicitly here.

``rank() ... where rank = 1`` is planned by Catalyst as a ``WindowGroupLimit`` before and after
the shuffle, so only the leading rows of each group travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def _order(order: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(order)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def rank_within(df: DataFrame, keys, order: str, descending: bool = True, nulls_first: bool = True,
                name: str = "rnk") -> DataFrame:
    """Add SQL ``RANK()`` of ``order`` within each ``keys`` group (ties share a rank)."""
    w = Window.partitionBy(*_keys(keys)).orderBy(_order(order, descending, nulls_first))
    return df.withColumn(name, F.rank().over(w))


def top_with_ties(df: DataFrame, keys, order: str, descending: bool = True, nulls_first: bool = True) -> DataFrame:
    """Keep every row of each group whose ``order`` value ranks first; equal values all stay."""
    return rank_within(df, keys, order, descending, nulls_first, "_rank").where(F.col("_rank") == 1).drop("_rank")


def top_one(df: DataFrame, keys, order: str, tie_break: Sequence[str], descending: bool = True,
            nulls_first: bool = True) -> DataFrame:
    """Keep exactly one row per group: the first by ``order``, ties resolved by ascending ``tie_break``."""
    w = Window.partitionBy(*_keys(keys)).orderBy(
        _order(order, descending, nulls_first), *[F.col(c).asc_nulls_last() for c in tie_break]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
