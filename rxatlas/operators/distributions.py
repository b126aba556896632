"""Chances and means of standard distributions that Spark has no functions for.

They are for small tables, such as one row for each drug; the columns are evaluated in Arrow batches.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _beta_tail(x: float, a: float, b: float) -> float:
    """The regularised incomplete beta function by its continued fraction, for x below (a + 1) / (a + b + 2)."""
    tiny, c, d = 1e-300, 1.0, 1 / (1 - (a + b) * x / (a + 1) or 1e-300)
    total = d
    for m in range(1, 10_000):
        for top in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / (1 + top * d or tiny)
            c = 1 + top / c or tiny
            total *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) * total / a


def two_sided_t(t: float, freedom: float) -> float:
    """The chance that Student's t is at least as far from 0 as ``t``."""
    if math.isinf(t):
        return 0.0
    x, a, b = freedom / (freedom + t * t), freedom / 2, 0.5
    if t == 0:
        return 1.0
    return _beta_tail(x, a, b) if x < (a + 1) / (a + b + 2) else 1 - _beta_tail(t * t / (freedom + t * t), b, a)


@F.pandas_udf(DoubleType())
def correlation_p_value(r: pd.Series, n: pd.Series) -> pd.Series:
    """The two-sided chance of a correlation as strong as ``r`` among ``n`` unrelated pairs; NULL without ``r``."""
    return pd.Series([
        None if pd.isna(x) else 0.0 if abs(x) >= 1 else two_sided_t(x * math.sqrt((k - 2) / (1 - x * x)), k - 2) for x, k in zip(r, n)
    ], dtype="float64")


def log_normal_tail(z: float) -> float:
    """The logarithm of the chance that a standard normal value is below ``z``, also far out in the tail."""
    if z > -30:
        return math.log(0.5 * math.erfc(-z / math.sqrt(2)))
    return -z * z / 2 - math.log(-z * math.sqrt(2 * math.pi)) + math.log1p(-1 / z**2 + 3 / z**4)
