"""Rates and rounding as column expressions.

Report rates are ratios of integer counts (claims, deaths, providers, residents) rounded half up
(ties away from zero) to a fixed number of decimals. Going through floating point, or through a
decimal division that Spark shortens when precision runs out, can round the wrong way, e.g. 7
deaths in 30,001 residents is 2.333256 per 10,000 and not 2.333000. These helpers round from the
exact quotient with integer arithmetic on ``DECIMAL(38,0)``, which stays inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_per(num, den, per: int = 10000, digits: int = 6) -> Column:
    """``num / den * per`` rounded half up (away from zero) to ``digits`` decimals, as a double.

    ``num`` and ``den`` are integer counts. The result is NULL when ``den`` is NULL or not positive,
    or when ``num`` is NULL: a zero population yields no rate instead of aborting the job. More than 6
    decimals would be cut off by the last decimal division, and raise ``ValueError``.
    """
    if digits > 6:
        raise ValueError("rates have at most 6 decimals")
    n = _col(num).cast(_WHOLE)
    d = _col(den).cast(_WHOLE)
    scale = 10**digits
    # floor((2|n|*per*10^digits + d) / 2d) is |n|/d*per*10^digits rounded half up. The floor is
    # taken as (a - a mod b) / b, an exact decimal division (no 64-bit intermediate to overflow).
    a = F.abs(n) * F.lit(2 * per * scale).cast(_WHOLE) + d
    b = d * F.lit(2).cast(_WHOLE)
    magnitude = (a - a % b) / b
    value = (magnitude / F.lit(scale).cast(_WHOLE)).cast("double")
    return F.when(d > 0, F.when(n < 0, -value).otherwise(value))


def percent_of(part, whole, digits: int = 2) -> Column:
    """Percentage share ``part / whole * 100`` of integer counts, rounded half up; NULL on a zero whole."""
    return rate_per(part, whole, per=100, digits=digits)


def ratio(num, den) -> Column:
    """Unrounded true division as a double; NULL when the divisor is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c, digits: int) -> Column:
    """Round a double to ``digits`` decimals the way pandas and NumPy do: scale, round to even, unscale."""
    factor = float(10**digits)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)
