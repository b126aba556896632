"""Continuous colour ramps as column expressions, for choropleth maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ColorBrewer "Blues", six classes, light to dark.
BLUES_6 = ["#eff3ff", "#c6dbef", "#9ecae1", "#6baed6", "#3182bd", "#08519c"]
# Fill and opacity of a county whose value is exactly zero, and the opacity of the others.
ZERO_FILL = "#9b9b9b"
ZERO_OPACITY = 0.25
FILL_OPACITY = 0.75


def _rgb(hex_colour: str) -> tuple[int, int, int]:
    h = hex_colour.lstrip("#")
    return int(h[0:2], 16), int(h[2:4], 16), int(h[4:6], 16)


def ramp_colour(value, lo, hi, stops: list[str] = BLUES_6) -> Column:
    """Hex colour of ``value`` on stops spread evenly from ``lo`` to ``hi``.

    Red, green and blue are interpolated linearly between the two stops around the value and
    rounded half up; when ``lo`` equals ``hi`` the first stop is used.
    """
    v, lo, hi = (F.col(c) if isinstance(c, str) else c for c in (value, lo, hi))
    table = F.array(*[F.array(*[F.lit(ch) for ch in _rgb(s)]) for s in stops])
    segments = len(stops) - 1
    t = (v - lo) / (hi - lo) * segments
    i = F.least(F.greatest(F.floor(t), F.lit(0)), F.lit(segments - 1)).cast("int")
    frac = t - i
    lower, upper = F.element_at(table, i + 1), F.element_at(table, i + 2)
    channels = [F.floor(lower[k] + (upper[k] - lower[k]) * frac + F.lit(0.5)).cast("int") for k in range(3)]
    mixed = F.format_string("#%02x%02x%02x", *channels)
    return F.when(hi == lo, F.lit(stops[0])).otherwise(mixed)


def choropleth_fill(value, lo, hi) -> tuple[Column, Column]:
    """(fill, opacity) of a map value: grey and faint for zero, the ramp otherwise, NULL for NULL."""
    v = F.col(value) if isinstance(value, str) else value
    fill = F.when(v.isNull(), F.lit(None)).when(v == 0, F.lit(ZERO_FILL)).otherwise(ramp_colour(v, lo, hi))
    opacity = F.when(v.isNull(), F.lit(None)).when(v == 0, F.lit(ZERO_OPACITY)).otherwise(F.lit(FILL_OPACITY))
    return fill, opacity.cast("double")
