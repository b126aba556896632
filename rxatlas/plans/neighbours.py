"""Which counties border on each other, and whether overdose death rates cluster among neighbours.

Boundaries come from different surveys and don't meet exactly, so counties are neighbours if the gap between them is
small. Boundaries are cut into short pieces, which are dealt to the cells of a grid. Two pieces that
are close enough share a cell, so only those are compared. A county that lies wholly inside another one has no
boundary near it; for that, a point of each of its parts is tested against the rings of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.operators.materialize import materialize
from rxatlas.plans.deaths import overdose_metrics
from rxatlas.tables import Tables

#: Blocks of random deals, and deals in each.
BLOCKS, DEALS = 200, 100


def boundary_edges(shapes: DataFrame) -> DataFrame:
    """The edges of all rings: ``geoid``, ``shape`` (tells apart several rows of a county), ``part``, ``ring`` (0 is the outer one) and both ends."""
    rings = (
        shapes.select("geoid", F.xxhash64("geometry").alias("shape"), "geometry").dropDuplicates(["geoid", "shape"])
        .select("geoid", "shape", F.posexplode("geometry").alias("part", "rings"))
        .select("geoid", "shape", "part", F.posexplode("rings").alias("ring", "vertices"))
    )
    n = F.size("vertices")
    ends = F.arrays_zip(F.slice("vertices", 1, n - 1).alias("p"), F.slice("vertices", 2, n - 1).alias("q"))
    edges = rings.where(n > 1).select("geoid", "shape", "part", "ring", F.posexplode(ends).alias("place", "edge"))
    return edges.select(
        "geoid", "shape", "part", "ring", "place",
        *[F.col(f"edge.{end}")[i].alias(f"{axis}{k}") for k, end in enumerate("pq") for i, axis in enumerate("xy")],
    )


def boundary_pieces(edges: DataFrame, longest: float) -> DataFrame:
    """The edges cut into pieces no longer than ``longest``; neighbouring pieces share their ends exactly."""
    n = F.greatest(F.lit(1), F.ceil(F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")) / longest)).cast("int")
    cut = edges.withColumn("_n", n).withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n"))))

    def at(axis: str, k: Column) -> Column:
        share = k / F.col("_n")
        return F.col(f"{axis}0") * (1 - share) + F.col(f"{axis}1") * share

    ends = {f"{axis}{e}": at(axis, F.col("_k") - 1 + e) for axis in "xy" for e in (0, 1)}
    return cut.select("geoid", "shape", "part", "ring", "place", *[c.alias(name) for name, c in ends.items()])


def _cells(axis: str, cell: float, margin: float) -> Column:
    """Rows or columns of the grid that a piece comes within ``margin`` of."""
    low, high = (f(f"{axis}0", f"{axis}1") for f in (F.least, F.greatest))
    return F.explode(F.sequence(F.floor((low - margin) / cell), F.floor((high + margin) / cell)))


def _to_piece(x: str, y: str, p: str) -> Column:
    """Distance from a point to the piece whose ends have the prefix ``p``."""
    dx, dy = F.col(f"{p}x1") - F.col(f"{p}x0"), F.col(f"{p}y1") - F.col(f"{p}y0")
    px, py = F.col(x) - F.col(f"{p}x0"), F.col(y) - F.col(f"{p}y0")
    along = F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(px * dx + py * dy, dx * dx + dy * dy))), F.lit(0.0))
    return F.hypot(px - along * dx, py - along * dy)


def _side(p: str, x: str, y: str) -> Column:
    """On which side of the line through a piece a point lies."""
    ax, ay = F.col(f"{p}x0"), F.col(f"{p}y0")
    return F.signum((F.col(f"{p}x1") - ax) * (F.col(y) - ay) - (F.col(f"{p}y1") - ay) * (F.col(x) - ax))


def piece_gap() -> Column:
    """Distance between the pieces with the prefixes ``a_`` and ``b_``; 0 if they cross."""
    cross = (_side("a_", "b_x0", "b_y0") * _side("a_", "b_x1", "b_y1") < 0) & (_side("b_", "a_x0", "a_y0") * _side("b_", "a_x1", "a_y1") < 0)
    ends = [_to_piece(f"{p}x{e}", f"{p}y{e}", q) for p, q in (("a_", "b_"), ("b_", "a_")) for e in (0, 1)]
    return F.when(cross, 0.0).otherwise(F.least(*ends))


def counties_inside(edges: DataFrame, pieces: DataFrame, cell: float) -> DataFrame:
    """``inner`` and ``geoid`` where a part of the county ``inner`` begins inside the region of another county.

    A line from the part's first point towards greater x crosses a ring around the point an odd number of times. Points
    meet only the pieces at their height.
    """
    points = edges.where("ring = 0 AND place = 0").select(
        F.col("geoid").alias("inner"), F.struct("shape", "part").alias("point"), F.col("x0").alias("px"), F.col("y0").alias("py"), F.floor(F.col("y0") / cell).alias("row")
    )
    met = points.join(pieces.withColumn("row", _cells("y", cell, 0.0)), "row").where("inner != geoid AND (y0 <= py) != (y1 <= py)")
    right = F.col("x0") + (F.col("py") - F.col("y0")) / (F.col("y1") - F.col("y0")) * (F.col("x1") - F.col("x0")) > F.col("px")
    rings = met.where(right).groupBy("inner", "point", "geoid", "shape", "part", "ring").agg((F.count("*") % 2 == 1).alias("around")).where("around")
    return rings.groupBy("inner", "point", "geoid", "shape", "part").agg(F.max("ring").alias("deepest")).where("deepest = 0").select("inner", "geoid")


def county_neighbours(t: Tables, reach: float = 1000.0) -> DataFrame:
    """Pairs of counties with a ``gap`` of at most ``reach`` between their regions, in the units of the stored boundaries.

    Each pair comes twice, once from either side. The gap is 0 where regions touch or overlap. A county in another's hole is measured to the
    edge of the hole. Counties without a boundary have no row.
    """
    edges = materialize(boundary_edges(t.county_shapes))
    length = edges.agg(F.avg(F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))).first()[0]
    cell = max(float(reach), 2 * (length or 0.0)) or 1.0
    pieces = boundary_pieces(edges, cell)
    dealt = pieces.withColumn("column", _cells("x", cell, reach / 2)).withColumn("row", _cells("y", cell, reach / 2))
    a, b = (dealt.select("column", "row", *[F.col(c).alias(f"{p}_{c}") for c in ("geoid", "x0", "y0", "x1", "y1")]) for p in "ab")
    near = a.join(b, ["column", "row"]).where("a_geoid < b_geoid").select(F.col("a_geoid").alias("a"), F.col("b_geoid").alias("b"), piece_gap().alias("gap"))
    inside = counties_inside(edges, pieces, cell).select(F.least("inner", "geoid").alias("a"), F.greatest("inner", "geoid").alias("b"), F.lit(0.0).alias("gap"))
    gaps = near.where(F.col("gap") <= reach).union(inside).groupBy("a", "b").agg(F.min("gap").alias("gap"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("geoid"), F.col("b").alias("neighbour")), F.struct(F.col("b").alias("geoid"), F.col("a").alias("neighbour"))))
    return gaps.select(sides.alias("s"), "gap").select("s.geoid", "s.neighbour", "gap")


def death_rate_clustering(t: Tables, state: str = "TN", reach: float = 1000.0) -> DataFrame:
    """Moran's I of the county death rates of each year, with the chance of one as high if rates were dealt out at random.

    Only counties with a rate and a neighbour that has one count. The chance comes from 20,000 random deals, which are spread over the
    cluster; each is an order of the counties by a hash, so that every run gives the same result. A year's counties, whose number is
    bounded by geography, are one row. Both figures are NULL if all rates are equal.
    """
    rates = overdose_metrics(t, state).where("od_per10000_1yr IS NOT NULL").select("year", "fipscounty", F.col("od_per10000_1yr").alias("rate")).distinct()
    pairs = county_neighbours(t, reach).select(F.col("geoid").try_cast("bigint").alias("fipscounty"), F.col("neighbour").try_cast("bigint").alias("other"))
    other = rates.select("year", F.col("fipscounty").alias("other"))
    links = materialize(rates.join(pairs, "fipscounty").join(other, ["year", "other"]))
    county = F.struct("fipscounty", "rate")
    years = links.groupBy("year").agg(
        F.array_sort(F.collect_set(county)).alias("counties"), F.array_sort(F.collect_set(F.when(F.col("fipscounty") < F.col("other"), F.struct("fipscounty", "other")))).alias("pairs")
    )
    place = lambda code: F.array_position("counties.fipscounty", code).cast("int") - 1
    mean = F.aggregate("counties", F.lit(0.0), lambda total, c: total + c["rate"]) / F.size("counties")
    years = materialize(years.select(
        "year", F.size("counties").cast("bigint").alias("n"), F.size("pairs").cast("bigint").alias("neighbour_pairs"),
        F.transform("counties", lambda c: c["rate"] - mean).alias("d"),
        F.transform("pairs", lambda p: F.struct(place(p["fipscounty"]).alias("i"), place(p["other"]).alias("j"))).alias("pairs"),
        (F.array_min("counties.rate") < F.array_max("counties.rate")).alias("varies"),
    ))
    together = lambda d: F.aggregate("pairs", F.lit(0.0), lambda total, p: total + F.get(d, p["i"]) * F.get(d, p["j"]))
    squares = F.aggregate("d", F.lit(0.0), lambda total, x: total + x * x)
    real = years.withColumns({"real": together(F.col("d")), "squares": squares})
    deals = (
        real.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(BLOCKS)))).repartition("year", "block")
        .withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(DEALS))))
        .withColumn("dealt", F.array_sort(F.transform("d", lambda x, i: F.struct(F.xxhash64("block", "deal", i).alias("order"), x.alias("d")))))
        .withColumn("dealt", F.col("dealt.d"))
    )
    as_high = together(F.col("dealt")) >= F.col("real") - 1e-9 * F.col("squares")  # equal but for rounding counts
    chances = deals.groupBy("year").agg(F.avg(as_high.cast("double")).alias("chance"))
    index = F.col("n") / F.col("neighbour_pairs") * F.col("real") / F.col("squares")
    return real.join(chances, "year").select(
        "year", "n", "neighbour_pairs", F.when(F.col("varies"), index).alias("moran_i"), F.when(F.col("varies"), F.col("chance")).alias("p_value")
    )
