"""Summary statistics, correlations and least-squares lines as distributed aggregations.

Everything here is a grouped aggregation (partial aggregation in each task, then a small merge),
so no group is ever collected into one task:

* ``describe_numeric`` gives count, mean, sample standard deviation, min, max and quartiles.
  Exact quartiles interpolate between order statistics. They are found without sorting the data
  in one task: values are counted per distinct value, the distinct values are range-partitioned,
  partition totals locate the partition holding each wanted rank, and only those few partitions
  are ordered. ``describe_approx`` uses mergeable sketches instead.
* ``corr_matrix`` and ``ols_by_group`` use co-moment aggregates (``regr_sxx`` and friends) over
  rows where both values are present, and return NULL instead of dividing by a zero variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rxatlas.operators.materialize import materialize

QUARTILES = (0.25, 0.5, 0.75)


def _clean(c: Column) -> Column:
    """A double column with NaN turned into NULL, so NaN counts as missing."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def value_counts(long: DataFrame, key: str = "column_name", value: str = "value",
                 partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values per key with their multiplicity ``_c``, range-partitioned on
    (key, value) and stored with their partition number ``_b`` (checkpointed, so every later
    step sees the same partitioning). A value held by a third of the rows is one row here."""
    n_parts = partitions or max(int(long.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8)
    counts = long.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    return materialize(counts.repartitionByRange(n_parts, key, value).withColumn("_b", F.spark_partition_id()))


def moments_from_counts(tagged: DataFrame, key: str = "column_name", value: str = "value") -> DataFrame:
    """count, mean, sample std, min and max per key from ``value_counts`` (two passes over the
    distinct values: the mean first, then the squared deviations from it)."""
    first = tagged.groupBy(key).agg(
        F.sum("_c").alias("count"),
        (F.sum(F.col(value) * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    spread = tagged.join(F.broadcast(first.select(key, "mean")), key).groupBy(key).agg(
        F.sum(F.col("_c") * (F.col(value) - F.col("mean")) ** 2).alias("_ss")
    )
    return first.join(spread, key).select(
        key, "count", "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
        "min", "max",
    )


def exact_quantiles(tagged: DataFrame, qs: Sequence[float] = QUARTILES, key: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Exact quantiles of ``value`` per ``key`` by linear interpolation (position q*(n-1) from 0).

    ``tagged`` comes from ``value_counts``. Per-partition totals give each partition's first
    rank, which locates the partitions holding the wanted ranks, and only those partitions are
    ordered to read the values off. Returns (key, q, quantile).
    """
    per_bucket = tagged.groupBy(key, "_b").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_start", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    totals = per_bucket.groupBy(key).agg(F.sum("_bc").alias("_n"))

    q_rows = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    targets = totals.select(key, "_n", q_rows).withColumn("_pos", F.col("q") * (F.col("_n") - 1))
    targets = targets.select(
        key, "q", "_pos",
        F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))).alias("_rank"),
    )
    located = targets.join(per_bucket, key).where(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_bc"))
    ).select(key, "q", "_pos", "_rank", "_b", "_start")

    wanted = located.select(key, "_b").distinct()
    running = Window.partitionBy(key, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    in_wanted = (
        tagged.join(F.broadcast(wanted), [key, "_b"], "left_semi")
        .withColumn("_upto", F.sum("_c").over(running))
    )
    picked = located.join(in_wanted, [key, "_b"]).where(
        (F.col("_rank") >= F.col("_start") + F.col("_upto") - F.col("_c"))
        & (F.col("_rank") < F.col("_start") + F.col("_upto"))
    )
    return picked.groupBy(key, "q", "_pos").agg(
        F.min(F.struct("_rank", value)).alias("_lo"), F.max(F.struct("_rank", value)).alias("_hi")
    ).select(
        key,
        "q",
        (F.col("_lo")[value] + (F.col("_hi")[value] - F.col("_lo")[value]) * (F.col("_pos") - F.floor("_pos")))
        .alias("quantile"),
    )


def _moments(c: Column) -> list[Column]:
    return [F.count(c), F.avg(c), F.stddev_samp(c), F.min(c), F.max(c)]


SUMMARY = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _one_row_each(row: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A row for each column, from one row that holds ``_m<i>`` (moments) and ``_q<i>`` (quartiles) of column i."""
    parts = []
    for i, c in enumerate(cols):
        m, q = F.col(f"_m{i}"), F.col(f"_q{i}")
        values = [m["count"], m["mean"], m["std"], m["min"], q[0], q[1], q[2], m["max"]]
        parts.append(F.struct(F.lit(c).alias("column_name"), *[v.alias(n) for v, n in zip(values, SUMMARY)]))
    return row.select(F.inline(F.array(*parts)))


def _moment_struct(c: Column, i: int) -> Column:
    return F.struct(*[v.alias(n) for v, n in zip(_moments(c), ["count", "mean", "std", "min", "max"])]).alias(f"_m{i}")


def describe_small(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``describe_numeric`` for a table of bounded size, such as one row per county: a single exact aggregate."""
    clean = [_clean(F.col(c)) for c in cols]
    quartiles = F.array(*[F.lit(q) for q in QUARTILES])
    return _one_row_each(df.agg(
        *[_moment_struct(c, i) for i, c in enumerate(clean)],
        *[F.percentile(c, quartiles).alias(f"_q{i}") for i, c in enumerate(clean)],
    ), cols)


def describe_approx(df: DataFrame, cols: Sequence[str], k: int = 2000, groups: int = 256) -> DataFrame:
    """``describe_numeric`` with quartiles from mergeable sketches, whose rank error is well below 1% at this ``k``.

    The columns are summed up side by side. Each task gives one sketch for each column; they are merged in up to
    ``groups`` tasks first, and what those give in one. An empty table gives a row for each column.
    """
    clean = df.select(*[_clean(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    sketches = clean.groupBy((F.spark_partition_id() % groups).alias("_g")).agg(
        *[F.kll_sketch_agg_double(f"c{i}", k).alias(f"s{i}") for i in range(len(cols))]
    )
    merged = sketches.agg(*[F.kll_merge_agg_double(f"s{i}", k).alias(f"s{i}") for i in range(len(cols))])
    moments = clean.agg(*[_moment_struct(F.col(f"c{i}"), i) for i in range(len(cols))])
    quartile = lambda i, q: F.when(F.col(f"_m{i}.count") > 0, F.kll_sketch_get_quantile_double(f"s{i}", F.lit(q)))
    both = moments.join(F.broadcast(merged))  # one row each
    return _one_row_each(both.select(
        *[f"_m{i}" for i in range(len(cols))],
        *[F.array(*[quartile(i, q) for q in QUARTILES]).alias(f"_q{i}") for i in range(len(cols))],
    ), cols)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 and max of each column over its non-NULL values.

    One row per column, named ``column_name``, in the order given. The quartiles are exact.
    """
    # one row per input row and column, keyed by the column's position (a cheap integer key)
    long = df.select(F.posexplode(F.array(*[_clean(F.col(c)) for c in cols])).alias("column_name", "value"))
    names = [f"p{int(p * 100)}" for p in QUARTILES]
    # one scan of the input: every statistic comes from the per-value counts
    tagged = value_counts(long)
    q = exact_quantiles(tagged)
    wide_q = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(n) for p, n in zip(QUARTILES, names)]
    )
    all_columns = df.sparkSession.createDataFrame(list(enumerate(cols)), "column_name int, _name string")
    stats = (
        all_columns.join(moments_from_counts(tagged), "column_name", "left")
        .join(wide_q, "column_name", "left")
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    )
    return stats.orderBy("column_name").select(F.col("_name").alias("column_name"), *SUMMARY)


def corr_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both are present (per ``by`` group).

    Rows (by..., col_a, col_b, n, r); r is NULL when n < 2 or either column is constant there.
    """
    clean = df.select(*by, *[_clean(F.col(c)).alias(c) for c in cols])
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{i}_{cols.index(b)}"
            x, y = F.col(a), F.col(b)
            aggs += [
                F.regr_count(y, x).alias(f"n_{tag}"),
                F.regr_sxx(y, x).alias(f"sxx_{tag}"),
                F.regr_syy(y, x).alias(f"syy_{tag}"),
                F.regr_sxy(y, x).alias(f"sxy_{tag}"),
            ]
            pairs.append((a, b, tag))
    grouped = clean.groupBy(*by).agg(*aggs) if by else clean.agg(*aggs)
    structs = []
    for a, b, tag in pairs:
        n, sxx, syy, sxy = (F.col(f"{p}_{tag}") for p in ("n", "sxx", "syy", "sxy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.alias("n"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), n.alias("n"), r.alias("r")))
    return grouped.select(*by, F.inline(F.array(*structs)))


def ols_by_group(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, over rows with both present.

    (by..., n, slope, intercept, r2). slope, intercept and r2 are NULL when n < 2 or x is
    constant; r2 is also NULL when y is constant.
    """
    xc, yc = _clean(F.col(x)), _clean(F.col(y))
    g = df.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"),
        F.regr_avgx(yc, xc).alias("_ax"),
        F.regr_avgy(yc, xc).alias("_ay"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(ok, F.col("_sxy") / F.col("_sxx"))
    return g.select(
        *by,
        "n",
        slope.alias("slope"),
        F.when(ok, F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
        F.when(ok & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: its Spark type, the row count, missing values (NULL, and NaN for floats) and present values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    counted = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("nulls"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("non_nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counted.select(F.inline(F.array(*rows)))
