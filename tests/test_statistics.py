"""Summary statistics and correlations against pandas and NumPy, on the fact table and small inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxatlas.operators.stats import corr_matrix, describe_approx, describe_numeric, null_profile
from rxatlas.tables import Tables

MEASURES = ["total_claim_count", "total_day_supply", "total_drug_cost", "bene_count"]


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return Tables(spark, str(data_dir / "odd")).prescription


def test_exact_describe_matches_pandas(fact):
    got = describe_numeric(fact, MEASURES).toPandas().set_index("column_name")
    pdf = fact.select(*MEASURES).toPandas().astype(float)
    for c in MEASURES:
        s = pdf[c].dropna()
        assert got.loc[c, "count"] == len(s)
        assert got.loc[c, "mean"] == pytest.approx(s.mean(), rel=1e-12)
        assert got.loc[c, "std"] == pytest.approx(s.std(), rel=1e-9)
        for q in (0.25, 0.5, 0.75):
            assert got.loc[c, f"p{int(q * 100)}"] == pytest.approx(s.quantile(q), rel=1e-12)
    assert list(got.index) == MEASURES


def test_approx_quartiles_within_rank_bound(fact):
    got = describe_approx(fact, MEASURES).toPandas().set_index("column_name")
    pdf = fact.select(*MEASURES).toPandas().astype(float)
    for c in MEASURES:
        s = np.sort(pdf[c].dropna().to_numpy())
        n = len(s)
        for q in (0.25, 0.5, 0.75):
            v = got.loc[c, f"p{int(q * 100)}"]
            assert v in set(s)
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            # some rank held by v lies within 1% of n of q * n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_quartiles_with_a_dominant_value(spark):
    # a third of the rows share one value, as a hot key would
    values = [5.0] * 300 + [float(i) for i in range(600)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    got = describe_numeric(df, ["v"]).first()
    s = pd.Series([v for v in values if v is not None])
    assert (got.p25, got.p50, got.p75) == (s.quantile(0.25), s.quantile(0.5), s.quantile(0.75))


def test_corr_matches_pandas_pairwise(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(rng.normal(size=(60, 3)), columns=["a", "b", "c"])
    pdf.loc[::7, "b"] = np.nan
    pdf.loc[::5, "c"] = None
    df = spark.createDataFrame(pdf)
    got = {(r.col_a, r.col_b): r for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    want = pdf.corr()
    for (a, b), r in got.items():
        assert r.r == pytest.approx(want.loc[a, b], rel=1e-9)
        assert r.n == int((pdf[a].notna() & pdf[b].notna()).sum())


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, "y")], "d double, s string")
    got = {r.column_name: r for r in null_profile(df).collect()}
    assert (got["d"].rows, got["d"].nulls, got["d"].non_nulls, got["d"].data_type) == (3, 2, 1, "double")
    assert (got["s"].nulls, got["s"].data_type) == (1, "string")


def test_no_column_is_lost_when_all_null(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    got = {r.column_name: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 0 and got["a"].mean is None and got["a"].p50 is None
    assert got["b"].p50 == 1.5 and df.select(F.lit(1)).count() == 2
