"""Properties over generated inputs: exact rounding, dense ids independent of partitioning,
shares that add up."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxatlas.functions.rates import percent_of, rate_per
from rxatlas.operators.ids import add_serial_id
from rxatlas.operators.totals import with_grand_totals


def _half_up(num: int, den: int, per: int, digits: int) -> float:
    exact = Fraction(num * per, den)
    sign = -1 if exact < 0 else 1
    q = Decimal(abs(exact.numerator)) / Decimal(exact.denominator)
    rounded = Decimal(int((abs(exact) * 10**digits + Fraction(1, 2)).__floor__())) / Decimal(10**digits)
    assert abs(rounded - q.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)) <= Decimal(1).scaleb(-digits)
    return sign * float(rounded)


# counts up to a hundred thousand per residents up to a billion: rates times 10^digits stay
# below 2^53, where a double holds them exactly
pairs = st.lists(st.tuples(st.integers(-10**5, 10**5), st.integers(1, 10**9)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(pairs, st.sampled_from([(10000, 6), (100, 4), (100, 2), (10000, 2)]))
def test_rate_per_rounds_half_up_from_the_exact_quotient(spark, rows, scale):
    per, digits = scale
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(rate_per("n", "d", per, digits)).collect()]
    assert got == [_half_up(n, d, per, digits) for n, d in rows]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=200), st.integers(1, 9), st.integers(0, 1000))
def test_serial_ids_dense_and_ordered_whatever_the_partitioning(spark, keys, parts, start):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int").repartition(parts)
    got = add_serial_id(df, ["k", "i"], start=start, partitions=parts).orderBy("id").collect()
    assert [r.id for r in got] == list(range(start + 1, start + 1 + len(keys)))
    assert [(r.k, r.i) for r in got] == sorted((k, i) for i, k in enumerate(keys))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60))
def test_shares_add_up_to_100(spark, counts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "g int, c bigint")
    shares = with_grand_totals(df, F.sum("c").alias("total")).select(percent_of("c", "total").alias("p"))
    values = [r.p for r in shares.collect()]
    if sum(counts) == 0:
        assert all(v is None for v in values)
    else:
        assert abs(sum(values) - 100) <= 0.005 * len(counts) + 1e-9


def test_huge_rates_do_not_wrap(spark):
    df = spark.createDataFrame([(922337204, 1), (9223372036854775807, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rate_per("n", "d", 10000, 6)).collect()]
    assert got[0] == 9223372040000.0
    assert abs(got[1] - 9223372036854775807 * 10000 / 3) / got[1] < 1e-12


def test_zero_and_null_divisors(spark):
    df = spark.createDataFrame([(5, 0), (5, None), (None, 3)], "n bigint, d bigint")
    assert [r[0] for r in df.select(rate_per("n", "d")).collect()] == [None, None, None]
