"""Running Python on columns of a DataFrame, Arrow batch by Arrow batch, and ordering rows in shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Lower-cases A to Z in UTF-8 bytes and leaves every other byte as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes of rows that a Python worker gets at once, about; a task holds a few such batches on both sides.
BATCH_BYTES = 1 << 21


def limit_batches(spark: SparkSession) -> None:
    """Pass rows to Python in batches of about ``BATCH_BYTES``, unless the session has a limit of its own.

    Spark's default of 10,000 rows takes tens of MB for long texts, several times over in each task.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in spark.conf.getAll:
        spark.conf.set(limit, str(BATCH_BYTES))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns of these names, in any case."""
    drop = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in drop])


def add_columns(df: DataFrame, inputs: list[Column], fn: Callable, schema: str, lists: bool = True) -> DataFrame:
    """Append the columns of ``schema``, computed in Python from the columns ``inputs``.

    ``fn`` is called once in each task and returns a function that takes one list for each input
    and returns one list for each new column. Without ``lists`` it takes Arrow arrays, and may return
    arrays. All other columns pass through untouched; a column that has the name of a new one is replaced.
    """
    limit_batches(df.sparkSession)
    new = StructType.fromDDL(schema)
    kept = without(df, *new.names)
    n = len(kept.columns)
    names = [f"__input_{i}" for i in range(len(inputs))]
    source = df.select(*[F.col(f"`{c}`") for c in kept.columns], *[c.alias(a) for c, a in zip(inputs, names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, types = fn(), to_arrow_schema(new)
        for batch in batches:
            made = work(*[c.to_pylist() if lists else c for c in batch.columns[n:]])
            columns = [pa.array(v, type=t.type) for v, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *columns], names=[*batch.schema.names[:n], *new.names])

    return source.mapInArrow(run, StructType([*source.schema.fields[:n], *new.fields]))


def in_chunks(texts: pa.Array, size: int = 1 << 23) -> Iterator[tuple[int, pa.Array]]:
    """Pieces of an array with about ``size`` bytes each, or one longer text, and where they begin."""
    part = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def crc_remainder(key: Column, of: int) -> Column:
    """crc32 of the key written as text, modulo ``of``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % of


def shard_starts(df: DataFrame, key: str, shards: int) -> np.ndarray:
    """About ``shards`` values of a numeric key, highest first, that cut its range into even shards.

    The first is the highest key there is. The others come from a sample of keys by hash; it only
    balances the shards, which together hold every row.
    """
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    top = keys.agg(F.count("*").alias("n"), F.max("k").alias("top")).first()
    if not top["n"]:
        return np.array([], dtype=np.int64)
    rate = min(1.0, 50 * shards / top["n"])
    some = keys.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < int(rate * 1_000_000) + 1)
    found = np.unique(np.array([r["k"] for r in some.collect()] + [top["top"]], dtype=np.int64))[::-1]
    return np.unique(found[:: max(1, len(found) // shards)])[::-1]
