"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Each source gets a target number of words. A document's expected copies are its source's target
over its source's size. Within a source, the expected copies are summed up in a fixed order of the
documents, one random offset is added, and a document is emitted once for each whole number that
the sum passes while it is added. Documents are ordered by size class, so that each class gives
its share and the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.llm.frames import without
from rxatlas.operators.materialize import materialize

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input, and the most of a source's words that it may take.
SHARE, MOST = 1.5, 2.0
#: Pieces into which a source's documents of one size class are dealt, so that none is one task.
PIECES = 128


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words of each source, given one row for each source with ``source`` and ``source_size``.

    The share is dealt by weight. A target stops at ``most`` times its source's size, and what is over
    goes to the others by weight. That is the same as one common level: sources in the order in which
    they fill up take their most, as long as the level of the rest lies above them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("room", F.col("source_size") * most).withColumn("fills_at", F.col("room") / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, rest, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy(F.lit(1))
    levelled = weighed.withColumns({
        "turn": F.row_number().over(order),
        "level": (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    })
    # the first source that does not fill up sets the level for itself and all after it
    common = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("turn", "level"))).over(whole)["level"]
    return levelled.withColumn("common", common).select(
        "source", "source_size",
        F.when(F.col("common").isNull(), F.col("room")).otherwise(F.least("room", F.col("common") * F.col("weight"))).alias("target"),
    )


def mix(docs: DataFrame, size: Column, order: list[Column], weights=WEIGHTS, share: float = SHARE, most: float = MOST, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each row of ``docs``, which has ``source``.

    ``copies`` is how often the mix takes the row. ``order`` fixes the order of rows of a size class, and
    so makes reruns agree; rows equal in all of it are the same to the mix. A source without a name is a
    source like any other, and one without words gets no copies. Rows whose size is null are left out.
    Columns of these names are replaced.
    """
    names = ("size", "source_size", "target", "copies")
    rows = without(docs.withColumn("__size", size), *names).withColumnRenamed("__size", "size")
    # one key that is never null: a join on nullable keys would check them first, and so work out each size again
    rows = rows.withColumn("__group", F.struct(
        "source",
        F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int").alias("class"),
        F.pmod(F.xxhash64(*order, F.lit(seed)), F.lit(PIECES)).cast("int").alias("piece"),
    ))
    counts = materialize(rows.groupBy("__group").agg(F.count("*").alias("__n"), F.sum("size").alias("__words")))
    targets = source_targets(counts.groupBy("__group.source").agg(F.sum("__words").alias("source_size")), weights, share, most)
    running = Window.partitionBy("__group.source").orderBy("__group.class", "__group.piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__before", F.coalesce(F.sum("__n").over(running), F.lit(0)))
    starts = starts.join(targets, F.col("__group.source").eqNullSafe(F.col("source"))).select("__group", "__before", "source_size", "target")
    placed = rows.withColumn("__i", F.row_number().over(Window.partitionBy("__group").orderBy(*order)) - 1)
    placed = placed.join(starts, "__group").where(F.col("size") > -1)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / 1024.0
    at = F.col("__before") + F.col("__i")
    copies = F.floor((at + 1) * each + offset) - F.floor(at * each + offset)
    return placed.withColumn("copies", copies.cast("long")).drop("__group", "__i", "__before")


def source_mix(spark, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each: 3 to 1 to 2 by source, half as much again as there is."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    # a mix reads its rows twice: stored without their texts, these are counted only once
    mixed = mix(materialize(docs), F.col("size"), [F.col("doc_id"), F.col("size")])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
