"""Clustering vectors around centroids, exactly and reproducibly, with zone maps along a Hilbert curve.

Vectors become whole numbers and are put in the order of a Hilbert curve, which keeps close ones together.
Runs of them are stored as blocks with the least and greatest value of each component, a box around the
block. No vector of a block can be nearer to a centroid than its box is, and none farther than the box's far corner. So the
boxes tell which centroids can be nearest for anything in a block, and only those are compared with its vectors.
Where one is left, a block is assigned as a whole. All sums are whole numbers, so results don't depend on
how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxatlas.operators.materialize import materialize

CLUSTERS, ROUNDS, WIDTH, SCALE, SEED = 16, 3, 64, 64, 1
BLOCK = 512
#: Components that the curve runs through, and bits of each.
AXES, BITS = 8, 7
#: Scaled components are held within this, so that squared distances fit 64 bits.
LIMIT = 1 << 27
#: Up to this size, sums of products are exact in floating point.
EXACT = 1 << 20


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of each row of ``cells``, whose columns are whole numbers of ``bits`` bits.

    From the highest bit down, a cell's lower bits are mirrored or swapped as the part of the curve there is turned. A Gray
    code of the bits that come out, taken across the columns, is the place.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            axis ^= swap
            x[0] ^= np.where(upper, low, swap)
    place = np.zeros(len(cells), dtype=np.int64)
    parity = np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= (axis >> bit) & 1
            place = place << 1 | parity
    return place


def box_candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that can be the nearest one, or tie with it, for some vector of a box."""
    nearest = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block, the first one among equals, and the squared distance."""
    some = box_candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
    near = centroids[some]
    if max(np.abs(vectors).max(), np.abs(near).max()) <= EXACT:
        v, c = vectors.astype(np.float64), near.astype(np.float64)
        distance = ((v**2).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c**2).sum(axis=1)).astype(np.int64)
    else:
        distance = np.stack([((vectors - c) ** 2).sum(axis=1) for c in near], axis=1)
    first = distance.argmin(axis=1)
    return some[first], distance[np.arange(len(vectors)), first]


def whole_vectors(vectors: DataFrame, width: int, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``v``, the scaled components rounded down, of vectors with ``width`` finite ones and no null."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(v, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x * scale))).cast("int"))
    return vectors.where((F.size(v) == width) & finite).select(F.col(vec_id).alias("vec_id"), scaled.alias("v"))


def store_blocks(whole: DataFrame, starts: np.ndarray) -> DataFrame:
    """``ids`` and ``vectors`` of each block, in the order of a curve through the components in which ``starts`` spread most."""
    width = starts.shape[1]
    axes = np.argsort(-starts.var(axis=0), kind="stable")[:AXES]
    low, span = starts[:, axes].min(axis=0), np.maximum(1, np.ptp(starts[:, axes], axis=0))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.asarray(batch.column(1).flatten()).reshape(-1, width)
            cells = np.clip((v[:, axes] - low) * (1 << BITS) // span, 0, (1 << BITS) - 1)
            raw = pa.Array.from_buffers(pa.binary(4 * width), len(v), [None, pa.py_buffer(np.ascontiguousarray(v, "<i4"))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hilbert_places(cells, BITS)), raw.cast(pa.binary())], names=["vec_id", "place", "v"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"ids array<{kind}>, vectors binary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                row = {"ids": [some.column(0).to_pylist()], "vectors": [b"".join(some.column(1).to_pylist())]}
                yield pa.RecordBatch.from_pydict(row, schema=to_arrow_schema(schema))

    # the id deals out copies of one vector, which share a place
    order = ["place", "vec_id"]
    dealt = whole.mapInArrow(places, f"vec_id {kind}, place long, v binary").repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(dealt.select("vec_id", "v").mapInArrow(blocks, schema))


def block_vectors(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of each block in a batch."""
    for ids, raw in zip(batch.column(0), batch.column(1)):
        yield ids.values, np.frombuffer(raw.as_buffer(), "<i4").reshape(-1, width).astype(np.int64)


def cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[list[int], list[int], list[list[int]]]:
    """Of the vectors nearest to each centroid: how many there are, their squared distances' sum, and their componentwise sums."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 3), dtype=np.int64)  # components, number, and distances' lower and upper 32 bits
        for batch in batches:
            for _, v in block_vectors(batch, width):
                at, distance = nearest_centroids(v, centroids)
                rows = np.column_stack([v, np.ones(len(v), np.int64), distance & 0xFFFFFFFF, distance >> 32])
                for c in np.unique(at):
                    total[c] += rows[at == c].sum(axis=0)
        cluster, part = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, part, total)], names=["cluster", "part", "total"])

    summed = blocks.mapInArrow(run, "cluster long, part long, total long").groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = [[0] * (width + 3) for _ in range(k)]
    for r in summed.collect():  # a row for each centroid and component
        out[r["cluster"]][r["part"]] = int(r["total"])
    return [t[width] for t in out], [t[width + 1] + (t[width + 2] << 32) for t in out], [t[:width] for t in out]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE, seed: int = SEED,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row for each vector with ``width`` finite components: its id, ``cluster`` and squared ``distance``, and what holds for its cluster.

    Components are multiplied by ``scale`` and rounded down; beyond ``LIMIT`` either way they count as that. Centroids start as the vectors whose seed
    and id hash lowest, and move ``rounds`` times to the mean of their vectors, rounded down. One without vectors stays. Ties go
    to the centroid with the lower number. With fewer vectors than ``clusters``, each is a centroid; repeated rows count as vectors of
    their own. ``cluster_inertia`` and ``inertia`` sum the distances in the cluster and in all, and ``centroid_sha256`` is the hash of the
    centroid's components in decimal, joined by commas.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, width, scale, vec_id, embedding)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = [r["v"] for r in whole.orderBy(digest, "v").limit(clusters).collect()]
    centroids = np.array(starts, dtype=np.int64).reshape(len(starts), width)
    kind = whole.schema["vec_id"].dataType.simpleString()
    assigned = StructType.fromDDL(f"vec_id {kind}, cluster int, distance long")
    if not starts:
        described = F.lit(0).cast("long").alias("cluster_inertia"), F.lit(0).cast("long").alias("inertia"), F.lit("").alias("centroid_sha256")
        return spark.createDataFrame([], assigned).select("*", *described)
    blocks = store_blocks(whole, centroids)
    for _ in range(rounds):
        sizes, _, sums = cluster_totals(blocks, centroids)
        centroids = np.array([[s // n for s in total] if n else old for n, total, old in zip(sizes, sums, centroids.tolist())], dtype=np.int64)
    _, inertia, _ = cluster_totals(blocks, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, v in block_vectors(batch, width):
                at, distance = nearest_centroids(v, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(at.astype(np.int32)), pa.array(distance)], names=assigned.names)

    top = (1 << 63) - 1
    about = [
        (i, min(top, own), min(top, sum(inertia)), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, (own, c) in enumerate(zip(inertia, centroids.tolist()))
    ]
    described = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    joined = blocks.mapInArrow(run, assigned).join(F.broadcast(described), "cluster")  # a row for each centroid
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark, folder: str) -> DataFrame:
    """Cluster of every embedding, its distance to the centroid, and how tight the clusters are."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
