"""Near-duplicate documents by SimHash, with links found in BK-trees.

A text's fingerprint has a bit set where over half of its word shingles' hashes have it. Fingerprints
that differ in at most ``radius`` bits are linked, and linked documents form one group. If
fingerprints are cut into ``radius + 2`` blocks, two linked ones agree in at least two blocks. So each
pair of blocks deals the fingerprints into shards by their bits there, and each shard gets a
BK-tree: a node's children are keyed by their Hamming distance to it, and a search follows only
edges within the radius of its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.components import connected_components
from rxatlas.llm.frames import LOWER, add_columns, without
from rxatlas.operators.materialize import materialize

SHINGLE, RADIUS, SEED = 4, 4, 42
#: Bit j of a byte as byte j of a number, so that 255 hashes can be counted in one sum.
SPREAD = (((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.uint8)).view(np.uint64).ravel()
#: A fingerprint is common if more than one row in this many has it, so there are at most as many common ones.
COMMON = 10_000
#: Rows of a task that are searched together, and (query, node) pairs held at once.
ROWS, PAIRS = 500_000, 2_000_000


def majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of 64-bit hashes, ``sizes`` long, the bits that over half of them have, as signed numbers."""
    lanes = SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(sizes) - sizes - 255 * first, parts) + 255 * np.arange(parts.sum())
    counts = np.add.reduceat(lanes, starts, axis=0).view(np.uint8).reshape(-1, 64).astype(np.int64)
    return np.packbits(2 * np.add.reduceat(counts, first, axis=0) > sizes[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def simhash(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; 0 if it has no words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], dtype=np.uint64
    )
    return int(majorities(hashes, np.array([n]))[0])


def tree_links(prints: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all prints of a shard which chains of steps within ``radius`` connect.

    ``prints`` are unsigned and distinct in a shard, and ``shard`` is sorted. All shards' trees are built
    and searched level by level at once. Everything below an edge has the edge's distance to the node
    above it; so where a print is itself within the radius of a node, what hangs on edges within the
    radius is already connected to it, and need not be searched.
    """
    new = np.concatenate([[True], shard[1:] != shard[:-1]])
    root = np.flatnonzero(new)[np.cumsum(new) - 1]
    at, active = root.copy(), np.flatnonzero(~new)
    keys, nodes, left, right = [], [], [], []
    while len(active):
        d = np.bitwise_count(prints[active] ^ prints[at[active]]).astype(np.int64)
        near = d <= radius
        left.append(active[near])
        right.append(at[active][near])
        edge = at[active] * 65 + d
        edges, first = np.unique(edge, return_index=True)
        keys.append(edges)
        nodes.append(active[first])
        below = active[first][np.searchsorted(edges, edge)]
        at[active] = below
        active = active[below != active]
    if not keys:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    order = np.argsort(key := np.concatenate(keys))
    key, node = key[order], np.concatenate(nodes)[order]
    queries = np.flatnonzero(~new)
    work = [(queries, root[queries])]
    while work:
        q, v = work.pop()
        if len(q) > PAIRS:
            half = len(q) // 2
            work += [(q[half:], v[half:]), (q[:half], v[:half])]
            continue
        d = np.bitwise_count(prints[q] ^ prints[v]).astype(np.int64)
        near = (d <= radius) & (q != v)
        left.append(q[near])
        right.append(v[near])
        low = np.searchsorted(key, v * 65 + np.where(d <= radius, radius + 1, d - radius))
        size = np.maximum(0, np.searchsorted(key, v * 65 + np.minimum(64, d + radius), side="right") - low)
        if total := int(size.sum()):
            step = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
            work.append((np.repeat(q, size), node[np.repeat(low, size) + step]))
    return np.concatenate(left), np.concatenate(right)


def stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``n`` numbers reaches over the links from ``a`` to ``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        then = label.copy()
        np.minimum.at(then, a, low)
        np.minimum.at(then, b, low)
        then = then[then]
        if (then == label).all():
            return label
        label = then


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, close: bool = False) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``fingerprint`` within ``radius`` bits of each other.

    A shard gives at most one link for each print that it holds, to the first of those it is connected
    with. With ``close``, links are only between prints within the radius, as the search met them.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    shards = F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)).cast("long")))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ])
    dealt = prints.select("fingerprint", F.explode(shards).alias("shard")).repartition("shard").sortWithinPartitions("shard")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(shard: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[True], shard[1:] != shard[:-1], [True]])
            some = ~(new[1:] & new[:-1])  # others are alone in their shard
            shard, value = shard[some], value[some]
            if not len(value):
                return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names=["a", "b"])
            left, right = tree_links(value.view(np.uint64), shard, radius)
            if not close:
                label = stars(len(value), left, right)
                left = np.flatnonzero(label != np.arange(len(label)))
                right = label[left]
            a, b = value[left], value[right]
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        count = 0
        for batch in batches:
            held.append((batch.column("shard").to_numpy(), batch.column("fingerprint").to_numpy()))
            count += batch.num_rows
            if count < ROWS:
                continue
            shard, value = (np.concatenate(c) for c in zip(*held))
            cut = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on
            held, count = [(shard[cut:], value[cut:])], len(shard) - cut
            if cut:
                yield links(shard[:cut], value[:cut])
        if held:
            yield links(*(np.concatenate(c) for c in zip(*held)))

    return dealt.mapInArrow(find, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the group that links join, itself included; a document without
    links is its own group. Texts without words, null ones too, have fingerprint 0 and are linked like
    any others. Equal fingerprints are brought together before links are looked for, so a large group
    of copies counts once.
    """
    marked = materialize(add_columns(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), [F.col("text").cast("binary")],
        lambda: lambda texts: [[simhash(t, shingle) for t in texts]], "fingerprint long",
    ).drop("text"))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    found = connected_components(link_fingerprints(prints, radius))
    joined = prints.join(found, prints["fingerprint"] == found["node"]).groupBy("component").agg(F.min("first").alias("least"))
    moved = found.join(joined, "component").select(F.col("node").alias("fingerprint"), "least")
    groups = materialize(prints.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"), "copies"))
    common = F.col("copies") * COMMON > marked.count()
    # copies of common fingerprints stay where they are; of the others, few share a key
    often = F.broadcast(groups.where(common))
    found = marked.join(often, "fingerprint").union(marked.join(often, "fingerprint", "left_anti").join(groups.where(~common), "fingerprint"))
    return found.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` less all but one document of each group of near duplicates.

    The one with the smallest ``doc_id`` stays. Rows that repeat an id count as copies of one document if
    they fall in one group; rows without an id form groups as well, and one stays where no id does.
    """
    key = F.monotonically_increasing_id()
    rows = materialize(without(docs, "__row").withColumn("__row", key))
    ids = rows.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row").alias("doc_id"), "text")
    groups = near_duplicates(ids, shingle, radius)
    keep = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.__row").alias("__row"))
    return rows.join(keep, "__row", "left_semi").drop("__row")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
