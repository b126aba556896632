"""Document fingerprints that can be updated: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs'
vectors, lane by lane, modulo a power of two. So the order of paragraphs doesn't matter, and a paragraph is
added or taken away by adding or subtracting its vector. A vector has two parts. Four 64-bit lanes hold a
digest of the exact paragraph: they tell whether texts are equal. The others are 8-bit lanes in ``LEVELS``
levels. Each triple of words falls to one lane of one level, to a level half as often as to the one before. The
lanes in which two fingerprints differ tell about how many different triples the texts do not share: from all
levels for small differences, from the higher ones for large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.frames import shard_starts

#: So many levels that the last one stays sparse for any text that fits in a row.
LEVELS, LANES = 24, 64
_LOWEST = -(1 << 63)


class Fingerprint:
    """The sum of some paragraphs' vectors."""

    def __init__(self, exact: np.ndarray | None = None, sketch: np.ndarray | None = None):
        self.exact = np.zeros(4, np.uint64) if exact is None else exact
        self.sketch = np.zeros(LEVELS * LANES, np.uint8) if sketch is None else sketch

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.sketch + other.sketch)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.sketch - other.sketch)

    def hex(self) -> str:
        return self.exact.astype("<u8").tobytes().hex() + self.sketch.tobytes().hex()

    @staticmethod
    def from_hex(text: str) -> Fingerprint:
        raw = bytes.fromhex(text)
        return Fingerprint(np.frombuffer(raw[:32], "<u8").astype(np.uint64), np.frombuffer(raw[32:], np.uint8))

    def likeness(self, other: Fingerprint) -> float:
        """About the share of word triples that two texts have in common, from 0 to 1; 1 only if they are equal."""
        if (self.exact == other.exact).all():
            return 1.0
        whole = triples_in(self.sketch != 0) + triples_in(other.sketch != 0)
        return min(1 - 1e-9, max(0.0, 1 - triples_in(self.sketch != other.sketch) / whole)) if whole else 0.0


def triples_in(lanes: np.ndarray) -> float:
    """About how many triples it took to fill these lanes; more than can be told count as the most that can."""
    full = np.minimum(lanes.reshape(LEVELS, LANES).sum(axis=1), LANES - 1)
    over = np.flatnonzero(full > 0.9 * LANES)
    first = min(int(over[-1]) + 1, LEVELS - 1) if len(over) else 0
    return float(np.log1p(-full[first:] / LANES).sum() / np.log1p(-1 / LANES) * 2.0**first)


def of_paragraphs(paragraphs: list[str]) -> Fingerprint:
    """The fingerprint of some paragraphs. One without words counts by its exact text alone."""
    exact, hashes = np.zeros(4, np.uint64), []
    digest = xxhash.xxh64_intdigest
    for paragraph in paragraphs:
        raw = paragraph.encode("utf-8", "replace")
        exact += np.frombuffer(hashlib.blake2b(raw, digest_size=32).digest(), "<u8")
        words = raw.split()
        if words:
            triples = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
            hashes += [digest(b" ".join(t)) for t in triples]
    if not hashes:
        return Fingerprint(exact)
    h = np.array(hashes, dtype=np.uint64)
    level = np.minimum(np.bitwise_count((h & (~h + np.uint64(1))) - np.uint64(1)), LEVELS - 1).astype(np.int64)
    lane = level * LANES + ((h >> np.uint64(32)) % np.uint64(LANES)).astype(np.int64)
    value = ((h >> np.uint64(48)) & np.uint64(255)) | np.uint64(1)
    return Fingerprint(exact, (np.bincount(lane, value, LEVELS * LANES).astype(np.int64) & 255).astype(np.uint8))


def fingerprint(text: str | None) -> Fingerprint:
    """The fingerprint of a text, whose paragraphs are its lines; a null text is an empty one."""
    return of_paragraphs((text or "").split("\n"))


def edited(old: Fingerprint, before: str, after: str) -> Fingerprint:
    """The fingerprint of ``after``, from that of ``before``: changed paragraphs are taken away and added."""
    a, b = before.split("\n"), after.split("\n")
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return old - of_paragraphs(a[same:]) + of_paragraphs(b[same:])


def next_to_each_other(docs: DataFrame, shards: int) -> DataFrame:
    """Rows of (doc_id, text) in shards, each in descending order of ids and followed by the next one's first row.

    Adds ``shard``, ``extra`` (true for that first row) and ``key``. The first shard follows the last. Rows without an id
    come last, and rows that repeat an id are ordered by the hash of their text.
    """
    rows = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)))
    starts = shard_starts(rows, "key", shards)[::-1].copy()

    @F.pandas_udf("array<long>")
    def places(key):
        at = len(starts) - 1 - np.searchsorted(starts, key.to_numpy())
        first = starts[np.minimum(len(starts) - 1 - at, len(starts) - 1)] == key.to_numpy()
        return key.__class__([[2 * a, 2 * ((a - 1) % len(starts)) + 1] if f else [2 * a] for a, f in zip(at.tolist(), first.tolist())])

    dealt = rows.withColumn("place", F.explode(places("key"))).withColumns({
        "shard": F.shiftright("place", 1), "extra": F.col("place") % 2 == 1,
    }).drop("place")
    return dealt.repartition("shard").sortWithinPartitions("shard", "extra", F.col("key").desc(), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """Fingerprint each text and an edited one, and say how alike the fingerprints are.

    The edit replaces the last third of a text's characters (rounded down) by as many from the start of the next
    document's text, in descending order of ids; the first document follows the last. Null texts are empty.
    """
    spark = docs.sparkSession
    shards = shards or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = next_to_each_other(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), shards)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # id, text, fingerprint and shard of the row before
        for batch in batches:
            out = []
            for doc_id, text, shard, extra in zip(*[batch.column(i).to_pylist() if i != 1 else batch.column(1) for i in range(4)]):
                if extra and last is None:
                    continue  # only the first row of the next shard matters
                text = text.as_py()
                mark = fingerprint(text)
                if last and last[3] == shard:
                    old_id, old, old_mark, _ = last
                    n = len(old) // 3
                    new = old[: len(old) - n] + text[:n]
                    new_mark = edited(old_mark, old, new)
                    out.append((old_id, len(old), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(), old_mark.hex(), new_mark.hex(),
                                old_mark.likeness(new_mark), old_mark.likeness(mark)))
                last = None if extra else (doc_id, text, mark, shard)
            if out:
                ids, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), *map(pa.array, rest)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return rows.select("doc_id", "text", "shard", "extra").mapInArrow(
        run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they and the next document's are."""
    return compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
