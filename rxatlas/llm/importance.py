"""Drawing documents that read like a target collection, by importance resampling.

A text's features are its runs of one to ``longest`` words, hashed to a fixed number of buckets. A bucket's
gain is the logarithm of how much more frequent it is in the target collection than in the documents, and the sum of
a document's gains is its weight. Documents are drawn without replacement by their weight plus Gumbel
noise, which is the same as drawing them one after the other with chances in proportion to exp(weight).

Texts are handled a batch at a time by Arrow's kernels. Words become numbers of a dictionary, longer runs
are numbered by their first part and last word, and each different run is hashed once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.frames import add_columns, in_chunks, without
from rxatlas.operators.ids import add_serial_id
from rxatlas.operators.materialize import materialize

BUCKETS, LONGEST = 10_000, 1
#: Documents of fewer words are never drawn; of the others, this percentage is.
LEAST_WORDS, PERCENT = 20, 10
SEED = 2024
#: Weights and noise are whole thousandths.
UNIT = 1000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_runs(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the text and the kind of every run of so many words, and each kind's crc32.

    Letters A to Z count as lower case. Runs do not go from one text into the next.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    coded = pc.dictionary_encode(pc.list_flatten(lists))
    text = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lists)))
    word, kinds = np.asarray(coded.indices), [w.encode() for w in coded.dictionary.to_pylist()]
    if b"" in kinds:  # beside a separator at either end of a text
        real = word != kinds.index(b"")
        text, word = text[real], word[real]
    run, crc = word.astype(np.int64), np.array([zlib.crc32(w) for w in kinds], dtype=np.int64)
    yield text, run, crc
    for n in range(2, longest + 1):
        whole = text[n - 1 :] == text[: len(text) - n + 1]
        pair = run[: len(word) - n + 1] * len(kinds) + word[n - 1 :]
        different, run = np.unique(pair, return_inverse=True)
        first, last = np.divmod(different, max(1, len(kinds)))
        crc = np.array([zlib.crc32(b" " + kinds[w], c) for w, c in zip(last.tolist(), crc[first].tolist())], dtype=np.int64)
        yield text[: len(run)][whole], run[whole], crc


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket; each task sends one row a bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, some in in_chunks(batch.column(0)):
                for _, runs, crc in word_runs(some, longest):
                    np.add.at(total, crc % buckets, np.bincount(runs, minlength=len(crc)))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for r in counted.collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of a bucket's share in the target to that in the source, each count plus one."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(UNIT * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` to each row of ``docs``, by the texts of ``target``.

    A null text or one without words has no features and weight 0. Repeated rows count as often as they come. With an
    empty target, weights only tell how common a document's features are.
    """
    gains = bucket_gains(*(bucket_counts(df.select(F.col(text).alias("text")), longest, buckets) for df in (docs, target)))
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def start():
        gain = sent.value

        def work(texts):
            words, features, weight = (np.zeros(len(texts), dtype=np.int64) for _ in range(3))
            for at, some in in_chunks(texts):
                here = slice(at, at + len(some))
                for n, (of, runs, crc) in enumerate(word_runs(some, longest)):
                    count = np.bincount(of, minlength=len(some))
                    features[here] += count
                    words[here] += count * (n == 0)
                    ends = np.cumsum(np.concatenate([[0], gain[crc % buckets][runs]]))
                    last = np.cumsum(count)
                    weight[here] += ends[last] - ends[last - count]
            return words, features, weight

        return work

    return add_columns(docs, [F.col(text)], start, "n_words long, n_features long, weight long", lists=False)


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in whole thousandths, from a hash of the seed and the key as text; a null key is empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-UNIT * F.log(-F.log(share))).cast("long")


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, doc_id: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank`` to rows from :func:`weigh`: 1 for the first one drawn, null for those not drawn.

    ``percent`` of the rows with ``least_words`` or more are drawn, rounded down. Equal scores go by the smaller id, and rows
    without an id come last among them. Rows that repeat an id get the same noise.
    """
    scored = materialize(without(weighed, "score", "rank").withColumn("score", F.col("weight") + noise(F.col(doc_id), seed)))
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    placed = add_serial_id(scored, [F.when(fit, -F.col("score")), F.col(doc_id)], name="rank")
    return placed.withColumn("rank", F.when(fit & (F.col("rank") <= drawn), F.col("rank")))


def benchmark_like_documents(spark, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place among those drawn for it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    weighed = weigh(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text")
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
