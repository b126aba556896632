"""Language-model scores by prediction by partial matching over bytes, beside smoothed word frequencies.

The model is a trie of byte contexts with the counts of what follows them in the training texts. A byte is
predicted from the longest context in the trie. A context that never had the byte escapes to the next
shorter one, where the symbols it has had itself are excluded. The escape takes as much weight as the
context has different followers. The trie keeps every sequence of the training texts, so it grows with them.
It is stored as one table for each length. Tasks get the values of the most frequent sequences only, and the
others are looked up with a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.llm.frames import LOWER, crc_remainder
from rxatlas.operators.materialize import materialize

#: Bytes of a sequence: a context and what follows.
LENGTH = 5
#: The most sequences whose values every task gets; others are looked up with a join.
FREQUENT_SEQUENCES = 1 << 20
#: Counted sequences that a task holds.
HELD = 1 << 22
#: The most words whose counts every task gets; others are looked up with a join.
FREQUENT_WORDS = 200_000
#: A byte that UTF-8 never has: it stands before and after each text.
EDGE = b"\xff"
#: Bytes handled at once.
CHUNK = 1 << 22
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sequences(raw: bytes) -> np.ndarray:
    """Each byte of ``raw`` from the fifth on with the four before it, as one number."""
    b = np.frombuffer(raw, dtype=np.uint8).astype(np.uint64)
    out = b[LENGTH - 1 :].copy()
    for k in range(1, LENGTH):
        out |= b[LENGTH - 1 - k : len(b) - k] << np.uint64(8 * k)
    return out


def pieces(texts: list[bytes | None]) -> Iterator[tuple[list[int], bytes]]:
    """Texts joined up to bounded size: the row of each part, and the bytes, each part after four that only give context."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        whole = EDGE * (LENGTH - 1) + (text or b"") + EDGE
        for at in range(0, len(whole) - LENGTH + 1, CHUNK):
            part = whole[at : at + CHUNK + LENGTH - 1]
            if size + len(part) > CHUNK and rows:
                yield rows, held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(part)
            size += len(part)
    if rows:
        yield rows, held


def inner(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of all parts, without those that reach over from one part to the next; and where each part begins."""
    found = sequences(b"".join(parts))
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    keep = np.ones(len(found) + LENGTH - 1, dtype=bool)
    for k in range(LENGTH - 1):
        keep[ends - 1 - k] = False
    predicted = sizes - LENGTH + 1
    return found[keep[: len(found)]], np.cumsum(predicted) - predicted


class SequenceValues:
    """A hash table from sequences to their log10 probabilities."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._fill(keys.astype(np.uint64), values)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, int(3 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, _EMPTY), np.zeros(1 << self.bits)
        slot = self._slot(keys)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == _EMPTY]
            at, first = np.unique(slot[free], return_index=True)
            self.keys[at], self.values[at] = keys[free[first]], values[free[first]]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether there is one."""
        slot = self._slot(keys)
        there = self.keys[slot]
        found = there == keys
        value = np.where(found, self.values[slot], 0.0)
        left = np.flatnonzero(~found & (there != _EMPTY))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[left]]
            hit = left[there == keys[left]]
            found[hit], value[hit] = True, self.values[slot[hit]]
            left = left[(there != keys[left]) & (there != _EMPTY)]
        return value, found


def sequence_counts(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n`` for all sequences of the column ``raw`` (UTF-8 text)."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        gram, n = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(gram, kind="stable")
        gram, n = gram[order], n[order]
        first = np.flatnonzero(np.diff(gram, prepend=_EMPTY))
        return gram[first], np.add.reduceat(n, first)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda gram, n: pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int64)), pa.array(n)], names=["gram", "n"])
        held, size = [], 0
        for batch in batches:
            for _, parts in pieces(batch.column(0).to_pylist()):
                held.append(np.unique(inner(parts)[0], return_counts=True))
                size += len(held[-1][0])
                if size > HELD:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield batch_of(*held[0])
                        held, size = [], 0
        if held:
            yield batch_of(*merged(held))

    return texts.select("raw").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def ending(gram: str, length: int) -> Column:
    """The last ``length`` bytes of a sequence."""
    return F.col(gram).bitwiseAND((1 << 8 * length) - 1)


def fit_trie(texts: DataFrame) -> list[DataFrame]:
    """The trie of all sequences of the column ``raw``: a table for each length, from one byte on.

    Each has ``gram``, ``p`` (the probability of its last byte after the others, its ``context``) and ``escape`` (log10 of
    what the context adds for a byte that never followed it). All 256 single bytes have a probability.
    """
    grams = materialize(sequence_counts(texts))
    one = {r["gram"]: r["n"] for r in grams.groupBy(ending("gram", 1).alias("gram")).agg(F.sum("n").alias("n")).collect()}
    total, kinds = sum(one.values()), len(one)
    other = kinds / (total + kinds) / max(1, 256 - kinds) if total else 1 / 256
    single = [(b, one[b] / (total + (kinds if kinds < 256 else 0)) if b in one else other) for b in range(256)]
    levels = [texts.sparkSession.createDataFrame(single, "gram long, p double")]
    same = Window.partitionBy("context")
    for n in range(2, LENGTH + 1):
        some = grams.groupBy(ending("gram", n).alias("gram")).agg(F.sum("n").alias("n"))
        shorter = levels[-1].select(F.col("gram").alias("short"), F.col("p").alias("excluded"))
        some = some.join(shorter, ending("gram", n - 1) == F.col("short")).withColumn("context", F.shiftright("gram", 8))
        some = some.withColumns({"whole": F.sum("n").over(same), "kinds": F.count("*").over(same), "excluded": F.sum("excluded").over(same)})
        escape = F.log10(F.col("kinds") / (F.col("whole") + F.col("kinds"))) - F.log10(F.greatest(1 - F.col("excluded"), F.lit(1e-9)))
        levels.append(materialize(some.select("gram", "context", (F.col("n") / (F.col("whole") + F.col("kinds"))).alias("p"), escape.alias("escape"))))
    return levels


def log10_probabilities(wanted: DataFrame, trie: list[DataFrame]) -> DataFrame:
    """``gram`` and ``value`` (log10 probability of its last byte after the others) for distinct sequences as long as the trie is deep."""
    n, level = len(trie), trie[-1]
    met = wanted.select("gram").join(level.select("gram", "p"), "gram", "left")
    if n == 1:
        return met.select("gram", F.log10("p").alias("value"))
    met = materialize(met)
    rest = met.where("p IS NULL").select("gram", F.shiftright("gram", 8).alias("context"), ending("gram", n - 1).alias("short"))
    shorter = log10_probabilities(rest.select(F.col("short").alias("gram")).distinct(), trie[:-1]).select(F.col("gram").alias("short"), "value")
    escapes = level.groupBy("context").agg(F.first("escape").alias("escape"))
    escaped = rest.join(escapes, "context", "left").join(shorter, "short")
    return met.where("p IS NOT NULL").select("gram", F.log10("p").alias("value")).union(
        escaped.select("gram", F.coalesce("escape", F.lit(0.0)) + F.col("value"))
    )


def score_sequences(texts: list[bytes], known: SequenceValues) -> tuple[list[float], np.ndarray, np.ndarray, np.ndarray]:
    """The sum of the known sequences' values in each text; and text, sequence and number of the others."""
    out, others = np.zeros(len(texts)), [np.array([], np.uint64)]
    for rows, parts in pieces(texts):
        grams, starts = inner(parts)
        value, found = known.find(grams)
        np.add.at(out, rows, np.add.reduceat(value, starts))
        left = np.flatnonzero(~found)
        row = np.array(rows, np.uint64)[np.searchsorted(starts, left, side="right") - 1]
        others.append(row << np.uint64(8 * LENGTH) | grams[left])
    other, n = np.unique(np.concatenate(others), return_counts=True)
    return out.tolist(), (other >> np.uint64(8 * LENGTH)).astype(np.int64), other & np.uint64((1 << 8 * LENGTH) - 1), n


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``c`` for all words of the column ``raw``, with A to Z lower-cased; a space stands for a text's end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                found: Counter = Counter()
                part = batch.column(0).slice(at, 2000).to_pylist()
                for text in part:
                    found.update((text or b"").translate(LOWER).split())
                found[b" "] = len(part)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "c"])

    return texts.select("raw").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_texts(docs: DataFrame, training: DataFrame, frequent_words: int = FREQUENT_WORDS, doc_id: str = "doc_id", text: str = "text",
                frequent_sequences: int = FREQUENT_SEQUENCES) -> DataFrame:
    """Score every row of ``docs`` with models learned from all texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (sum of log10 of the smoothed word frequencies) and ``score`` (log10 probability of the text's
    bytes under the trie). Null and empty texts have only an end. Without training texts nothing is known.

    Words that make up one in ``frequent_words`` of the training tokens are at most that many, and go to every
    task. Only rarer words of a document travel to meet their counts, so no word is a hot key there. Byte sequences
    are treated alike, by how often they come in ``docs``.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("raw")
    learn = training.select(raw)
    counts = materialize(word_counts(learn))
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, bottom = size["n"], size["n"] + 0.1 * (size["v"] + 1)
    common = (F.col("c") * frequent_words >= total) | (F.col("word") == F.lit(b" "))
    known = {bytes(r["word"]): float(np.log10((r["c"] + 0.1) / bottom)) for r in counts.where(common).toLocalIterator()}
    context = docs.sparkSession.sparkContext
    met = materialize(sequence_counts(docs.select(raw)))
    values = materialize(log10_probabilities(met, fit_trie(learn)).join(met, "gram"))
    often = F.col("n") * frequent_sequences >= (met.agg(F.sum("n")).first()[0] or 0)
    table = values.where(often).select("gram", "value").toPandas()
    sent = context.broadcast((known, SequenceValues(table["gram"].to_numpy(), table["value"].to_numpy())))
    no_end = float(np.log10(0.1 / bottom))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, sequence_values = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
                of, word, n, base, seen, tokens = [], [], [], [], [], []
                for row, text in zip(rows, texts):
                    words = Counter(text.translate(LOWER).split())
                    score, met = frequent.get(b" ", no_end), int(b" " in frequent)
                    for w, k in words.items():
                        p = frequent.get(w)
                        if p is None:
                            of.append(row)
                            word.append(w)
                            n.append(k)
                        else:
                            score += k * p
                            met += k
                    base.append(score)
                    seen.append(met)
                    tokens.append(words.total() + 1)
                score, at_row, gram, times = score_sequences(texts, sequence_values)
                of += [rows[i] for i in at_row.tolist()]
                word += [b"\xff" + g.to_bytes(LENGTH, "big") for g in gram.tolist()]  # no word has this byte
                n += [0] * len(gram)
                rare = len(of)
                none = lambda kind: pa.nulls(rare, kind)
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows + of, pa.int64()), pa.array([b" %d" % r for r in rows] + word, pa.binary()), pa.array([0] * len(rows) + n, pa.int64()),
                    pa.array([0] * (len(rows) + rare - len(gram)) + times.tolist(), pa.int64()),
                    pa.concat_arrays([pa.array(tokens, pa.int64()), none(pa.int64())]), pa.concat_arrays([pa.array(seen, pa.int64()), none(pa.int64())]),
                    pa.concat_arrays([pa.array(base, pa.float64()), none(pa.float64())]), pa.concat_arrays([pa.array(score, pa.float64()), none(pa.float64())]),
                    pa.concat_arrays([part.column(2), none(part.column(2).type)]),
                ], names=["row", "word", "k", "times", "n_tokens", "seen", "base", "score", "doc_id"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = docs.select(F.monotonically_increasing_id().alias("row"), raw, F.col(doc_id).alias("doc_id")).mapInArrow(
        run, f"row long, word binary, k long, times long, n_tokens long, seen long, base double, score double, doc_id {kind}"
    )
    key = F.unhex(F.concat(F.lit("FF"), F.lpad(F.hex("gram"), 2 * LENGTH, "0")))
    rare = counts.where(~common).select("word", "c", F.lit(None).cast("double").alias("value")).union(
        values.where(~often).select(key, F.lit(None).cast("long"), "value")
    )
    met = scored.join(rare, "word", "left")
    c = F.coalesce("c", F.lit(0))
    return met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("seen") + F.sum(F.when(c > 0, F.col("k")).otherwise(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.max("base") + F.sum(F.when(F.col("k") > 0, F.col("k") * F.log10((c + 0.1) / F.lit(float(bottom)))).otherwise(0.0))).alias("base_score"),
        (F.max("score") + F.sum(F.col("times") * F.coalesce("value", F.lit(0.0)))).alias("score"),
    ).drop("row")


def document_scores(spark, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = crc_remainder(F.col("doc_id"), 10) == 0
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
