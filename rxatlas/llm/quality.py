"""Scoring texts for quality with a factorisation machine.

A text is described by its hashed words, by figures on its structure (how much of it is letters, symbols or
repeated lines, how long words are) and by numeric columns beside it. Each feature has a weight and a
short vector, and each pair of features adds the product of their vectors. The sum over all pairs is half of the
squared sum less the sum of squares, so a text is scored in time linear in its features. The machine is
trained on a bounded sample of labelled rows, and its scores are made honest on a part that it doesn't learn from.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.frames import add_columns, crc_remainder, in_chunks
from rxatlas.llm.importance import word_runs

BUCKETS, RANK = 1 << 14, 8
#: Labelled rows that the model learns from, on average.
SAMPLE = 8000
#: Scores from here on count as good.
THRESHOLD = 0.3
#: Kinds of bytes: letters, capitals, digits, blanks, line ends, marks of prose, other symbols, and what is not ASCII.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:!?'\"()-"]
_KIND = np.array([next((i for i, chars in enumerate(_KINDS) if chr(b) in chars), 6 if b < 128 else 7) for b in range(256)], dtype=np.uint8)
FIGURES = 8 + 5


def structure(text: bytes) -> list[float]:
    """Shares of each kind of byte, logarithmic length, words and their length, and the shares of distinct words and of repeated lines."""
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=8)
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    n, w = max(1, len(text)), max(1, len(words))
    again = sum(c for c in Counter(lines).values() if c > 1)
    return [*(kinds / n).tolist(), np.log1p(len(text)), np.log1p(len(words)), min(50.0, (n - kinds[3] - kinds[4]) / w), len(set(words)) / w, again / max(1, len(lines))]


@dataclass
class Features:
    """Hashed words of many texts, as (text, bucket, value) in order of text, and a row of figures for each text."""

    text: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    figures: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        ends = np.searchsorted(self.text, np.arange(len(self.figures) + 1))
        sizes = np.diff(ends)[rows]
        at = np.repeat(ends[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Features(np.repeat(np.arange(len(rows)), sizes), self.bucket[at], self.value[at], self.figures[rows])


def describe(texts: pa.Array, metadata: np.ndarray) -> Features:
    """Features of each text; a null one is empty. ``metadata`` has a row for each text, with NaN for what isn't known."""
    text, run, crc = next(word_runs(texts, 1))
    pair, count = np.unique(text * BUCKETS + (crc % BUCKETS)[run], return_counts=True)
    of, value = pair // BUCKETS, np.log1p(count)
    length = np.sqrt(np.bincount(of, value**2, minlength=len(texts)))
    shape = np.array([structure((t or "").encode("utf-8", "replace")) for t in texts.to_pylist()]).reshape(-1, FIGURES)
    return Features(of, pair % BUCKETS, value / length[of], np.column_stack([shape, np.sign(metadata) * np.log1p(np.abs(metadata))]))


class FactorisationMachine:
    """Weights and vectors of the buckets, followed by those of the figures."""

    def __init__(self, figures: int, seed: int = 0):
        self.bias, self.weights = 0.0, np.zeros(BUCKETS + figures)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (BUCKETS + figures, RANK))
        self.middle, self.spread, self.slope, self.shift = np.zeros(figures), np.ones(figures), 1.0, 0.0

    def scaled(self, figures: np.ndarray) -> np.ndarray:
        return np.nan_to_num(np.clip((figures - self.middle) / self.spread, -4, 4)) / np.sqrt(figures.shape[1])

    def parts(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's raw score, the weighted sum of its features' vectors, and its scaled figures."""
        n, x = len(f.figures), self.scaled(f.figures)
        v = self.vectors[f.bucket] * f.value[:, None]
        both = np.column_stack([np.bincount(f.text, column, minlength=n) for column in v.T]) + x @ self.vectors[BUCKETS:]
        squares = np.bincount(f.text, (v**2).sum(axis=1), minlength=n) + x**2 @ (self.vectors[BUCKETS:] ** 2).sum(axis=1)
        linear = np.bincount(f.text, self.weights[f.bucket] * f.value, minlength=n) + x @ self.weights[BUCKETS:]
        return self.bias + linear + ((both**2).sum(axis=1) - squares) / 2, both, x

    def probability(self, f: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.parts(f)[0] + self.shift, -30, 30)))


def train(features: Features, labels: np.ndarray, epochs: int = 15, batch: int = 64, rate: float = 0.1, seed: int = 13) -> FactorisationMachine:
    """Fit a machine to labels of 0 and 1 by stochastic gradient descent with a step for each weight; every fifth row only calibrates it.

    Without rows every text scores a half, and with labels of one kind only, near that label.
    """
    model, rng = FactorisationMachine(features.figures.shape[1], seed), np.random.default_rng(seed)
    if not len(labels):
        model.slope = 0.0
        return model
    known = np.where(np.isnan(features.figures).all(axis=0), 0.0, features.figures)
    model.middle, model.spread = np.nanmean(known, axis=0), np.maximum(np.nanstd(known, axis=0), 1e-6)
    order = rng.permutation(len(labels))
    held, learn = (order[::5], np.setdiff1d(order, order[::5])) if len(labels) >= 50 else (order, order)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen_w, seen_v = np.full(len(model.weights), 1e-3), np.full(model.vectors.shape, 1e-3)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(learn), len(learn) // batch + 1):
            if not len(rows):
                continue
            f = features.take(rows)
            score, both, x = model.parts(f)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) / len(rows)
            model.bias -= rate * error.sum()
            used, at = np.unique(f.bucket, return_inverse=True)
            push = error[f.text] * f.value
            v = model.vectors[used]
            step_w = np.concatenate([np.bincount(at, push, minlength=len(used)), error @ x])
            pull = np.column_stack([np.bincount(at, push * column, minlength=len(used)) for column in both[f.text].T]) if len(used) else np.zeros((0, RANK))
            step_v = np.concatenate([pull - v * np.bincount(at, push * f.value, minlength=len(used))[:, None],
                                     (error[:, None] * x).T @ both - model.vectors[BUCKETS:] * (error @ x**2)[:, None]])
            places = np.concatenate([used, np.arange(BUCKETS, len(model.weights))])
            seen_w[places] += step_w**2
            seen_v[places] += step_v**2
            model.weights[places] -= rate * step_w / np.sqrt(seen_w[places])
            model.vectors[places] -= rate / 4 * step_v / np.sqrt(seen_v[places])
    calibrate(model, features.take(held), labels[held])
    return model


def calibrate(model: FactorisationMachine, features: Features, labels: np.ndarray, steps: int = 50) -> None:
    """Set the slope and shift of the logistic curve by Newton's method; one made-up row of each label keeps them finite."""
    raw = model.parts(features)[0]
    x = np.column_stack([np.concatenate([raw, [raw.mean()] * 2]), np.ones(len(raw) + 2)])
    y, line = np.concatenate([labels, [0, 1]]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        prior = np.array([0.1 * (line[0] - 1), 0.01 * line[1]])
        line = line - np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag([0.1, 0.01]), x.T @ (p - y) + prior)
    model.slope, model.shift = max(0.0, float(line[0])), float(line[1])


def _beside(columns: list, n: int) -> np.ndarray:
    """Numeric Arrow columns side by side, with NaN for null."""
    return np.column_stack([np.asarray(c.cast(pa.float64()).to_numpy(zero_copy_only=False)) for c in columns]) if columns else np.zeros((n, 0))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, metadata: tuple[str, ...] = (),
                      doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> FactorisationMachine:
    """Learn from about ``sample`` rows of ``labels`` that have a label of 0 or 1, picked by the hash of their id, and their documents.

    The picked labels are few and are sent to the documents, whose texts are not moved. Of a document only its features
    reach the driver, at most one for each bucket.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("__id"), F.col(label).cast("double").alias("label"))
    rate = min(1.0, sample / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("__id", F.lit(7)), F.lit(1 << 30)) < int(rate * (1 << 30)))
    rows = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text"), *[F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)])
    rows = rows.join(F.broadcast(picked), "__id").drop("__id")

    def start():
        def work(texts, *beside):
            out = []
            for at, some in in_chunks(texts):
                f = describe(some, _beside([c.slice(at, len(some)) for c in beside], len(some)))
                ends = np.searchsorted(f.text, np.arange(len(some) + 1)).tolist()
                out += [{"at": f.bucket[a:b].astype("<i4").tobytes(), "value": f.value[a:b].astype("<f4").tobytes(), "figures": row}
                        for a, b, row in zip(ends, ends[1:], f.figures.tolist())]
            return [out]

        return work

    inputs = [F.col("text"), *[F.col(f"m{i}") for i in range(len(metadata))]]
    found = add_columns(rows, inputs, start, "f struct<at:binary,value:binary,figures:array<double>>", lists=False).select("label", "f").collect()
    found.sort(key=lambda r: (r["f"]["figures"], r["f"]["at"], r["label"]))  # the same model however rows are dealt out
    buckets = [np.frombuffer(r["f"]["at"], "<i4") for r in found]
    figures = np.array([r["f"]["figures"] for r in found]).reshape(len(found), FIGURES + len(metadata))
    values = [np.frombuffer(r["f"]["value"], "<f4") for r in found]
    text_of = np.repeat(np.arange(len(found)), [len(b) for b in buckets])
    joined = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    return train(Features(text_of, joined(buckets, np.int64), joined(values, np.float64), figures), np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = (), text: str = "text") -> DataFrame:
    """Add ``score`` to each row of ``docs``: how likely its text is good, from 0 to 1.

    A null or empty text is scored by its empty structure. Equal rows get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        machine = sent.value

        def work(texts, *beside):
            out = np.zeros(len(texts))
            for at, some in in_chunks(texts):
                out[at : at + len(some)] = machine.probability(describe(some, _beside([c.slice(at, len(some)) for c in beside], len(some))))
            return [out]

        return work

    return add_columns(docs, [F.col(text), *[F.col(c).cast("double") for c in metadata]], start, "score double", lists=False)


def good(score: str = "score") -> Column:
    """1 for scores from ``THRESHOLD`` on, otherwise 0."""
    return (F.col(score) >= THRESHOLD).cast("int")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "n_chars")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out), metadata=("n_chars",))
    scored = score_quality(docs, model, metadata=("n_chars",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", good().alias("predicted"))
