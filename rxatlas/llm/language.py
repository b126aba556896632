"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords, which are runs of three and four bytes of
its lower-cased letters, hashed to a fixed number of rows. A linear layer with softmax turns that into a
probability for each language. Embeddings and layer are trained together by stochastic gradient
descent on a bounded sample of labelled rows. A part of the sample that is not trained on sets the
temperature that makes the probabilities honest, and the score below which a prediction is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.frames import add_columns, crc_remainder, without

BUCKETS, WIDTH = 1 << 14, 16
#: Labelled rows of each language that the model learns from, on average.
SAMPLE = 500
#: Share of rightly predicted rows that the rejection threshold may turn away, and the most it may ask for.
REJECTED, HIGHEST = 0.002, 0.5
#: Bytes of a text that are hashed at once.
CHUNK = 1 << 20
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]")
_OTHER = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]+")


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m.group().isalpha() for m in _WORD.finditer(text))


def subwords(text: str) -> list[np.ndarray]:
    """Rows of the embedding table for every subword of a text, in pieces of bounded size."""
    raw = b" " + _OTHER.sub(b" ", text.lower().encode("utf-8", "replace")) + b" "
    out = []
    for at in range(0, len(raw), CHUNK):
        b = np.frombuffer(raw[at : at + CHUNK + 3], dtype=np.uint8).astype(np.uint32)
        three = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        four = three[:-1] * np.uint32(256) + b[3:]
        for grams, salt in ((three, 0x9E3779B1), (four, 0x85EBCA77)):
            grams = grams * np.uint32(salt)
            out.append(((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 14))
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` is the embeddings times the layer: each subword's vote for each language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        parts = subwords(text)
        total = sum(self.table[p].sum(axis=0, dtype=np.float64) for p in parts)
        return total / max(1, sum(map(len, parts))) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 12, batch: int = 32, seed: int = 11) -> LanguageModel:
    """Fit a model to (language, rows of the table, their counts); every fifth row only calibrates it."""
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    place = {name: i for i, name in enumerate(languages)}
    order = rng.permutation(len(rows))
    held = order[::5] if len(rows) >= 50 else order
    learn = np.setdiff1d(order, held) if len(rows) >= 50 else order
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)

    def dense(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x, y = np.zeros((len(which), BUCKETS), np.float32), np.zeros((len(which), len(languages)), np.float32)
        for k, i in enumerate(which):
            name, at, n = rows[i]
            x[k, at], y[k, place[name]] = n / n.sum(), 1
        return x, y

    steps, total = 0, epochs * (len(learn) // batch + 1)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(learn), len(learn) // batch + 1):
            if not len(part):
                continue
            rate = 1 - steps / total
            steps += 1
            x, y = dense(part)
            mean = x @ embed
            error = (softmax(mean @ layer + bias) - y) / len(part)
            back = error @ layer.T
            layer -= 5 * rate * (mean.T @ error)
            bias -= 0.1 * rate * error.sum(axis=0)
            embed -= 200 * rate * (x.T @ back)
    model = LanguageModel(languages, (embed @ layer).astype(np.float32), bias.astype(np.float64))
    logits = np.concatenate([dense(p)[0] @ model.table + model.bias for p in np.array_split(held, len(held) // 64 + 1) if len(p)])
    truth = np.array([place[rows[i][0]] for i in held])
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    p = softmax(logits / model.temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    model.threshold = min(HIGHEST, float(np.quantile(right, REJECTED))) if len(right) else 0.0
    return model


def fit_language_model(docs: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language, ``sample`` of each language on average.

    The key's hash only picks the rows of the sample. Each gives its whole text and one run of a few
    words from its middle, so that the model knows short texts too. What leaves a task for a row is
    the counts of its subwords, of which there are at most as many as rows in the table.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("rate"))
    picked = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("key", F.lit(5)), F.lit(1 << 30)) < F.col("rate") * (1 << 30))

    def start():
        def work(texts):
            out = []
            for t in texts:
                if not has_letter(t):
                    out.append([])
                    continue
                words = t.split()
                middle = len(words) // 2
                grams = [np.unique(np.concatenate(subwords(x)), return_counts=True) for x in (t, " ".join(words[middle : middle + 6]))]
                out.append([{"at": a.astype("<i4").tobytes(), "n": n.astype("<f4").tobytes()} for a, n in grams])
            return [out]

        return work

    counted = add_columns(picked.select("lang", "text"), [F.col("text")], start, "grams array<struct<at:binary,n:binary>>").drop("text")
    return train([
        (r["lang"], np.frombuffer(g["at"], "<i4"), np.frombuffer(g["n"], "<f4")) for r in counted.collect() for g in r["grams"]
    ])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to each row of ``docs``.

    A null text or one without a letter is ``und`` with score 0 and is not accepted, like one whose score
    lies below the model's threshold. Equal texts get equal predictions.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        m = sent.value

        def work(texts):
            found = [m.predict(t) for t in texts]
            return [[f[0] for f in found], [f[1] for f in found], [f[0] != UNKNOWN and f[1] >= m.threshold for f in found]]

        return work

    return add_columns(docs, [F.col(text)], start, "lang_pred string, score double, accepted boolean")


def keep_known_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` in one of the languages that ``labelled`` teaches, with their columns."""
    marked = identify_language(without(docs, "accepted", "lang_pred", "score"), fit_language_model(labelled))
    return marked.where("accepted").select(*docs.columns)


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
