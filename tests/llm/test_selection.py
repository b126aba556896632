"""Importance resampling, quality scores and vector clusters, against brute force and held-out labels.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxatlas.llm import importance, quality, vector_clusters

WORDS = "river stone market candle winter garden silver thunder pocket ladder meadow copper engine basket violin harbor".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long texts, a null id, and columns that clash with new ones."""
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, None), (3, ""), (4, " \n -- "), (5, prose(5, 400_000)), (None, prose(7, 40)), (8, "Ärger, ärger! 12 x"), (9, prose(9, 19))]
    rows += [(20 + i, prose(20 + i, 20 + i)) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"score": F.lit("x"), "rank": F.lit("y"), "weight": F.lit(None), "n_chars": F.length("text")})


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_are_those_of_brute_force(spark, odd, longest):
    target = spark.createDataFrame([("River stone, market",), ("river STONE",), (None,), ("",)], "text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}

    def runs(text):
        words = word.findall((text or "").translate(lower))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    docs = [(r.doc_id, *runs(r.text)) for r in odd.collect()]
    a, b = (Counter(x for _, _, some in rows for x in some) for rows in (docs, [(0, *runs(r.text)) for r in target.collect()]))
    size = lambda c: sum(c.values()) + 50
    gain = [math.floor(1000 * math.log((b[k] + 1) * size(a) / ((a[k] + 1) * size(b)))) for k in range(50)]
    noise = lambda i: (int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    want = [(i, n, len(x), w := sum(gain[k] for k in x), w + math.floor(-1000 * math.log(-math.log(noise(i))))) for i, n, x in docs]
    order = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = order[: len(order) * 30 // 100]

    weighed = importance.weigh(odd, target, longest=longest, buckets=50)
    got = importance.draw(weighed, percent=30).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got), key=key) == sorted(want, key=key)
    assert [(r.doc_id, r.score) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == [(r[0], r[4]) for r in drawn]
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))


def test_draw_from_nothing_or_for_nothing(spark, odd):
    none = odd.limit(0)
    assert importance.draw(importance.weigh(none, odd)).count() == 0
    assert importance.draw(importance.weigh(odd, none)).where("rank IS NOT NULL").count() == 4


def test_pairs_in_linear_time_are_those_of_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(3, seed=2)
    model.weights = rng.normal(0, 1, len(model.weights))
    text, bucket, value, figures = np.array([0, 0, 0, 2]), np.array([4, 9, 70, 9]), np.array([0.5, 0.2, 1.0, 1.0]), rng.normal(0, 1, (3, 3))
    scores, _, x = model.parts(quality.Features(text, bucket, value, figures))
    for t in range(3):
        active = [(b, v) for of, b, v in zip(text, bucket, value) if of == t] + [(quality.BUCKETS + i, v) for i, v in enumerate(x[t])]
        pairs = sum(model.vectors[i] @ model.vectors[j] * v * w for (i, v), (j, w) in itertools.combinations(active, 2))
        assert scores[t] == pytest.approx(model.bias + sum(model.weights[i] * v for i, v in active) + pairs)


def test_quality_of_held_out_texts(spark, odd):
    rows = [(i, prose(i, 5 + i % 60), 1) for i in range(0, 1200, 2)] + [(i, prose(i, 5 + i % 60).replace(" ", " | ", 5 + i % 20), 0) for i in range(1, 1200, 2)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string").withColumn("n_chars", F.length("text"))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(3, None), (None, 1)], "doc_id bigint, quality int")
    model = quality.fit_quality_model(docs, labels.where("doc_id < 900"), metadata=("n_chars",))
    got = quality.score_quality(docs.where("doc_id >= 900"), model, metadata=("n_chars",)).join(labels, "doc_id")
    assert got.where(quality.good() == F.col("quality")).count() >= 294
    scored = quality.score_quality(odd.withColumn("n_chars", F.lit(None)), model, metadata=("n_chars",))
    assert scored.count() == odd.count() and scored.where("score BETWEEN 0 AND 1").count() == odd.count()
    assert scored.where("doc_id = 1").select("score").distinct().count() == 1
    untaught = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(odd, untaught).collect()} == {0.5}
    assert quality.score_quality(odd.limit(0), untaught).count() == 0


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 2), (5, 1)])
def test_curve_steps_from_cell_to_neighbour(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = vector_clusters.hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_centroids_that_are_farther():
    rng = np.random.default_rng(3)
    ruled_out = 0
    for _ in range(300):
        size = int(rng.choice([1, 30, 1 << 24]))
        centroids = rng.integers(-9 * size, 9 * size, (12, 3))
        vectors = rng.integers(-9 * size, 9 * size, 3) + rng.integers(-2 * size, 2 * size + 1, (20, 3))
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        at, least = vector_clusters.nearest_centroids(vectors, centroids)
        assert (at == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
        ruled_out += 12 - len(vector_clusters.box_candidates(vectors.min(axis=0), vectors.max(axis=0), centroids))
    assert ruled_out > 1000


def test_clusters_are_those_of_plain_rounds(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(i % 5, 0.3, 4)).tolist()) for i in range(1500)]
    rows += [(7000 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(800)] + [(3, rows[3][1]), (None, [0.5] * 4), (9001, [1e30, -1e30, 0.0, 0.0])]
    left_out = [(9002, None), (9003, [1.0]), (9004, [1.0, None, 2.0, 3.0]), (9005, [float("nan")] * 4), (9006, [float("inf"), 0.0, 0.0, 0.0]), (9007, [0.0] * 5)]
    frame = spark.createDataFrame(rows + left_out, "vec_id bigint, embedding array<double>").withColumn("cluster", F.lit("x"))

    limit = vector_clusters.LIMIT
    whole = [[max(-limit, min(limit, math.floor(8 * x))) for x in v] for _, v in rows]
    named = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    first = sorted(range(len(rows)), key=lambda k: (named(rows[k][0]), whole[k]))[:6]
    centroids, whole = [whole[k] for k in first], np.array(whole)
    for turn in range(4):
        distance = np.stack([((whole - np.array(c)) ** 2).sum(axis=1) for c in centroids], axis=1)
        at = distance.argmin(axis=1)
        if turn < 3:
            centroids = [(whole[at == k].sum(axis=0) // (at == k).sum()).tolist() if (at == k).any() else c for k, c in enumerate(centroids)]
    least = [int(d) for d in distance.min(axis=1)]
    inertia = [sum(d for d, a in zip(least, at) if a == k) for k in range(6)]
    want = Counter((rows[i][0], int(a), least[i], inertia[a], sum(inertia), hashlib.sha256(",".join(map(str, centroids[a])).encode()).hexdigest()) for i, a in enumerate(at))
    got = vector_clusters.cluster_vectors(frame, clusters=6, width=4, scale=8)
    assert Counter(tuple(r) for r in got.collect()) == want
    assert vector_clusters.cluster_vectors(frame.where("vec_id < 2"), width=4).agg(F.sum("distance"), F.count("*")).first() == (0, 2)
    assert vector_clusters.cluster_vectors(frame.limit(0)).columns == got.columns
