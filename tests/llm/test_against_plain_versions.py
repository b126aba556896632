"""Benchmark windows and the stages of the corpus pipeline against plain versions, over whole small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rxatlas.llm import decontaminate, mixing
from rxatlas.llm.frames import add_columns

WORDS = "river stone market candle winter garden silver thunder pocket ladder".split()
LONG = 13


def hits(words: list[str], items: dict[str, list[str]]) -> tuple[int, list[str]]:
    """How many words lie in a window of an item, and the items with such windows, by trying every place."""
    hit, found = set(), set()
    for name, item in items.items():
        size = min(LONG, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(name)
    return len(hit), sorted(found)


def test_benchmark_windows_are_those_of_every_place(spark):
    rng = np.random.default_rng(4)
    items = {f"q{i}": list(rng.choice(WORDS, n)) for i, n in enumerate([40, 20, 14, 13, 12, 5, 3, 0])}
    docs = {}
    for i in range(120):
        words = list(rng.choice(WORDS, rng.integers(0, 60)))
        if i % 3:  # part of an item, whose ends may lie within a window
            item = items[f"q{i % 8}"]
            start, end = sorted(rng.integers(0, len(item) + 1, 2))
            at = rng.integers(0, len(words) + 1)
            words[at:at] = item[start:end] + item[:LONG] * (i % 2)
        docs[i] = words
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")
    texts = spark.createDataFrame([(k, ", ".join(v).title()) for k, v in docs.items()], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_hit, sorted(r["items"])) for r in decontaminate.mark_benchmark_text(texts, bench).collect()}
    assert got == {k: hits(v, items) for k, v in docs.items()}


def test_stages_keep_what_they_should(spark, tmp_path):
    text = [" ".join(np.random.default_rng(i).choice(WORDS, 80)) for i in range(30)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(text)] + [(100 + i, text[i], "a") for i in range(5)]
    docs = spark.createDataFrame([*rows, (200, None, None), (201, None, "b")], "doc_id bigint, text string, source string")
    once = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert once.columns == docs.columns
    kept = [r.text for r in once.collect()]
    assert sorted(t for t in kept if t) == sorted(text) and kept.count(None) == 1

    spark.createDataFrame([("q", text[3])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {3, 103} | {200, 201}

    mixed = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs.union(docs)).count() == 0


def walk(rows: list[tuple], weights=(3, 1, 2), share=1.5, most=2.0) -> list[tuple]:
    """Rows of (id, size, source, piece, offset) as (id, size, source, copies), going through each source once."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[2]].append(row)
    words = {s: sum(r[1] for r in v) for s, v in sources.items()}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(words, key=lambda s: (s is None, s or "")))}
    full, before = set(), None
    while full != before and len(full) < len(words):  # what full sources leave over goes to the others
        before = set(full)
        level = (share * sum(words.values()) - sum(most * words[s] for s in full)) / sum(weight[s] for s in words if s not in full)
        full |= {s for s in words if most * words[s] <= level * weight[s]}
    found = []
    for s, docs in sources.items():
        each = (most if s in full else level * weight[s] / words[s]) if words[s] else 0
        docs.sort(key=lambda r: (math.floor(math.log2(r[1] + 1) * 8), r[3], r[0] is not None, r[0] or 0, r[1]))
        found += [(r[0], r[1], s, math.floor((i + 1) * each + r[4]) - math.floor(i * each + r[4])) for i, r in enumerate(docs)]
    return sorted(found, key=str)


def test_source_mix_takes_what_a_walk_does_and_counts_words_once(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i % 450, " \t\n".join(rng.choice(WORDS, rng.integers(0, 40))), ["a", "b", "b", "b", "c", None][i % 6]) for i in range(600)]
    rows += [rows[1], (None, "river stone ", "a"), (None, None, "b"), (500, "", "d"), (500, "", "d"), (501, None, None), (502, "\x0b\r ", "c")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.source_mix(spark, str(tmp_path))
    assert "regexp" not in got._jdf.queryExecution().optimizedPlan().toString()

    sizes = [(i, len(re.findall(r"[^ \t-\r]+", t or "")), s) for i, t, s in rows]
    dealt = spark.createDataFrame(sizes, "doc_id bigint, size bigint, source string").withColumns({
        "piece": F.pmod(F.xxhash64("doc_id", "size", F.lit(7)), F.lit(mixing.PIECES)),
        "offset": F.pmod(F.xxhash64("source", F.lit(7)), F.lit(1024)) / 1024.0,
    })
    taken = walk([tuple(r) for r in dealt.collect()])
    assert sorted(((r.doc_id, r.size, r.source, r.copies) for r in got.collect()), key=str) == taken
    assert {r[3] for r in taken} == {0, 1, 2}


def test_mix_counts_words_and_moves_texts_once_after_the_totals(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more rows than can be broadcast
    rows = [(1, "river stone", "a"), (1, "river stone", "a"), (2, None, "a"), (3, "", None), (None, "market", None)]
    docs = session.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs, mixing.count_words(F.col("text")), [F.col("doc_id"), F.xxhash64("text")])
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    joined = plan.split("Window [")[0]
    assert "SortMergeJoin" in joined and "Exchange" not in joined
    assert sorted(((r.doc_id, r.text, r.source) for r in mixed.collect()), key=str) == sorted(rows, key=str)


def test_mix_leaves_out_rows_without_a_size(spark):
    docs = spark.createDataFrame([(i, None if i % 5 == 0 else i, "ab"[i % 2]) for i in range(60)], "doc_id bigint, size bigint, source string")
    got = mixing.mix(docs, F.col("size"), [F.col("doc_id")])
    assert got.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    assert sorted(r.doc_id for r in got.collect()) == [i for i in range(60) if i % 5]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(session):
        texts = session.range(0, 2000, 1, 1).select("id", F.repeat(F.lit("river "), 1000).alias("text"))
        got = add_columns(texts, [F.col("text")], lambda: lambda t: [[len(t)] * len(t)], "together long")
        return [r.together for r in got.select("together").collect()]

    found = sizes(spark.newSession())
    assert len(found) == 2000 and max(found) * 6000 < 3_000_000
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "600000")
    assert max(sizes(own)) * 6000 < 700_000
