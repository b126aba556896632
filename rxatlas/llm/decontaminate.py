"""Finding benchmark questions and answers inside training texts.

An item's text is cut into windows of consecutive words. All windows go into one Aho-Corasick
automaton, which is run once over each text in the same normal form: A to Z lower-cased, and every
run of ASCII characters other than letters and digits taken as one space. Matches are mapped back
to the characters of the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.frames import add_columns

#: Keeps ASCII digits and letters (lower-cased) and all bytes of other characters; the rest become spaces.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WINDOW = 13
#: Words of benchmark text for one automaton; a larger benchmark takes several passes over each text.
BLOCK_WORDS = 200_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


def build_automaton(items: list[tuple[str | None, bytes | None]], window: int) -> ahocorasick.Automaton | None:
    """All windows of the items; each leads to its number of words and the ids of its items."""
    found: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            key = b" " + b" ".join(words[i : i + size]) + b" "
            ids = found.setdefault(key, (size, set()))[1]
            if item is not None:
                ids.add(item)
    if not found:
        return None
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key.decode("latin-1"), value)
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton | None, raw: bytes | None) -> tuple[int, int, list[str], list[dict]]:
    """Words, words inside matches, ids of matched items, and the matched spans in characters of ``raw``."""
    words = words_of(raw)
    if not words or automaton is None:
        return len(words), 0, [], []
    ids: set = set()
    spans = []
    for end, (size, items) in automaton.iter((b" " + b" ".join(words) + b" ").decode("latin-1")):
        spans.append((end, size))
        ids |= items
    if not spans:
        return len(words), 0, [], []
    ends = np.cumsum([len(w) + 1 for w in words])
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    last = np.searchsorted(ends, [e for e, _ in spans])
    np.add.at(edge, last - np.array([s for _, s in spans]) + 1, 1)
    np.add.at(edge, last + 1, -1)
    hit = np.cumsum(edge[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(NORMAL))]
    out, at, chars = [], 0, 0
    for first, stop in zip(turns[::2], turns[1::2]):
        start, end = places[first][0], places[stop - 1][1]
        chars += len(raw[at:start].decode("utf-8", "replace"))
        length = len(raw[start:end].decode("utf-8", "replace"))
        out.append({"start": chars, "end": chars + length})
        at, chars = end, chars + length
    return len(words), int(hit.sum()), sorted(ids), out


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
                        text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to each row of ``docs`` what its text shares with the benchmark.

    New columns: ``n_words``, ``n_hit`` (words inside any window of an item that occurs in the text),
    ``items`` (ids of those items as strings, sorted) and ``spans`` (start and end in characters of
    each run of such words). An item shorter than the window counts as one window. Null and empty
    texts have no words; items without words match nothing; repeated items count once, and a
    window of an item without id marks words but names no item.

    The benchmark is a stated set of questions. It is cut into blocks of bounded size, and each text
    meets one block after the other in the same task, so there is no shuffle.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(item_text), F.lit("")).cast("binary").alias("body")
    ).distinct()
    size = items.select((F.length("body") / 6 + 1).alias("w")).agg(F.sum("w")).first()[0] or 0
    blocks = int(size // block_words) + 1
    spark = docs.sparkSession
    out = docs.withColumns({
        "n_words": F.lit(None).cast("long"), "n_hit": F.lit(None).cast("long"),
        "items": F.lit(None).cast("array<string>"), "spans": F.lit(None).cast("array<struct<start:long,end:long>>"),
    })
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast([(r["item"], bytes(r["body"])) for r in part.collect()])

        def start(sent=sent):
            automaton = build_automaton(sent.value, window)

            def work(texts, before, spans):
                rows = [scan(automaton, t) for t in texts]
                for k, (row, ids, old) in enumerate(zip(rows, before, spans)):
                    if old:
                        merged = merge_spans(old + row[3])
                        rows[k] = (row[0], words_inside(texts[k], merged), sorted({*ids, *row[2]}), merged)
                return [list(c) for c in zip(*rows)] if rows else [[], [], [], []]

            return work

        out = add_columns(out, [F.col(text).cast("binary"), F.col("items"), F.col("spans")], start,
                          "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>")
    return out


def merge_spans(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], s["end"])}
        else:
            out.append(dict(s))
    return out


def words_inside(raw: bytes, spans: list[dict]) -> int:
    """Words of the text that lie inside the spans, which begin and end with whole words."""
    text = raw.decode("utf-8", "replace")
    return sum(len(words_of(text[s["start"] : s["end"]].encode())) for s in spans)


def contaminated() -> F.Column:
    """True where at least a twentieth of a marked text's words come from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """What each document shares with the benchmark: words, words hit, and a digest of the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans",
    )
