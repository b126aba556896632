"""Operators on texts against brute-force versions and round trips, with odd rows among the rest.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxatlas.llm import decontaminate, html_text, language, mixing, multiset_hash, pii, ppm, simhash_dedup, token_store
from rxatlas.llm.components import connected_components

WORDS = "river stone market candle winter garden silver thunder pocket ladder meadow copper engine basket violin harbor".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and long texts, a null id and source, and columns that clash with new ones."""
    rows = [(1, prose(1, 60), "en", "a"), (1, prose(1, 60), "en", "a"), (2, None, None, "a"), (3, "", "en", None), (4, " \n ", "fr", "b"),
            (5, prose(5, 30_000), "en", "b"), (None, prose(7, 40), "en", None), (8, "1234 !!", "fr", "c"), (9, prose(9, 3), "en", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return docs.withColumns({"score": F.lit("x"), "fingerprint": F.lit("y"), "size": F.lit("z"), "items": F.lit(0), "base": F.lit(0)})


def test_components(spark):
    rng = np.random.default_rng(4)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(1000 + i, 1001 + i) for i in range(60)] + [(5, None), (7, 7)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: find(x) for x in parent}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_tree_links_connect_what_brute_force_does():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = base[rng.integers(0, 12, 500)]
    for _ in range(6):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64))
    prints = np.unique(prints)
    shard = np.sort(rng.integers(0, 3, len(prints)))
    label = simhash_dedup.stars(len(prints), *simhash_dedup.tree_links(prints, shard, 4))
    a, b = np.nonzero((np.bitwise_count(prints[:, None] ^ prints) <= 4) & (shard[:, None] == shard))
    assert (label == simhash_dedup.stars(len(prints), a, b)).all()


def test_near_duplicates(spark, odd):
    text = prose(20, 400)
    docs = spark.createDataFrame([(10, text), (11, text), (12, text.replace("river", "rivers", 1)), (13, prose(21, 400))], "doc_id bigint, text string")
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs).collect()}
    assert groups == {10: 10, 11: 10, 12: 10, 13: 13}
    kept = simhash_dedup.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # one of the repeated rows stays, and one of those without words
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 8, 9]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_text(spark, odd):
    item = prose(30, 40)
    bench = spark.createDataFrame([("q1", item), ("q2", "Copper engine?"), ("q2", "Copper engine?"), ("q3", None), (None, "!!")], "item_id string, text string")
    text = f"Über, {item.upper().replace(' ', ', ', 3)}. tail"
    docs = odd.select("doc_id", "text", "items").union(spark.createDataFrame([(50, text, 0)], "doc_id bigint, text string, items int"))
    for block in (200_000, 5):  # in one pass, and in several
        got = {r.doc_id: r for r in decontaminate.mark_benchmark_text(docs, bench, block_words=block).collect()}
        assert (got[50].n_words, got[50].n_hit) == (42, 40) and "q1" in got[50]["items"]
        assert text[got[50].spans[0].start:got[50].spans[0].end] == text[6:-6]
        assert (got[2].n_words, got[3].n_hit, got[4]["items"]) == (0, 0, [])
        assert got[5].n_hit == 2 * len(re.findall("copper engine", prose(5, 30_000)))
    assert decontaminate.mark_benchmark_text(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_mix(spark, odd):
    sizes = np.random.default_rng(2).integers(0, 900, 3000).tolist()
    docs = spark.createDataFrame([(i, s, f"s{min(i % 9, 4)}" if i % 9 else None) for i, s in enumerate(sizes)], "doc_id bigint, size bigint, source string")
    got = mixing.mix(docs, F.col("size"), [F.col("doc_id")]).toPandas()
    assert got.copies.between(0, 2).all()
    by = got.assign(taken=got.copies * got["size"]).groupby("source", dropna=False).agg(size=("size", "sum"), told=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.told).all() and (by.target <= 2 * by.told).all()
    assert by.target.sum() == pytest.approx(1.5 * sum(sizes))
    assert ((by.taken - by.target).abs() < 0.03 * by.target).all()
    free = by[by.target < 1.999 * by.told]
    weights = np.array([3, 1, 2])[np.arange(len(by)) % 3][(by.target < 1.999 * by.told).to_numpy()]
    assert np.ptp(free.target / weights) < 1e-6 * free.target.max()
    again = mixing.mix(odd, mixing.count_words(F.col("text")), [F.col("doc_id"), F.xxhash64("text")])
    assert again.count() == odd.count() and again.where("copies IS NULL").count() == 0
    assert mixing.mix(odd.limit(0), F.lit(1), [F.col("doc_id")]).count() == 0


def test_language_held_out_accuracy(spark, odd):
    other = "hiver jardin marché rivière pierre bougie argent tonnerre poche échelle prairie cuivre moteur panier violon".split()
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice((WORDS, other)[i % 2], rng.integers(3, 60))), ("en", "fr")[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 400"))
    got = language.identify_language(docs.where("doc_id >= 400"), model)
    assert got.where("lang = lang_pred AND accepted").count() >= 198
    marked = {r.doc_id: (r.lang_pred, r.score, r.accepted) for r in language.identify_language(odd, model).collect()}
    assert all(marked[i] == ("und", 0.0, False) for i in (2, 3, 4, 8)) and marked[5][0] == "en"
    assert language.keep_known_languages(odd, docs).columns == odd.columns
    assert language.identify_language(odd, language.fit_language_model(docs.limit(0))).where("accepted").count() == 0


def test_token_files_round_trip(spark, odd, scratch_dir):
    from tokenizers import Tokenizer

    path = token_store.tokenizer_file()
    plain = Tokenizer.from_file(path)
    more = ["  two  spaces ", "tab\t x\n\n y \n", "don't, stop", "a  b", "<|endoftext|> x"]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(20 + i, t) for i, t in enumerate(more)], "doc_id bigint, text string"))
    token_store.write_tokens(docs, f"{scratch_dir}/t", path, block_ids=500)
    got = sorted(token_store.read_tokens(spark, f"{scratch_dir}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted([r.doc_id for r in docs.collect()], key=lambda i: -1 if i is None else i)
    texts = {r.doc_id: r.text for r in docs.collect()}
    at = 0
    for r in got:
        want = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, bytes(r.ids)) == (at, len(want), want.tobytes())
        at += len(want)
    token_store.write_tokens(docs.limit(0), f"{scratch_dir}/none", path)
    assert token_store.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_pieces_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    parts = ["a", "don't", "'s", " ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u3000", "\x0b", "\x85", "\x1c", "\x1f", "\r\n", ",", "...", "!", "é", "ß", "Ж", "中文", "12", "½", "_", "—", "😀",
             "e\u0301", "\u200b", "<|endoftext|>", "<|", "word", "The", "\x00", "×", "''"]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(20_000)] + [None]
    path = token_store.tokenizer_file()
    work, plain = token_store.PieceEncoder(path), Tokenizer.from_file(path)
    ids, sizes = work.encode(pa.array(texts))
    want = [e.ids for e in plain.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_each_piece_is_encoded_once_and_alone():
    work, given = token_store.PieceEncoder(token_store.tokenizer_file()), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(tokenizer, name)

    tokenizer, work.tokenizer = work.tokenizer, Recorder()
    texts = pa.array(["A river, a stone", "A stone, a river", "Élan 中文 stone\x1f candle"])
    first, again = work.encode(texts), work.encode(texts)
    assert first[0].tolist() == again[0].tolist() == [i for t in texts.to_pylist() for i in tokenizer.encode(t).ids]
    assert sorted("".join(given)) == sorted("".join(["A", " river", ",", " a", " stone", "Élan", " 中文", " stone\x1f", " candle"]))


def test_grammar_gives_back_any_run():
    rng = np.random.default_rng(6)
    ids = np.concatenate([rng.choice([5, 6, 7], 4000), np.full(1001, 9), np.tile([1, 2, 3, 4], 900)]).astype("<u4")
    sequence, rules = token_store.repair(ids, 100)
    assert len(sequence) < len(ids) / 2
    # a doubled pair that saves little comes first, and many other pairs are frequent
    pairs = [[9, 9]] * 400 + [[1000 + k, 2000 + k] for k in range(100) for _ in range(200)]
    mixed = np.concatenate([[*pairs[k], 10_000 + i] for i, k in enumerate(rng.permutation(len(pairs)))]).astype("<u4")
    assert len(token_store.repair(mixed, 100_000)[0]) < 0.7 * len(mixed)
    block = token_store.Block(100, rules.astype("<u4").tobytes(), token_store.rule_lengths(rules, 100).astype("<u4").tobytes(), sequence.astype("<u4").tobytes())
    for start, n in ((0, len(ids)), (0, 1), (4990, 40), (len(ids) - 3, 3), (17, 0)):
        assert (block.decode(start, n) == ids[start:start + n]).all()


def test_grammar_leaves_no_pair_that_comes_twice():
    rng = np.random.default_rng(8)
    rare = rng.permutation(np.repeat(np.arange(9000), 3))  # triples that come three times each among 81,000 ids
    for ids in (np.stack([rare, rare + 10_000, rare + 20_000], axis=1).ravel(), *(rng.integers(0, k, n) for k in (1, 2, 3, 5) for n in (0, 1, 2, 3, 40, 400))):
        sequence, rules = token_store.repair(ids.astype("<u4"), 50_000)
        block = token_store.Block(50_000, rules.astype("<u4").tobytes(), token_store.rule_lengths(rules, 50_000).astype("<u4").tobytes(), sequence.tobytes())
        assert (block.decode(0, len(ids)) == ids).all()
        first = {}
        assert all(at - first.setdefault(pair, at) < 2 for at, pair in enumerate(zip(sequence.tolist(), sequence[1:].tolist())))


def test_scores(spark, odd):
    texts = [r.text or "" for r in odd.collect()]
    got = ppm.score_texts(odd, odd, frequent_words=10).toPandas()
    words = [t.split() for t in texts]
    c = Counter(w for ws in words for w in [*ws, " "])
    total, kinds = sum(c.values()), len(c)
    want = sorted(sum(math.log10((c[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in [*ws, " "]) for ws in words)
    assert sorted(got.base_score) == pytest.approx(want)
    assert (got.n_known == got.n_tokens).all() and set(got.train_tokens) == {total}
    assert (got.score < 0).all()
    none = ppm.score_texts(odd, odd.limit(0))
    assert none.agg(F.sum("n_known"), F.sum("train_tokens")).first() == (0, 0)


def test_trie_probabilities_sum_to_one(spark):
    text = prose(40, 500) + " "
    trie = ppm.fit_trie(spark.createDataFrame([(text.encode(),)], "raw binary"))
    contexts = [int.from_bytes(c, "big") << 8 for c in (b"rive", b"zzzz", b" ver", b"xxri")]
    wanted = spark.createDataFrame([(c + s,) for c in contexts for s in range(256)], "gram long")
    got = {r.gram: 10**r.value for r in ppm.log10_probabilities(wanted, trie).collect()}
    for c in contexts:
        assert sum(got[c + s] for s in range(256)) == pytest.approx(1, abs=0.01)


def test_rare_sequences_keep_their_scores_in_a_large_corpus(spark):
    rare = "Жил-был у бабушки серенький козлик"
    training = spark.createDataFrame([(i, rare) for i in range(3)] + [(9, prose(41, 120_000))], "doc_id bigint, text string")
    docs = spark.createDataFrame([(1, rare), (2, rare[::-1])], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in ppm.score_texts(docs, training).collect()}
    assert got[1] > -0.3 * len(rare.encode()) > got[2]
    joined = {r.doc_id: r.score for r in ppm.score_texts(docs, training, frequent_sequences=20).collect()}
    assert joined == pytest.approx(got)


def test_personal_data(spark, odd):
    text = "Write to a.b@mail.example.com or 10.0.0.256 or 10.0.0.25, pay 4111 1111 1111 1111, call +1 (555) 555-0100."
    assert [(k, text[a:b]) for a, b, k in pii.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    rng = np.random.default_rng(8)

    def card():
        head = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return next(head + d for d in "0123456789" if pii.luhn(head + d))

    model = pii.train({
        "email": [f"{w}.{i}@mail{i}.example.com" for i, w in enumerate(WORDS)], "ip": [".".join(map(str, rng.integers(1, 255, 4))) for _ in range(30)],
        "card": [card() for _ in range(30)], "phone": [f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}" for _ in range(30)],
    })
    joined = f"call +1 (736) 555-2678 {card()} now"  # the patterns take both for one number
    assert pii.pattern_spans(joined) == []
    long = "ab1.c_d-" * 25 + "z"
    for spelled in ("joe [at] mail [dot] example [dot] com", "joe [dot] smith [at] mail [dot] example [dot] com", f"{long} [at] mail [dot] example [dot] com"):
        text = f"Write to {spelled}, please"
        assert [(k, text[a + x:a + y]) for a, b in pii.doubtful(text, []) for x, y, k in model.spans(text[a:b])] == [("email", spelled)]
    docs = odd.select("doc_id", "text", "base").union(spark.createDataFrame([(60, joined, 0)], "doc_id bigint, text string, base int"))
    got = {r.doc_id: r for r in pii.find_personal_data(docs, model).collect()}
    assert [(s.kind, joined[s.start:s.end]) for s in got[60].found] == [("phone", "+1 (736) 555-2678"), ("card", joined[23:39])]
    assert all(not got[i].found for i in (1, 2, 3, 4, 5, 8))
    assert pii.fit_segment_model(docs.limit(0)).spans("+1 (736) 555-2678") == []
    assert len(pii.pattern_spans("a" * 200_000 + "1" * 200_000 + "@" * 1000)) == 0  # in linear time


def test_patterns_are_those_of_plain_search():
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    rng = np.random.default_rng(4)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "1", "25", "255", "4111111111111111", "555", "(", ")", "x@y.zz", "10.0.0.1", "+1 ", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(1, 16)))
        want = [(m.start(), m.end(), k) for k, rule in rules.items() for m in re.finditer(rule, text) if valid(k, m.group())]
        assert pii.pattern_spans(text) == sorted(want, key=lambda s: (s[0], pii.KINDS.index(s[2]))), text


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header class="site-header">Top</header><nav><a href="/">Home, sweet</a></nav>
      <div class="cookie-notice">We use cookies, and more, and more.</div>
      <article><h1>Head &amp; line</h1><p>One,  two
      three.<p>Four <b>five</b> <a href="x">six</a>.</p><ul><li>Item</li></ul></article>
      <div id="comments"><p>Nice, very nice, really nice, thanks.</p></div><footer>&copy; 1999</footer></body></html>"""
    want = "Head & line\nOne, two three.\nFour five six.\nItem"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page[: page.index("six")]), (5, page.replace("article", "div"))], "page_id bigint, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages.withColumn("text", F.lit(1))).collect()}
    assert (got[1], got[2], got[3]) == (want, "", "")
    assert got[4] == "Head & line\nOne, two three.\nFour five"
    assert got[5] == want
    for name in ("content with-sidebar", "no-sidebar", "post hidden-print", "sidebar"):  # the last one is wrong, but holds all there is
        inside = page[page.index("<h1>") : page.index("</article>")]
        assert html_text.main_text(f'<div class="{name}">{inside}</div><nav>Home</nav>') == want


def test_page_text_without_article_element():
    chat = "<p>Nice, very nice, really nice, thanks, all of you.</p>" * 30
    for name in ("comments", "reader-comments", "user-comments", "comment-list"):
        assert html_text.main_text(f'<div class="post"><p>A short article, of one line.</p></div><div class="{name}">{chat}</div>') == "A short article, of one line."
        assert html_text.main_text(f'<div class="sidebar"><p>A short article.</p></div><div class="{name}">{chat}</div>') == "A short article."
    body = "".join(f"<p>Line {i} of the article, which goes on, and on, for a while.</p>" for i in range(9))
    for name in ("google-ads", "adsbygoogle", "top-ad"):
        assert "Buy" not in html_text.main_text(f'<div class="with-comments has-ads">{body}<div class="{name}">Buy this, and that.</div></div>')
    page = f'<div class="page"><div>{body}</div><div><p>The end.</p></div><div><a href="/">More, and more.</a></div><div>Page 3</div></div>'
    assert html_text.main_text(page).split("\n")[8:] == ["Line 8 of the article, which goes on, and on, for a while.", "The end."]


def test_long_page_and_no_page(spark):
    page = "<article>" + "<div><p>One, two.</p>" * 20_000
    assert html_text.main_text(page).count("One, two.") == 20_000
    assert html_text.extract_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_fingerprints(spark, odd):
    a, b = prose(60, 300).replace("river", "river\n"), prose(61, 300)
    whole = multiset_hash.fingerprint(a)
    assert whole.hex() == multiset_hash.fingerprint("\n".join(a.split("\n")[::-1])).hex()
    assert multiset_hash.edited(whole, a, a + "\n" + b).hex() == multiset_hash.fingerprint(a + "\n" + b).hex()
    assert multiset_hash.Fingerprint.from_hex(whole.hex()).likeness(whole) == 1
    assert whole.likeness(multiset_hash.fingerprint(a[:-60])) > 0.7 > 0.3 > whole.likeness(multiset_hash.fingerprint(b))
    long, other = (multiset_hash.fingerprint(" ".join(map(str, range(k, k + 1_000_000)))) for k in (0, 2_000_000))
    assert long.likeness(other) < 0.2
    docs = [(i, prose(i, 5 + i % 50)) for i in range(200)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    import hashlib

    want = {}
    for i, text in docs:
        n, after = len(text) // 3, docs[i - 1][1]
        want[i] = hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()
    for shards in (1, 7):
        assert {r.doc_id: r.edited_sha256 for r in multiset_hash.compare_with_edits(frame, shards).collect()} == want
    assert multiset_hash.compare_with_edits(odd, 3).count() == odd.count()
    assert multiset_hash.compare_with_edits(odd.limit(0), 3).count() == 0
